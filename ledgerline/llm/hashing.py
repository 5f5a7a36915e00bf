"""Word and shingle hashes of whole texts, computed on Arrow columns without a loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
#: Text bytes that are hashed at once; it bounds a task's memory. A longer text is a block of its own.
BLOCK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _codes(separates: Callable[[int], bool]) -> np.ndarray:
    """0 for the bytes that separate words, else the lower-cased byte plus 1."""
    return np.array([0 if separates(b) else (b + 32 if 65 <= b <= 90 else b) + 1 for b in range(256)], dtype=np.uint64)


#: Words end at the six white-space characters.
SPACED = _codes(lambda b: b == 32 or 9 <= b <= 13)
#: Words end at every ASCII character but letters and digits.
ALPHANUMERIC = _codes(lambda b: b < 128 and not chr(b).isalnum())


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def text_blocks(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``BLOCK_BYTES`` of text, or a single row."""
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, codes_of: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (A-Z lower-cased) in order, and where each text's words begin (one more at the end)."""
    texts = pa.array(texts.fill_null("")).cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    codes = codes_of[np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    in_word = np.zeros(size + 2, dtype=bool)
    in_word[1:-1] = codes != 0
    first_of_text = np.zeros(size + 1, dtype=bool)
    first_of_text[offsets] = True
    starts = np.flatnonzero(in_word[1:] & (~in_word[:-1] | first_of_text))
    stops = np.flatnonzero(in_word[:-1] & (~in_word[1:] | first_of_text))
    codes *= _powers(_BASE, size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(_INVERSE, size)[starts]
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word shingles of every text as sorted hashes, and where each text's set begins.

    A text of fewer words has one shingle, all of its words; a text without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    n = len(words)
    padded = np.concatenate((words, np.zeros(SHINGLE, dtype=np.uint64)))
    text_end = np.repeat(offsets[1:], counts)
    place = np.arange(n)
    shingles = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE):
        word = np.where(place + k < text_end, padded[k : n + k], np.uint64(k + 1))
        shingles = mixed(shingles * _BASE + word)
    whole = (place + SHINGLE <= text_end) | (place == np.repeat(offsets[:-1], counts))
    kept = np.concatenate(([0], np.cumsum(whole)))
    shingles, offsets = shingles[whole], kept[offsets]
    for a, b in zip(offsets[:-1], offsets[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = np.concatenate(([0], np.cumsum(new)))
    return shingles[new], kept[offsets]
