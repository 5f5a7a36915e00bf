"""Benchmark decontamination by BM25 search.

The benchmark items form a BM25 inverted index, and every passage of every document queries it. Scores are
shares: 1 means that a passage holds all words of an item. Each item has a threshold of its own, the least score of
any passage that holds enough of it to be confirmed, so no such passage is missed. To reach it, a passage must have
some of the item's rarest words, so only these are looked up at first. Their largest impacts, kept for each block of
items as in block-max WAND, bound what a passage can still reach; blocks below their thresholds are skipped, and the
items of the others are scored in full. A retrieved item is confirmed by the shingles of its question and the
words of its answer in that passage. A short question has too few shingles to bear a changed word, so its words
close together confirm it too. Case does not matter, in any alphabet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.hashing import SHINGLE, mixed, text_blocks, word_hashes
from ledgerline.llm.staging import staged

#: The overlap of question and answer that confirms an item.
MIN_OVERLAP = 0.75
#: Items in a block of the index, and text bytes in one index; a larger benchmark gets several.
BLOCK_ITEMS, SLICE_BYTES = 16, 16 << 20
#: Share of an item's threshold that its commonest words can give; they are left out of the first look-up.
_COMMON_SHARE = 2 / 3
#: From so many words on, a question keeps ``MIN_OVERLAP`` of its shingles when any one word is changed.
_LONG_QUESTION = 5 * SHINGLE - 1
_K1, _B = 1.2, 0.75


def _ngrams(words: np.ndarray, n: int) -> np.ndarray:
    result = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for k in range(n):
        result = mixed(result * np.uint64(31) + words[k : k + len(result)])
    return result


def _overlap(part: np.ndarray, passage: np.ndarray, n: int) -> float:
    """The share of a part's word n-grams that the passage has; an empty part is there."""
    if not len(part):
        return 1.0
    n = min(n, len(part))
    return float(np.isin(_ngrams(part, n), _ngrams(passage, n)).mean())


def _together(part: np.ndarray, passage: np.ndarray) -> float:
    """The largest share of a part's words that a stretch of the passage has, one word longer than the part."""
    width = min(len(part) + 1, len(passage))
    found = np.zeros(len(passage) - width + 1)
    for word in part:
        seen = np.concatenate(([0], np.cumsum(passage == word)))
        found += seen[width:] > seen[:-width]
    return float(found.max()) / len(part)


def _question_overlap(question: np.ndarray, passage: np.ndarray) -> float:
    overlap = _overlap(question, passage, SHINGLE)
    if overlap < MIN_OVERLAP and len(question) < _LONG_QUESTION:
        return max(overlap, _together(question, passage))
    return overlap


def _least_score(counts: np.ndarray, impacts: np.ndarray, n_question: int, n_answer: int) -> float:
    """The least score of a passage that holds ``MIN_OVERLAP`` of both parts: all but the weightiest words that it may lack."""
    lacking = np.floor((1 - MIN_OVERLAP) * n_question) + np.floor((1 - MIN_OVERLAP) * n_answer)
    order = np.argsort(-impacts / counts, kind="stable")
    before = np.cumsum(counts[order]) - counts[order]
    taken = np.clip((lacking - before) / counts[order], 0, 1)
    return float(1 - (taken * impacts[order]).sum())


class _Index:
    """Items of similar length. Passages have ``2 * stride`` words and overlap by half, so one holds any item whole."""

    def __init__(self, items: list[tuple], stride: int, n_all: int, frequency: dict[np.uint64, int], mean_length: float):
        self.stride, self.items = stride, items
        self.terms, self.impacts = [], []
        postings: dict[tuple[int, int], float] = {}
        self.least = np.zeros(len(items))
        self.needed = np.ones(-(-len(items) // BLOCK_ITEMS))
        for place, (_, question, answer) in enumerate(items):
            words = np.concatenate((question, answer))
            terms, counts = np.unique(words, return_counts=True)
            df = np.array([frequency[t] for t in terms])
            idf = np.log(1 + (n_all - df + 0.5) / (df + 0.5))
            impact = idf * counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * len(words) / mean_length))
            impact /= impact.sum()
            self.terms.append(terms)
            self.impacts.append(impact)
            order = np.argsort(impact, kind="stable")
            self.least[place] = _least_score(counts, impact, len(question), len(answer))
            rare = np.cumsum(impact[order]) > _COMMON_SHARE * self.least[place]
            block = place // BLOCK_ITEMS
            self.needed[block] = min(self.needed[block], self.least[place] - impact[order][~rare].sum())
            for term, value in zip(terms[order][rare].tolist(), impact[order][rare].tolist()):
                postings[term, block] = max(postings.get((term, block), 0.0), value)
        rows = sorted(postings.items())
        term = np.array([t for (t, _), _ in rows], dtype=np.uint64)
        self.blocks = np.array([b for (_, b), _ in rows], dtype=np.int64)
        self.most = np.array([v for _, v in rows])
        self.rare, first = np.unique(term, return_index=True)
        self.first = np.append(first, len(term))

    def candidates(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of (text, passage, block) whose upper bound reaches the threshold."""
        at = np.searchsorted(self.rare, words)
        at[at == len(self.rare)] = 0
        hits = np.flatnonzero(self.rare[at] == words)
        text = np.searchsorted(offsets, hits, side="right") - 1
        passage = (hits - offsets[text]) // self.stride
        sizes = self.first[at[hits] + 1] - self.first[at[hits]]
        posting = np.repeat(self.first[at[hits]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        rows = np.stack((np.repeat(text, sizes), np.repeat(passage, sizes), self.blocks[posting]), axis=1)
        most = self.most[posting]
        earlier = rows[:, 1] > 0
        rows = np.concatenate((rows, rows[earlier] - np.array([0, 1, 0])))
        n_passages, n_blocks = int(rows[:, 1].max(initial=0)) + 1, len(self.needed)
        keys, place = np.unique((rows[:, 0] * n_passages + rows[:, 1]) * n_blocks + rows[:, 2], return_inverse=True)
        bound = np.bincount(place, weights=np.concatenate((most, most[earlier])), minlength=len(keys))
        block = keys % n_blocks
        reached = bound >= self.needed[block] - 1e-9
        keys = keys[reached]
        return np.stack((keys // n_blocks // n_passages, keys // n_blocks % n_passages, keys % n_blocks), axis=1)

    def search(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """(text, item, first word of the passage, score, question overlap, answer overlap) of confirmed items."""
        for text, passage, block in self.candidates(words, offsets).tolist():
            start = offsets[text] + passage * self.stride
            passage_words = words[start : min(start + 2 * self.stride, offsets[text + 1])]
            present = np.unique(passage_words)
            for place in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                terms = self.terms[place]
                at = np.minimum(np.searchsorted(present, terms), len(present) - 1)
                score = float(self.impacts[place][present[at] == terms].sum())
                if score < self.least[place] - 1e-9:
                    continue
                item, question, answer = self.items[place]
                overlaps = _question_overlap(question, passage_words), _overlap(answer, passage_words, 1)
                if min(overlaps) >= MIN_OVERLAP:
                    yield text, item, passage * self.stride, score, *overlaps


def _parted(question: np.ndarray, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give a very short answer the words before it, up to ten or half of the item, so one changed word cannot hide it."""
    words = np.concatenate((question, answer))
    cut = len(words) - max(len(answer), min(10, len(words) // 2))
    return words[:cut], words[cut:]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of each item's question and answer, and its distinct words; items without words are left out."""
    for batch in batches:
        parts = [word_hashes(pc.utf8_lower(batch.column(part))) for part in ("question", "answer")]
        split = [[words[a:b] for a, b in zip(ends[:-1], ends[1:])] for words, ends in parts]
        items = [_parted(q, a) for q, a in zip(*split)]
        terms = [np.unique(np.concatenate(i)) for i in items]
        columns = [[i[0] for i in items], [i[1] for i in items], terms]
        longs = pa.list_(pa.int64())
        arrays = [pa.array([v.astype(np.int64) for v in column], longs) for column in columns]
        rows = pa.RecordBatch.from_arrays([batch.column("item_id"), *arrays], ["item_id", "question", "answer", "terms"])
        yield rows.filter(pa.array([len(t) > 0 for t in terms], pa.bool_()))


class _Benchmark:
    """The hashed items, in slices of about ``SLICE_BYTES`` of text, and their word statistics over all slices."""

    def __init__(self, benchmark: DataFrame):
        self.item_id = benchmark.schema["item_id"]
        size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
        self.n_slices = max(1, -(-size // SLICE_BYTES))
        answer = F.regexp_extract("text", r"(?s)(?<=[.!?])\s+([^.!?]*[.!?]*\s*)$", 1)
        question = F.substr("text", F.lit(1), F.char_length("text") - F.char_length(answer))
        texts = benchmark.filter("text IS NOT NULL").select("item_id", question.alias("question"), answer.alias("answer"))
        longs = T.ArrayType(T.LongType())
        schema = T.StructType([self.item_id]).add("question", longs).add("answer", longs).add("terms", longs)
        self.items = staged(texts.mapInArrow(_hashed, schema))
        self.frequency = staged(self.items.select(F.explode("terms").alias("term")).groupBy("term").count())
        length = F.avg(F.size("question") + F.size("answer"))
        self.n_items, self.mean_length = self.items.agg(F.count(F.lit(1)), length).first()

    def indexes(self, k: int) -> list[_Index]:
        """The indexes of slice ``k``: one for each doubling of item length, from 64 words up."""
        mine = self.items.filter(F.pmod(F.xxhash64("item_id", "question"), F.lit(self.n_slices)) == k)
        terms = mine.select(F.explode("terms").alias("term")).distinct()
        frequency = {np.uint64(t % (1 << 64)): n for t, n in self.frequency.join(terms, "term").collect()}
        by_stride: dict[int, list[tuple]] = {}
        for row in mine.select("item_id", "question", "answer").collect():
            question, answer = (np.array(words, dtype=np.int64).astype(np.uint64) for words in row[1:])
            stride = max(64, 1 << (len(question) + len(answer) - 1).bit_length())
            by_stride.setdefault(stride, []).append((row.item_id, question, answer))
        return [_Index(group, stride, self.n_items, frequency, self.mean_length) for stride, group in sorted(by_stride.items())]


def _best(rows: pa.RecordBatch, indexes: list[_Index]) -> dict[tuple, tuple]:
    """The best passage of every (text, item) found in a block of rows."""
    words, offsets = word_hashes(pc.utf8_lower(rows.column("text")))
    best: dict[tuple, tuple] = {}
    for index in indexes:
        for text, item, *found in index.search(words, offsets):
            if (text, item) not in best or found[1:] > best[text, item][1:]:
                best[text, item] = found
    return best


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item found in a document: ``doc_id``, ``item_id``, ``first_word``, ``score``,
    ``question_overlap`` and ``answer_overlap``.

    ``first_word`` is where the best passage begins. Null and empty texts hold and leak nothing. Repeated
    documents are reported as often as they come, repeated items once for a document; without documents or
    items there are no rows. Further columns are ignored.

    Word statistics come from the whole benchmark, so what is found does not depend on the slices. A benchmark of
    several slices is searched for one slice after the other, and what each finds is written
    before the next is read. So neither the driver nor a task holds more than one slice.
    """
    schema = (
        T.StructType()
        .add("doc_id", documents.schema["doc_id"].dataType)
        .add("item_id", benchmark.schema["item_id"].dataType)
        .add("first_word", "long")
        .add("score", "double")
        .add("question_overlap", "double")
        .add("answer_overlap", "double")
    )

    def searcher(indexes: list[_Index], item_type: pa.DataType) -> Callable:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in text_blocks(batch):
                    best = _best(rows, indexes)
                    columns = [pa.array([v[k] for v in best.values()], t) for k, t in enumerate((pa.int64(), *[pa.float64()] * 3))]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array([t for t, _ in best], pa.int64())), pa.array([i for _, i in best], item_type), *columns],
                        schema.names,
                    )

        return search

    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    texts, items = documents.select("doc_id", "text"), _Benchmark(benchmark)
    if items.n_slices == 1:
        return texts.mapInArrow(searcher(items.indexes(0), item_type), schema)
    found = [staged(texts.mapInArrow(searcher(items.indexes(k), item_type), schema)) for k in range(items.n_slices)]
    return reduce(DataFrame.unionByName, found)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` in which no benchmark item is found.

    Texts are not shuffled for a benchmark of one slice. For a larger one, the digests of leaking texts are
    collected slice by slice, and rows with such a text are left out.
    """
    items = _Benchmark(benchmark)
    if items.n_slices > 1:
        digest = F.sha2("text", 256)
        leaking = find_leaks(documents.select(digest.alias("doc_id"), "text"), benchmark)
        leaking = leaking.select(F.col("doc_id").alias("_leaking")).distinct()
        return documents.withColumn("_digest", digest).join(leaking, F.col("_digest") == F.col("_leaking"), "left_anti").drop("_digest")
    indexes = items.indexes(0)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch):
                leaking = {text for text, _ in _best(rows, indexes)}
                yield rows.filter(pa.array([i not in leaking for i in range(rows.num_rows)], pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)
