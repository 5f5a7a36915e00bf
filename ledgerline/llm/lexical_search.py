"""Ranked lexical search: the best documents for each item of a query set, by exact blocked matrix products.

One pass over the texts keeps, for every document, its length and how often it has each word of the items. These
narrow rows give the corpus statistics and then the scores. A tile of items has a compact vocabulary of its own;
its word weights are multiplied with a tile of document impacts by BLAS. All factors are whole numbers, and a
product covers so few words that its sums stay below 2**53, where float64 is exact. Larger sums are added as
64-bit integers. Each task keeps the best documents of every item with all ties at the last place, so the merged
ranking does not depend on how the rows were dealt.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.hashing import ALPHANUMERIC, text_blocks, word_hashes
from ledgerline.llm.staging import staged

#: Items whose words are looked up in one pass over the documents, by the bytes of their texts.
SLICE_BYTES = 1 << 20
#: Items and words of one weight tile, and documents of one impact tile.
TILE_ITEMS, TILE_WORDS, TILE_DOCUMENTS = 64, 2048, 512
#: The largest impact that one word can have in a document.
MOST_IMPACT = 1_000_000
#: Larger word weights are split in two, so that a tile's sums stay exact.
_MOST_WEIGHT = (1 << 53) // (MOST_IMPACT * TILE_WORDS)
#: Groups in which an item's candidates are ranked first, so that no task ranks all candidates of an item.
_RANKING_GROUPS = 64
_LAST = np.iinfo(np.int64).max


class _Tile:
    """The word weights of up to ``TILE_ITEMS`` items."""

    def __init__(self, first: int, items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray):
        self.first, self.n = first, len(items)
        words = np.unique(np.concatenate([w for w, _ in items]))
        matrix = np.zeros((len(words), len(items)), dtype=np.int64)
        for place, (item_words, counts) in enumerate(items):
            matrix[np.searchsorted(words, item_words), place] = weights[item_words] * counts
        self.parts = []
        for start in range(0, len(words), TILE_WORDS):
            part = matrix[start : start + TILE_WORDS]
            factors = [(1, part % _MOST_WEIGHT), (_MOST_WEIGHT, part // _MOST_WEIGHT)]
            self.parts.append((words[start : start + TILE_WORDS], [(f, m.astype(np.float64)) for f, m in factors if m.any()]))

    def scores(self, n_documents: int, document: np.ndarray, word: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The score of every document and item. The arrays list the words that the documents have."""
        total = np.zeros((n_documents, self.n), dtype=np.int64)
        for words, factors in self.parts:
            at = np.minimum(np.searchsorted(words, word), len(words) - 1)
            known = words[at] == word
            impacts = np.zeros((n_documents, len(words)))
            impacts[document[known], at[known]] = impact[known]
            for factor, matrix in factors:
                total += factor * (impacts @ matrix).astype(np.int64)
        return total


def _item_slices(items: DataFrame) -> Iterator[list]:
    """The distinct items, in lists of about ``SLICE_BYTES`` of text."""
    items = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = -(-size // SLICE_BYTES)
    for k in range(n):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).orderBy("item_id", "text").collect()


def _word_counts(vocabulary: np.ndarray) -> Callable:
    """Each document's id, number of words, and counts of the vocabulary's words; documents without words are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch):
                words, offsets = word_hashes(rows.column("text"), ALPHANUMERIC)
                lengths = np.diff(offsets)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[at] == words
                document = np.repeat(np.arange(len(lengths)), lengths)[known]
                pairs, counts = np.unique(document * len(vocabulary) + at[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(vocabulary)).astype(np.int32)
                columns = [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(pairs % len(vocabulary), pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                ]
                found = pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "words", "counts"])
                yield found.filter(pa.array(lengths > 0))

    return count


def _best(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` best entries of every item, in order; equal scores by ascending id."""
    order = np.lexsort((doc_id, -score, item))
    ordered = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _searcher(tiles: list[_Tile], n_items: int, n_documents: int, n_all_words: int, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, doc_id = (np.zeros(0, dtype=np.int64) for _ in range(3))
        least = np.ones(n_items, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                rows = batch.slice(start, TILE_DOCUMENTS)
                ids = rows.column("doc_id").fill_null(_LAST).to_numpy(zero_copy_only=False)
                lengths = rows.column("n_words").to_numpy()
                document = np.repeat(np.arange(len(ids)), rows.column("words").value_lengths().to_numpy())
                word, count = (rows.column(c).flatten().to_numpy() for c in ("words", "counts"))
                norm = 100 - 25 + (25 * lengths * n_documents) // n_all_words
                impact = (1000 * MOST_IMPACT * count) // (1000 * count + 12 * norm[document])
                new = [(item, score, doc_id)]
                for tile in tiles:
                    scores = tile.scores(len(ids), document, word, impact)
                    row, column = np.nonzero(scores >= least[tile.first : tile.first + tile.n])
                    new.append((tile.first + column, scores[row, column], ids[row]))
                item, score, doc_id = (np.concatenate(parts) for parts in zip(*new))
                kept = _best(item, score, doc_id, k)
                item, score, doc_id = item[kept], score[kept], doc_id[kept]
                full = np.flatnonzero(np.bincount(item, minlength=n_items) == k)
                least[full] = score[np.searchsorted(item, full, side="right") - 1]
        ids = pa.array(doc_id, mask=doc_id == _LAST)
        yield pa.RecordBatch.from_arrays([pa.array(item), ids, pa.array(score)], ["item", "doc_id", "score"])

    return search


def _rank(groups: list, k: int) -> Callable[[DataFrame], DataFrame]:
    window = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return lambda found: found.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def _search_slice(documents: DataFrame, items: list, item_id: T.StructField, k: int) -> DataFrame:
    hashes, offsets = word_hashes(pa.array([i.text for i in items], pa.string()), ALPHANUMERIC)
    vocabulary = np.unique(hashes) if len(hashes) else np.zeros(1, dtype=np.uint64)
    counted = staged(
        documents.select("doc_id", "text").mapInArrow(
            _word_counts(vocabulary), "doc_id long, n_words long, words array<int>, counts array<long>"
        )
    )
    n_documents, n_all_words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    having = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        having[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in having.tolist()])

    words = np.searchsorted(vocabulary, hashes)
    item_words = [np.unique(words[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
    tiles = [_Tile(i, item_words[i : i + TILE_ITEMS], weights) for i in range(0, len(items), TILE_ITEMS)]
    found = counted.mapInArrow(
        _searcher(tiles, len(items), n_documents, n_all_words, k), "item long, doc_id long, score long"
    )
    groups = F.pmod(F.xxhash64("doc_id"), F.lit(_RANKING_GROUPS))
    ranked = found.transform(_rank(["item", groups], k)).transform(_rank(["item"], k))
    ids = documents.sparkSession.createDataFrame([(n, i.item_id) for n, i in enumerate(items)], T.StructType().add("item", "long").add(item_id))
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased. A score sums, over the item's words with repeats, a weight for the
    word's rarity times its saturated frequency in the document, both as whole numbers. Documents that share no
    word with an item, or score 0, are not listed for it, so an item can have fewer than ``k`` rows or none.

    Null and empty texts have no words. Equal scores rank by ascending ``doc_id`` (whole numbers; a null id
    last). Repeated documents are ranked as often as they come; equal items are searched once. Very long texts are
    read whole. Without documents or items there are no rows, and further columns are ignored.

    Items of more than ``SLICE_BYTES`` are searched slice by slice, each with one pass over the documents. That
    pass costs little beside the slice's matrix products, and neither the driver nor a task holds more than a slice.
    """
    found = [_search_slice(documents, slice_, items.schema["item_id"], k) for slice_ in _item_slices(items)]
    if not found:
        schema = T.StructType([items.schema["item_id"]]).add("rank", T.IntegerType()).add("doc_id", "long").add("score", "long")
        return documents.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found)
