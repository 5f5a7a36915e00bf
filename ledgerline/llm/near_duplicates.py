"""Near-duplicate documents by SuperMinHash.

1. Every text becomes the set of its five-word shingles and a SuperMinHash signature. Texts with equal sets
   are one class, which its smallest doc_id stands for, so exact copies cost nothing further.
2. Classes that agree in a band of the signature share a bucket. Buckets with the same members count once.
3. Inside a bucket the full sets are compared by a search that starts at one member and reaches the others
   link by link: a member that is reached needs no more comparisons. Only one link per member leaves the task.
   A bucket with many shingles is cut into blocks, and its first member, the head, joins each of them. Members
   that are connected to the head are thereby connected to each other. Only the others, few where a bucket
   holds near copies of one text, are then compared with the other blocks.
4. Links are grouped by a distributed union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.hashing import mixed, shingle_sets, text_blocks
from ledgerline.llm.staging import staged

#: Signature places, and bands of them. At a similarity of 0.75 a pair misses all bands once in 190,000.
PLACES, BANDS = 128, 32
#: Two sets are linked if 100 * shared >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 75
#: Shingles of a bucket that one block holds; a task compares two blocks at most.
BLOCK_SHINGLES = 1_000_000

_STEP = 0x9E3779B97F4A7C15


def _place(keys: np.ndarray, step: int) -> np.ndarray:
    """Where each element ranks at a step; over all steps, a permutation of the places that depends on the element."""
    x = np.full(len(keys), step, dtype=np.uint64)
    for shift in (0, 14, 28):
        own = keys >> np.uint64(shift)
        x = (x * (own | np.uint64(1)) + (own >> np.uint64(7))) & np.uint64(PLACES - 1)
        x ^= x >> np.uint64(3)
    return x.astype(np.int64)


def signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``PLACES`` values for each set of 64-bit elements.

    At each step every element takes one more place of its own permutation. The smallest value wins a place
    at the first step that reaches it, so a set is finished, and leaves, as soon as all places are taken.
    """
    n_sets = len(offsets) - 1
    result = np.zeros(n_sets * PLACES, dtype=np.uint64)
    empty = np.ones(n_sets * PLACES, dtype=bool)
    owner = np.repeat(np.arange(n_sets), np.diff(offsets))
    keys = mixed(elements + np.uint64(0x51ED270B))
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    for step in range(PLACES):
        if not len(elements):
            break
        at = owner * PLACES + _place(keys, step)
        open_ = empty[at]
        at, values = at[open_], mixed(elements[open_] + np.uint64((step + 1) * _STEP % (1 << 64)))
        best = np.full(len(result), none) if step == 0 else best
        np.minimum.at(best, at, values)
        result[at] = best[at]
        empty[at] = False
        unfinished = empty.reshape(n_sets, PLACES).any(axis=1)[owner]
        if not unfinished.all():
            elements, keys, owner = elements[unfinished], keys[unfinished], owner[unfinished]
    return result.reshape(n_sets, PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(len(signature), BANDS, PLACES // BANDS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.zeros((len(rows), 1), np.uint64)
    for k in range(rows.shape[2]):
        keys = mixed(keys * np.uint64(_STEP) + rows[:, :, k])
    return keys


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_blocks(batch):
            elements, offsets = shingle_sets(rows.column("text"))
            keys = []
            for salt in (1, 2):
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(elements + np.uint64(salt)))))
                keys.append((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64))
            bands = band_keys(signatures(elements, offsets)).view(np.int64)
            starts = np.arange(len(bands) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    *map(pa.array, keys),
                    pa.ListArray.from_arrays(pa.array(starts), pa.array(bands.ravel())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_blocks(batch):
            elements, offsets = shingle_sets(rows.column("text"))
            sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(elements.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["member", "shingles"])


def reached(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Group number of each set, where sets in a group are connected by similar pairs.

    Each set is compared once with those that no earlier set has reached.
    """
    sizes = np.diff(offsets)
    codes = np.unique(elements, return_inverse=True)[1]
    common = np.add.reduceat(np.bincount(codes)[codes], offsets[:-1]) / sizes
    left = np.argsort(-common, kind="stable")  # sets that share most come first and reach many at once
    group = np.empty(len(sizes), dtype=np.int64)
    own = np.zeros(len(elements), dtype=bool)

    def gathered(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.concatenate(([0], np.cumsum(sizes[sets])))
        return codes[np.repeat(offsets[sets] - starts[:-1], sizes[sets]) + np.arange(starts[-1])], starts[:-1]

    while len(left):
        queue, left = [left[0]], left[1:]
        group[queue[0]] = queue[0]
        others, starts = gathered(left)
        while queue and len(left):
            at = queue.pop(0)
            mine = codes[offsets[at] : offsets[at + 1]]
            own[mine] = True
            shared = np.add.reduceat(own[others], starts, dtype=np.int64)
            own[mine] = False
            similar = 100 * shared >= SIMILAR_PERCENT * (sizes[at] + sizes[left] - shared)
            if similar.any():
                group[left[similar]] = group[at]
                queue += left[similar].tolist()
                left = left[~similar]
                others, starts = gathered(left)
    return group


def _linked(together: pa.Table) -> pa.Table:
    """Each member of a bucket's block as ``high``, with the smallest member it is connected to as ``low``.

    ``reached`` is false for members that are not connected to the block's head, where it has one.
    """
    together = together.combine_chunks()
    members, sets = together.column("member"), together.column("shingles").combine_chunks()
    offsets = sets.offsets.to_numpy().astype(np.int64)
    elements = sets.values.to_numpy()[offsets[0] : offsets[-1]]
    rows = pa.table({"bucket": together["bucket"], "high": members, "group": reached(elements, offsets - offsets[0]), "head": together["head"]})
    groups = rows.group_by("group").aggregate([("high", "min"), ("head", "any")])
    links = rows.join(groups, "group")
    found = links["head_any"] if pc.any(rows["head"]).as_py() else pa.array(np.ones(len(links), dtype=bool))
    return pa.table({"bucket": links["bucket"], "high": links["high"], "low": links["high_min"], "reached": found})


def _compared(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """The connections of members placed together: rows of ``bucket``, ``i``, ``j``, ``member`` and ``head``."""
    id_type = texts.schema["doc_id"].dataType
    candidates = placed.select(F.col("member").alias("doc_id")).distinct()
    # Candidates grow with the corpus, so they are never broadcast.
    sets = texts.join(candidates.hint("merge"), "doc_id", "left_semi").mapInArrow(
        _shingled, T.StructType().add("member", id_type).add("shingles", T.ArrayType(T.LongType()))
    )
    schema = T.StructType().add("bucket", "long").add("high", id_type).add("low", id_type).add("reached", "boolean")
    return staged(placed.join(sets, "member").groupBy("bucket", "i", "j").applyInArrow(_linked, schema))


def _links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs that connect the similar members of each bucket, from rows of ``bucket``, ``member``, ``n_shingles`` and ``blocks``."""
    none, own = F.lit(0).alias("j"), F.pmod(F.xxhash64("member"), "blocks").cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    heads = members.filter("blocks > 1").groupBy("bucket", "blocks").agg(F.min("member").alias("member"))
    first = _compared(
        texts,
        members.select("bucket", own.alias("i"), none, "member", F.lit(False).alias("head")).unionByName(
            heads.select("bucket", every_block.alias("i"), none, "member", F.lit(True).alias("head"))
        ),
    )
    links, left = first, first.filter("NOT reached").select("bucket", F.col("high").alias("member"))
    if not left.isEmpty():
        left = members.join(left, ["bucket", "member"])
        parts = left.groupBy("bucket").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("member"), "parts").cast("int")
        every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        second = left.join(parts, "bucket").select("bucket", every_block.alias("i"), part.alias("j"), "member").unionByName(
            members.join(parts, "bucket").select("bucket", own.alias("i"), every_part.alias("j"), "member")
        )
        links = links.unionByName(_compared(texts, second.distinct().withColumn("head", F.lit(False))))
    return links.filter("high > low").select("high", "low")


def union_find(links: DataFrame) -> DataFrame:
    """``high`` and ``low`` for each linked id but the smallest of its component, which is ``low``.

    Each round hangs the neighbours of an id on the smallest of them, first the larger, then the smaller
    ones, so long chains shrink fast. Takes pairs with ``high`` > ``low``.
    """
    links = staged(links.distinct())
    state = None
    while True:
        both = links.union(links.select("low", "high").toDF("high", "low")).toDF("id", "other")
        least = both.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
        larger = both.filter("other > id").join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        hung = larger.join(least, "high")
        smaller = hung.select("high", F.col("least").alias("low")).union(
            hung.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        links = staged(smaller.distinct())
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state:
            return links
        state = found


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    A component is all documents connected by similar pairs; its smallest doc_id names it and is kept. Null,
    empty and blank texts have no shingles and are linked with nothing. A row without a doc_id has no
    component and is kept. Rows that repeat a doc_id are returned as often as they come. No rows give no
    rows; further columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType
    longs = T.ArrayType(T.LongType())
    texts = documents.select("doc_id", "text")
    signed = staged(
        texts.mapInArrow(
            _signed,
            T.StructType()
            .add("doc_id", id_type)
            .add("n_shingles", "long")
            .add("set_a", "long")
            .add("set_b", "long")
            .add("bands", longs),
        )
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = staged(
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("member"), F.any_value("bands").alias("bands"))
    )
    banded = classes.select("member", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.sum("n_shingles").alias("shingles"),
            F.bit_xor(F.xxhash64("member")).alias("who"),
            F.bit_xor(F.xxhash64(F.lit("again"), "member")).alias("who_again"),
        )
        .filter("members > 1")
        .groupBy("members", "shingles", "who", "who_again")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    roots = union_find(_links(texts, staged(banded.join(buckets, "bucket"))))
    components = classes.join(roots, classes["member"] == roots["high"], "left").select(
        *same_set, F.coalesce("low", "member").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(components, same_set, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are kept, one for each component; of rows that repeat a doc_id, one stays."""
    kept = near_duplicates(documents).filter("kept").groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows"))
    rows = documents.select(F.struct("*").alias("document"))
    rows = rows.join(kept, rows["document.doc_id"].eqNullSafe(kept["_id"])).withColumn("single", F.expr("_rows = 1 OR _id IS NULL"))
    repeated = rows.filter("NOT single").dropDuplicates(["_id"])
    return rows.filter("single").unionByName(repeated).select("document.*")
