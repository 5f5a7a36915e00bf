"""Sharding by sampled splitters: ranges of a key that hold nearly equal bytes.

Records are ordered by a hash of their text, then of their id, so copies are neighbours and yet a group of
copies of any size can be cut. A sample drawn in proportion to record size gives the first boundaries.
The exact size of each range is then measured, and a range that is overfull, because a shard boundary
falls well inside it, is sampled again and subdivided. Only samples and one row per range reach the driver.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.text import unit_hash

#: Sampled records for each new range.
SAMPLES = 16


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus 16 for the record's frame; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def sort_key(record_id: Column, text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(record_id).alias("b"))


def range_of(key: Column, splitters: list[tuple[int, int]]) -> Column:
    """The number of splitters at or below ``key``, found by binary search."""
    if not splitters:
        return F.lit(0)
    table = F.from_json(
        F.lit(json.dumps([{"a": a, "b": b} for a, b in splitters])), "array<struct<a:bigint,b:bigint>>"
    )
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(key >= F.get(table, at + step - 1), at + step).otherwise(at)
    )


def _sampled_splitters(records: DataFrame, pieces: dict[int, tuple[int, int]]) -> list[tuple[int, int]]:
    """Quantile boundaries inside ranges. ``pieces``: range -> (its size, number of pieces wanted)."""
    spark = records.sparkSession
    wanted = F.broadcast(
        spark.createDataFrame([(r, s, n) for r, (s, n) in pieces.items()], "range int, range_size long, pieces int")
    )
    step = F.col("range_size") / (F.col("pieces") * SAMPLES)
    sample = (
        records.join(wanted, "range")
        .filter(unit_hash(F.lit("splitters"), "key", "range_size") < F.col("size") / step)
        .withColumn("weight", F.greatest(F.col("size").cast("double"), step))
    )
    by_key = Window.partitionBy("range").orderBy("key")
    quantile = F.floor(
        F.sum("weight").over(by_key) * F.col("pieces") / F.sum("weight").over(Window.partitionBy("range"))
    )
    cut = sample.withColumn("quantile", quantile).groupBy("range", "quantile").agg(F.min("key").alias("key"))
    return [(r.key.a, r.key.b) for r in cut.filter("quantile > 0").collect()]


def size_splitters(
    records: DataFrame, n_shards: int, tolerance: float = 0.005, rows_per_range: int = 1_000_000
) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Boundaries for ``records`` (key, size) and, for each range: its shard, size and row count.

    Subdividing ends when the range around each shard boundary holds less than ``tolerance`` of a shard,
    or a single key.
    """
    total, rows = records.agg(F.sum("size"), F.count("*")).first()
    if not rows:
        return [], []
    splitters: list[tuple[int, int]] = []
    ranges = {0: (total, rows)}
    pieces = {0: (total, max(4 * n_shards, rows // rows_per_range))}
    while pieces:
        placed = records.withColumn("range", range_of(F.col("key"), splitters))
        found = sorted({*splitters, *_sampled_splitters(placed, pieces)})
        if len(found) == len(splitters):
            break
        splitters = found
        counts = records.groupBy(range_of(F.col("key"), splitters).alias("range")).agg(F.sum("size"), F.count("*"))
        ranges = {r: (size, n) for r, size, n in counts.collect()}
        sizes = [ranges.get(r, (0, 0))[0] for r in range(len(splitters) + 1)]
        ends = list(accumulate(sizes))
        pieces = {
            r: (size, 32)
            for r, (size, end) in enumerate(zip(sizes, ends))
            if size > tolerance * total / n_shards
            and ranges[r][1] > 1
            and (end - 1) * n_shards // total > (end - size) * n_shards // total
        }
    placed, before = [], 0
    for r in range(len(splitters) + 1):
        size, n = ranges.get(r, (0, 0))
        placed.append((min(n_shards - 1, (2 * before + size) * n_shards // (2 * total)), size, n))
        before += size
    return splitters, placed


def assign_shards(documents: DataFrame, n_shards: int = 40) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    Shards hold nearly the same bytes; slots count from 0 without gaps in each shard. A null text counts
    as an empty one. Repeated rows are separate records with slots of their own. No rows give no rows;
    other columns are ignored.
    """
    text = F.col("text")
    records = staged(
        documents.select(
            "doc_id",
            record_size(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            sort_key(F.col("doc_id"), text).alias("key"),
        )
    )
    splitters, ranges = size_splitters(records, n_shards)
    first_slot: list[int] = []
    taken = [0] * n_shards
    for shard, _, n in ranges:
        first_slot.append(taken[shard])
        taken[shard] += n
    places = records.sparkSession.createDataFrame(
        [(r, shard, first) for r, ((shard, _, _), first) in enumerate(zip(ranges, first_slot))],
        "range int, shard int, first_slot long",
    )
    in_range = Window.partitionBy("range").orderBy("key", "doc_id")
    return (
        records.withColumn("range", range_of(F.col("key"), splitters))
        .withColumn("row", F.row_number().over(in_range))
        .join(F.broadcast(places), "range")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row") - 1).alias("slot"))
    )


def with_shard(documents: DataFrame, n_shards: int = 40) -> DataFrame:
    """All rows and columns of ``documents``, and ``shard``.

    The shard is a column expression on the row's own key, so texts are neither joined nor shuffled. A
    column of that name in the input is replaced.
    """
    text = F.col("text")
    records = staged(documents.select(record_size(text).alias("size"), sort_key(F.col("doc_id"), text).alias("key")))
    splitters, ranges = size_splitters(records, n_shards)
    shard_of = F.from_json(F.lit(json.dumps([shard for shard, _, _ in ranges])), "array<int>")
    return documents.withColumn("shard", F.get(shard_of, range_of(sort_key(F.col("doc_id"), text), splitters)))
