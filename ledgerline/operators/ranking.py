"""Global order at scale: running totals, quantile scores and exact quantiles.

A running total over a global order is an unpartitioned window in plain
Spark, which runs in one task. Here the rows are range-partitioned on the
order into a fixed number of buckets, frozen with a reliable checkpoint so
every later pass sees the same buckets, summed per bucket, and each bucket's
offset (the sum of all earlier buckets) is added to a window that runs
inside the bucket. The offsets table has one row per bucket, so broadcasting
it is bounded by the bucket count, not by the data.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BUCKET = "_rank_bucket"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only in local mode when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-ckpt-"))
    return sc.getCheckpointDir()


def frozen(df: DataFrame) -> DataFrame:
    """A reliable, eager checkpoint of ``df``: later passes read it instead of recomputing its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _bucket_count(spark: SparkSession, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, buckets)
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def running_total(
    df: DataFrame,
    order_by: list[Column],
    value: str,
    out: str,
    partition_by: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one.

    Rows are ordered by ``order_by`` within each ``partition_by`` group (the
    whole table when empty). ``order_by`` must be a total order within a
    group. Runs an eager checkpoint of ``df``'s range-partitioned rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(partition_by or [])
    n = _bucket_count(spark, buckets)
    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order_by)
        .withColumn(_BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(_BUCKET, *keys).agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_BUCKET, *keys, F.sum("_bucket_total").over(before).alias("_offset"))
    inside = (
        Window.partitionBy(_BUCKET, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    zero = F.lit(0).cast(ranged.schema[value].dataType)
    return (
        ranged.join(F.broadcast(offsets), [_BUCKET, *keys])
        .withColumn(out, F.coalesce(F.col("_offset"), zero) + F.sum(value).over(inside))
        .drop(_BUCKET, "_offset")
    )


def quantile_cut_points(
    df: DataFrame, values: dict[str, Column], bins: int = 5, buckets: int | None = None
) -> dict[str, list[float]]:
    """Cut points of the rank scores of several values, from one distributed ranking pass.

    The score of a value with ``r`` rows strictly smaller out of ``n`` is
    ``max(1, ceil(bins * r / (n - 1)))`` (1 when ``n = 1``), so score <= k
    exactly when ``bins * r <= k * (n - 1)``. Cut point k is the largest value
    meeting that; a value's score is 1 plus the number of cut points below
    it. Distinct values are counted and ranked once for all measures together,
    and only ``bins - 1`` numbers per measure come back to the driver.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("_m"), c.cast("double").alias("_v")) for k, c in values.items()]))
        .alias("_x")
    ).select("_x._m", "_x._v")
    counts = long.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_total(counts, [F.col("_v").asc()], "_cnt", "_cum", partition_by=["_m"], buckets=buckets)
    sizes = ranked.groupBy("_m").agg(F.sum("_cnt").alias("_n"))  # one row per measure
    r = F.col("_cum") - F.col("_cnt")
    with_n = ranked.join(F.broadcast(sizes), "_m")
    cuts = with_n.groupBy("_m").agg(
        *[
            F.max(F.when(F.lit(bins) * r <= F.lit(k) * (F.col("_n") - 1), F.col("_v"))).alias(f"c{k}")
            for k in range(1, bins)
        ]
    )
    found = {row["_m"]: [row[f"c{k}"] for k in range(1, bins)] for row in cuts.collect()}
    return {name: found.get(name, []) for name in values}


def score_from_cuts(value: Column, cuts: list[float]) -> Column:
    """1 plus the number of cut points strictly below ``value``."""
    score = F.lit(1)
    for cut in cuts:
        if cut is not None:
            score = score + F.when(value.cast("double") > F.lit(float(cut)), 1).otherwise(0)
    return score.cast("int")


def exact_quantiles(long: DataFrame, group: str, value: str, qs: dict[str, float], buckets: int | None = None) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per ``group``, fully distributed.

    Position ``q * (n - 1)`` counted from 0 among the non-null values, as
    ``percentile`` computes it, but without holding a group's values in one
    task: distinct values are counted, ranked with ``running_total``, and only
    the values at the two ranks around each position are kept.
    Returns one row per group with one column per name in ``qs``. Meant for a few groups, such as measure
    names: the wanted ranks, one row per group and quantile, are broadcast.
    """
    vals = long.filter(F.col(value).isNotNull())
    counts = vals.groupBy(group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_total(counts, [F.col(value).asc()], "_cnt", "_cum", partition_by=[group], buckets=buckets)
    sizes = counts.groupBy(group).agg(F.sum("_cnt").alias("_n"))
    rows = []
    for name, q in qs.items():
        rows.append(
            sizes.select(
                group,
                F.lit(name).alias("_q"),
                (F.lit(float(q)) * (F.col("_n") - 1).cast("double")).alias("_pos"),
            )
        )
    targets = rows[0]
    for extra in rows[1:]:
        targets = targets.unionByName(extra)
    targets = targets.withColumns(
        {"_lo": F.floor("_pos").cast("long"), "_hi": F.ceil("_pos").cast("long")}
    )
    before = F.col("_cum") - F.col("_cnt")

    def at(rank: str) -> Column:
        return (before <= F.col(rank)) & (F.col(rank) < F.col("_cum"))

    lo_vals = ranked.join(F.broadcast(targets), group).filter(at("_lo")).select(
        group, "_q", "_pos", "_lo", "_hi", F.col(value).cast("double").alias("_lo_v")
    )
    hi_vals = ranked.join(F.broadcast(targets), group).filter(at("_hi")).select(
        group, "_q", F.col(value).cast("double").alias("_hi_v")
    )
    picked = lo_vals.join(hi_vals, [group, "_q"])
    interpolated = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo_v")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_lo_v") + (F.col("_pos") - F.col("_lo")) * F.col("_hi_v")
    )
    result = picked.select(group, "_q", interpolated.alias("_v"))
    return result.groupBy(group).pivot("_q", list(qs)).agg(F.first("_v"))
