"""The distributed ranking helpers against plain single-machine computations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import exact_quantiles, quantile_cut_points, running_total, score_from_cuts


def test_running_total_equals_a_global_window(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.choice([0, 1, 1, 5, 10, -3]), rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, v long, w long")
    order = [F.col("v").desc(), F.col("key").asc()]
    got = {r["key"]: r["cum"] for r in running_total(df, order, "w", "cum", buckets=7).collect()}
    plain = df.withColumn("cum", F.sum("w").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    assert got == {r["key"]: r["cum"] for r in plain.collect()}


def test_running_total_per_group(spark):
    rows = [(g, i, 1) for g in ("a", "b", "c") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v long, w long")
    got = running_total(df, [F.col("v").asc()], "w", "cum", partition_by=["g"], buckets=5).collect()
    assert all(r["cum"] == r["v"] + 1 for r in got)


def brute_score(values, v, bins=5):
    n = len(values)
    if n == 1:
        return 1
    r = sum(1 for x in values if x < v)
    return max(1, -(-bins * r // (n - 1)))


@pytest.mark.parametrize("seed,n", [(1, 1), (2, 2), (3, 7), (4, 60), (5, 200)])
def test_score_cut_points_match_the_rank_formula(spark, seed, n):
    rnd = random.Random(seed)
    values = [float(rnd.choice([0, 1, 2, 2, 3, 10, 10, 50, -4])) for _ in range(n)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    cuts = quantile_cut_points(df, {"s": F.col("v")}, buckets=3)
    got = {r["id"]: r["s"] for r in df.select("id", score_from_cuts(F.col("v"), cuts["s"]).alias("s")).collect()}
    assert got == {i: brute_score(values, v) for i, v in enumerate(values)}


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = random.Random(11)
    data = {g: [float(rnd.randint(-50, 500)) / 4 for _ in range(rnd.randint(1, 300))] for g in ("x", "y", "z")}
    rows = [(g, v) for g, vs in data.items() for v in vs] + [("x", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["p25"], r["p50"], r["p95"]) for r in
           exact_quantiles(df, "g", "v", {"p25": 0.25, "p50": 0.5, "p95": 0.95}, buckets=4).collect()}
    for g, vs in data.items():
        want = tuple(float(np.percentile(vs, q, method="linear")) for q in (25, 50, 95))
        assert got[g] == pytest.approx(want, rel=1e-12, abs=1e-12)
