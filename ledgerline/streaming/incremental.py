"""Incremental batch loads: merge newly landed lines by month, then upsert the country-month KPIs.

Each load takes the landed rows with ``ingested_at`` after the mark of the
last successful load and at or before a cut-off, cleans them, and replaces
only the ``YearMonth`` partitions they touch with those months' full clean
lines: the lines already loaded (``ingested_at`` at or before the mark) plus
the new ones. The stored silver table keeps ``ingested_at`` for this reason.
The mark is written last, so a load stopped part-way and run again rebuilds
the same partitions, and a load repeated with the same cut-off finds no new
rows and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import bronze as bronze_ops
from ledgerline.operators import countries
from ledgerline.operators import silver as silver_ops
from ledgerline.sources import schemas, tables
from ledgerline.streaming.monthly import month_filter

_CARRY = ("ingested_at",)


def read_mark(spark: SparkSession, marks_dir: str) -> dt.datetime | None:
    if not tables.table_exists(spark, marks_dir):
        return None
    return spark.read.parquet(marks_dir).agg(F.max("cutoff")).first()[0]


def write_mark(spark: SparkSession, marks_dir: str, cutoff: dt.datetime) -> None:
    tag = int(cutoff.timestamp() * 1_000_000)
    spark.createDataFrame([(cutoff,)], "cutoff timestamp").write.mode("overwrite").parquet(f"{marks_dir}/mark={tag}")


def _write_months(df: DataFrame, target: str) -> None:
    """Replace only the month partitions present in ``df``. They are switched when all are written, so ``df`` may read them."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("YearMonth").parquet(target)


def _replace_months(df: DataFrame, staging: str, target: str) -> None:
    """Stage the rows, then bring those of a month together and replace the month partitions present in them."""
    df.write.mode("overwrite").parquet(staging)
    _write_months(df.sparkSession.read.parquet(staging).hint("rebalance", F.col("YearMonth")), target)


def _clean(typed: DataFrame) -> DataFrame:
    return silver_ops.transactions_base(bronze_ops.with_amounts(typed, _CARRY), _CARRY)


def merge_landed_lines(spark: SparkSession, raw: DataFrame, root: str, cutoff: dt.datetime) -> list[str | None]:
    """One load of landed lines up to ``cutoff``; returns the months it touched."""
    return merge_typed_lines(spark, bronze_ops.typed_lines(raw, _CARRY), root, cutoff)


def merge_typed_lines(spark: SparkSession, typed: DataFrame, root: str, cutoff: dt.datetime) -> list[str | None]:
    """``merge_landed_lines`` for lines whose text is read already; ``typed`` has their ``ingested_at``.

    Lines move once, without the columns that follow from others: those of a day meet, so that no task has to sort a
    whole month, and only then get their amounts, the loaded ones again.
    """
    silver_dir, marks_dir = f"{root}/silver/transactions_base", f"{root}/state/marks"
    mark = read_mark(spark, marks_dir)
    window = F.col("ingested_at") <= F.lit(cutoff)
    if mark is not None:
        window = window & (F.col("ingested_at") > F.lit(mark))
    typed = typed.filter(window)
    touched = [r["YearMonth"] for r in _clean(typed).select("YearMonth").distinct().collect()]
    if touched:
        if tables.table_exists(spark, silver_dir):
            kept = spark.read.parquet(silver_dir).filter(month_filter(touched))
            kept = kept.filter(F.col("ingested_at") <= F.lit(mark)) if mark is not None else kept.limit(0)
            typed = kept.select(*typed.columns).unionByName(typed)
        _write_months(_clean(typed.hint("rebalance", F.col("InvoiceDate"))), silver_dir)
    write_mark(spark, marks_dir, cutoff)
    return touched


def read_loaded_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/silver/transactions_base").select(*schemas.SILVER_LINES.fieldNames())


def _months_landed_after(lines: DataFrame, mark: dt.datetime | None) -> list[str | None]:
    landed = lines if mark is None else lines.filter(F.col("ingested_at") > F.lit(mark))
    return [r["YearMonth"] for r in landed.select("YearMonth").distinct().collect()]


def restate_summaries(
    spark: SparkSession, root: str, summaries: dict[str, Callable[[DataFrame], DataFrame]], mark: dt.datetime | None
) -> None:
    """Recompute each summary for the months of lines landed after ``mark``; lines of other months are not read.

    The caller moves its mark when all its tables are written, so a run that was stopped is made good by the next.
    """
    months = _months_landed_after(spark.read.parquet(f"{root}/silver/transactions_base"), mark)
    if not months:
        return
    touched = read_loaded_lines(spark, root).filter(month_filter(months))
    for name, summarise in summaries.items():
        _replace_months(summarise(touched), f"{root}/state/staging/{name}", f"{root}/summaries/{name}")


def upsert_country_monthly(spark: SparkSession, root: str) -> None:
    """Bring the country-month KPIs up to date with the loaded lines.

    The KPI table has a mark of its own, written last, and the months to restate are those of all lines
    landed after it. So an upsert that was stopped, or never began after its load, is made good by the next.
    Affected rows: all rows of a touched month (its shares change) and each
    country's next row after a touched month (its growth base changes).
    """
    marks_dir = f"{root}/state/country_marks"
    done, loaded = read_mark(spark, marks_dir), read_mark(spark, f"{root}/state/marks")
    if loaded is None or loaded == done or not tables.table_exists(spark, f"{root}/silver/transactions_base"):
        return
    silver = spark.read.parquet(f"{root}/silver/transactions_base").filter(F.col("YearMonth").isNotNull())
    dated = _months_landed_after(silver, done)
    if dated:
        _restate_months(spark, root, dated, str(int(loaded.timestamp() * 1_000_000)))
    write_mark(spark, marks_dir, loaded)


def _restate_months(spark: SparkSession, root: str, dated: list[str], tag: str) -> None:
    measures_dir, result_dir = f"{root}/state/country_measures", f"{root}/gold/country_monthly_kpis"
    lines = silver_ops.load_transactions(read_loaded_lines(spark, root).filter(month_filter(dated)))
    _replace_months(countries.country_month_measures(lines), f"{root}/state/staging/measures-{tag}", measures_dir)
    measures = spark.read.parquet(measures_dir)
    prev_month = F.lag("YearMonth").over(Window.partitionBy("Country").orderBy("YearMonth"))
    following = (
        measures.select("YearMonth", prev_month.alias("_prev"))
        .filter(F.col("_prev").isin(dated))
        .select("YearMonth")
        .distinct()
    )
    affected = sorted(set(dated) | {r["YearMonth"] for r in following.collect()})
    rows = countries.country_kpis_from_measures(measures, affected)
    _replace_months(rows, f"{root}/state/staging/kpis-{tag}", result_dir)


COUNTRY_MONTHLY_COLUMNS = [
    "period", "YearMonth", "Country", "orders", "customers", "items_sold", "gmv", "returns_value",
    "return_units_abs", "net_sales", "cogs_net", "gp_net", "gross_margin_pct", "net_sales_share",
    "net_sales_mom", "aov", "return_rate_value", "return_rate_units",
]


def load_cutoffs(raw: DataFrame, loads: int = 4) -> list[dt.datetime]:
    """Cut-offs splitting the landed rows into ``loads`` daily-style loads; the last is the latest landing."""
    micros = F.unix_micros(F.col("ingested_at"))
    qs = [i / loads for i in range(1, loads)]
    row = raw.agg(F.percentile_approx(micros, qs, 1000).alias("q"), F.max(micros).alias("last")).first()
    points = sorted(set([int(v) for v in (row["q"] or [])] + ([int(row["last"])] if row["last"] is not None else [])))
    return [dt.datetime.fromtimestamp(p / 1_000_000, tz=dt.timezone.utc) for p in points]
