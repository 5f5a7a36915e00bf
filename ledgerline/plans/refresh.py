"""The daily job: newly landed lines through bronze and silver, then every gold table."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import bronze as bronze_ops
from ledgerline.operators import quality
from ledgerline.operators import silver as silver_ops
from ledgerline.plans import jobs
from ledgerline.plans.incremental import run_root
from ledgerline.sources import schemas, tables
from ledgerline.streaming import incremental

log = logging.getLogger(__name__)

#: The landed column that bronze lines keep here.
LANDED = ("ingested_at",)


class LoadedWarehouse(jobs.Warehouse):
    """A warehouse whose line tables and summaries come from loads, which replace months or add folders in place."""

    _LOADED = {"bronze_enrich", "rejected_lines", "transactions_base", *jobs.SUMMARIES}

    def current(self, layer: str, name: str, tag: str | None = None) -> str | None:
        if name not in self._LOADED:
            return super().current(layer, name, tag)
        path = self.path(layer, name)
        return path if tables.table_exists(self.spark, path) else None


def refresh(wh: LoadedWarehouse, cutoff: dt.datetime) -> None:
    """Take the lines landed since the last run and up to ``cutoff``, and bring every table up to date.

    Bronze and rejected lines are kept in one folder per run, named after the mark that the run started from. The
    landed text is read once: silver lines come from the bronze lines, which keep ``ingested_at`` for that. The line
    summaries are restated for the months that new lines touch, and most gold tables are built from them.
    The mark moves last, so a run that was stopped is followed by one that replaces its folders.
    """
    marks_dir = f"{wh.root}/state/refresh_marks"
    mark = incremental.read_mark(wh.spark, marks_dir)
    if mark is not None and cutoff.timestamp() <= mark.timestamp():
        return
    raw = tables.read_retail_lines(wh.spark, tables.table_path(wh.data_dir, "retail_lines"))
    landed = raw.filter(F.col("ingested_at") <= F.lit(cutoff))
    if mark is not None:
        landed = landed.filter(F.col("ingested_at") > F.lit(mark))
    load = f"load={int(mark.timestamp() * 1_000_000) if mark else 0}"

    bronze_dir = wh.path("bronze", "bronze_enrich")
    bronze_ops.enrich_lines(landed, LANDED).write.mode("overwrite").parquet(f"{bronze_dir}/{load}")
    new = wh.spark.read.schema(T.StructType([*schemas.BRONZE_LINES, raw.schema["ingested_at"]])).parquet(f"{bronze_dir}/{load}")
    rejected_dir = wh.path("quarantine", "rejected_lines")
    silver_ops.rejected_lines(new).write.mode("overwrite").parquet(f"{rejected_dir}/{load}")
    wh.write(bronze_ops.bronze_profile(wh.spark.read.schema(schemas.BRONZE_LINES).parquet(bronze_dir)), "reports", "bronze_profile")

    incremental.merge_typed_lines(wh.spark, bronze_ops.without_amounts(new, LANDED), wh.root, cutoff)
    if wh.exists("silver", "transactions_base"):
        lines = wh.read("silver", "transactions_base")
        breaches = quality.contract_violations(lines).collect()
        for row in breaches:
            log.warning("silver lines: %s %s fails on %d rows", row["column"], row["rule"], row["failures"])
        incremental.restate_summaries(wh.spark, wh.root, jobs.SUMMARIES, mark)
        jobs.run_tasks(wh, list(jobs.GOLD_TASK_ORDER))
    incremental.write_mark(wh.spark, marks_dir, cutoff)


def refreshed_tables(wh: LoadedWarehouse) -> dict[str, DataFrame]:
    """Every table that the daily job keeps, by name."""
    kept = {
        "bronze_enrich": wh.read("bronze", "bronze_enrich"),
        "bronze_profile": wh.read("reports", "bronze_profile"),
        "transactions_base": wh.read("silver", "transactions_base"),
        "rejected_lines": wh.read("quarantine", "rejected_lines"),
    }
    return {name: df.drop("load", *LANDED) for name, df in kept.items()} | jobs.read_gold(wh)


def daily_refresh(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Run the daily job ``loads`` times, up to the latest landing; report rows and net sales of each table."""
    wh = LoadedWarehouse(spark, data_dir, run_root(spark, data_dir, "daily"))
    raw = tables.read_retail_lines(spark, tables.table_path(data_dir, "retail_lines"))
    for cutoff in incremental.load_cutoffs(raw, loads):
        refresh(wh, cutoff)
    reports = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            (F.sum("net_sales") if "net_sales" in df.columns else F.lit(None)).cast("double").alias("net_sales"),
        )
        for name, df in refreshed_tables(wh).items()
    ]
    return reduce(DataFrame.unionByName, reports)
