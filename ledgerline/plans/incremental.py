"""Incremental loads over a data folder, as (spark, data_dir) entry points.

The landed lines are loaded in several runs whose cut-offs split
``ingested_at`` into roughly equal loads, the last one reaching the latest
landing; each run writes under a fresh folder of the warehouse root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.jobs import warehouse_root
from ledgerline.sources import tables
from ledgerline.streaming import incremental


def run_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{warehouse_root(spark, data_dir)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def incremental_lines_merge(spark: SparkSession, data_dir: str, loads: int = 4) -> DataFrame:
    """Load the landed lines in ``loads`` runs, replacing touched months; return the silver lines."""
    raw = tables.read_retail_lines(spark, tables.table_path(data_dir, "retail_lines"))
    root = run_root(spark, data_dir, "lines-merge")
    for cutoff in incremental.load_cutoffs(raw, loads):
        incremental.merge_landed_lines(spark, raw, root, cutoff)
    return incremental.read_loaded_lines(spark, root)


def incremental_country_monthly_upsert(spark: SparkSession, data_dir: str, loads: int = 4) -> DataFrame:
    """After each load, upsert the country-month KPI rows it affects; return the KPI table."""
    raw = tables.read_retail_lines(spark, tables.table_path(data_dir, "retail_lines"))
    root = run_root(spark, data_dir, "country-upsert")
    for cutoff in incremental.load_cutoffs(raw, loads):
        incremental.merge_landed_lines(spark, raw, root, cutoff)
        incremental.upsert_country_monthly(spark, root)
    return spark.read.parquet(f"{root}/gold/country_monthly_kpis").select(*incremental.COUNTRY_MONTHLY_COLUMNS)
