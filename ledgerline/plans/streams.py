"""Streaming queries over a data folder.

The folder holds retail_lines as one Parquet file. To stream it in landing
order, a landing copy is made once: the rows are range-partitioned on
ingested_at into several files, as a landing process would have written
them. More lines make more files, not larger ones. The library streams that folder; each call uses a fresh output folder.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline import streaming
from ledgerline.plans.jobs import warehouse_root
from ledgerline.sources import tables

LANDING_FILES = 8
LINES_PER_FILE = 1_000_000


def landing_dir(spark: SparkSession, sf_dir: str, lines_per_file: int = LINES_PER_FILE) -> str:
    path = f"{warehouse_root(spark, sf_dir)}/landing/retail_lines"
    if not tables.table_exists(spark, f"{path}/_SUCCESS"):
        raw = tables.read_retail_lines(spark, tables.table_path(sf_dir, "retail_lines"))
        files = max(LANDING_FILES, math.ceil(raw.count() / lines_per_file))
        raw.repartitionByRange(files, "ingested_at").sortWithinPartitions("ingested_at").write.mode(
            "overwrite"
        ).parquet(path)
    return path


def _fresh(spark: SparkSession, sf_dir: str, name: str) -> str:
    return f"{warehouse_root(spark, sf_dir)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def stream_clean_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return streaming.stream_clean_lines(spark, landing_dir(spark, sf_dir), _fresh(spark, sf_dir, "clean"))


def stream_company_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return streaming.stream_company_monthly(spark, landing_dir(spark, sf_dir), _fresh(spark, sf_dir, "company"))


def stream_country_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return streaming.stream_country_monthly(spark, landing_dir(spark, sf_dir), _fresh(spark, sf_dir, "country"))


def stream_customer_monthly_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    return streaming.stream_customer_monthly_base(spark, landing_dir(spark, sf_dir), _fresh(spark, sf_dir, "customer"))


def stream_returns_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return streaming.stream_returns_monthly(spark, landing_dir(spark, sf_dir), _fresh(spark, sf_dir, "returns"))
