"""The line layers of a data folder, built lazily from the landed tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import bronze as bronze_ops
from ledgerline.operators import silver as silver_ops
from ledgerline.sources import tables


def bronze_lines(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return bronze_ops.enrich_lines(tables.read_retail_lines(spark, tables.table_path(data_dir, "retail_lines")), carry)


def bronze_lines_by_day(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bronze lines of which those of a day are together, for writing by month. They move before amounts are added."""
    raw = tables.read_retail_lines(spark, tables.table_path(data_dir, "retail_lines"))
    typed = bronze_ops.typed_lines(raw, carry).hint("rebalance", F.col("InvoiceDate"))
    return bronze_ops.with_amounts(typed, carry)


def lines_state(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> str:
    """A short name for the landed lines as they are now; it changes with them, and with the landed columns to keep."""
    state = tables.table_state(spark, tables.table_path(data_dir, "retail_lines"))
    return hashlib.sha1(f"{state}|{','.join(carry)}".encode()).hexdigest()[:12]


def silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.transactions_base(bronze_lines(spark, data_dir))


def gold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.load_transactions(silver_lines(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Clean catalog labels, or None when the folder has no label table."""
    path = tables.table_path(data_dir, "product_labels")
    if not tables.table_exists(spark, path):
        return None
    return silver_ops.product_labels_clean(tables.read_product_labels(spark, path))


def customer_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """The CRM snapshot and monthly feeds, or None unless both exist."""
    snap = tables.table_path(data_dir, "customers_snapshot")
    monthly = tables.table_path(data_dir, "customers_monthly")
    if not (tables.table_exists(spark, snap) and tables.table_exists(spark, monthly)):
        return None
    return tables.read_customers_snapshot(spark, snap), tables.read_customers_monthly(spark, monthly)


def customers_monthly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_customers_monthly(spark, tables.table_path(data_dir, "customers_monthly"))
