"""Landed lines as a stream, cleaned exactly as the batch layers clean them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import bronze as bronze_ops
from ledgerline.operators import silver as silver_ops
from ledgerline.sources import schemas


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first, with the fixed landed schema.

    A micro-batch takes all files that have landed, or ``max_files_per_trigger`` at most when given.
    """
    reader = spark.readStream.schema(schemas.RAW_LINES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def bronze_stream(raw: DataFrame) -> DataFrame:
    return bronze_ops.enrich_lines(raw)


def silver_stream(raw: DataFrame) -> DataFrame:
    return silver_ops.transactions_base(bronze_ops.enrich_lines(raw))


def gold_stream(raw: DataFrame) -> DataFrame:
    return silver_ops.load_transactions(silver_stream(raw))
