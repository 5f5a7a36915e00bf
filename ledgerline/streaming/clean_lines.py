"""Continuous cleaning of landed lines into the silver table, with a quarantine.

Two file-sink queries read the same landing folder: one appends clean lines
to the silver table partitioned by ``YearMonth``, the other appends rejected
lines to the quarantine. The file sink records each committed micro-batch in
its metadata log next to the offsets in the checkpoint, so a restart neither
loses nor repeats a row, and readers see committed files only. Late lines
simply land in their own month's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import bronze as bronze_ops
from ledgerline.operators import silver as silver_ops
from ledgerline.sources import schemas, tables
from ledgerline.streaming.landed import landed_stream


def start_clean_lines(spark: SparkSession, landing_dir: str, silver_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start both sink queries; returns them (call ``awaitTermination`` or ``stop``)."""
    raw = landed_stream(spark, landing_dir, max_files_per_trigger)
    bronze = bronze_ops.enrich_lines(raw)

    def sink(df: DataFrame, path: str, name: str, partition: str | None):
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/{name}").outputMode("append")
        if partition:
            writer = writer.partitionBy(partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(path)

    clean = sink(silver_ops.transactions_base(bronze), silver_dir, "silver", "YearMonth")
    rejected = sink(silver_ops.rejected_lines(bronze), quarantine_dir, "quarantine", None)
    return clean, rejected


def stream_clean_lines(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the cleaning streams over everything landed so far; return the silver table."""
    silver_dir, quarantine_dir = f"{root}/silver/transactions_base", f"{root}/quarantine/rejected_lines"
    for query in start_clean_lines(spark, landing_dir, silver_dir, quarantine_dir, f"{root}/checkpoints",
                                   max_files_per_trigger):
        query.awaitTermination()
    return tables.read_silver_lines(spark, silver_dir).select(*schemas.SILVER_LINES.fieldNames())
