"""Readers for the input tables of a data folder.

A data folder holds one Parquet table per input: ``retail_lines``,
``product_labels``, ``customers_snapshot`` and ``customers_monthly``. Each is
read with its fixed schema, so column pruning and filters reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def on_file_system(spark: SparkSession, path: str):
    """A path and the Hadoop file system it lies on, which also serves plain and ``file:/`` paths."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local or distributed)."""
    hpath, fs = on_file_system(spark, path)
    return fs.exists(hpath)


def table_state(spark: SparkSession, path: str) -> str:
    """Size and time of the last change of a table, or an empty text when there is none."""
    hpath, fs = on_file_system(spark, path)
    if not fs.exists(hpath):
        return ""
    return f"{fs.getContentSummary(hpath).getLength()}@{fs.getFileStatus(hpath).getModificationTime()}"


def read_retail_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed invoice lines, all business fields as text."""
    return spark.read.schema(schemas.RAW_LINES).parquet(path)


def read_retail_lines_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Landed invoice lines from a headered UTF-8 CSV export, every field as text.

    Empty fields are null; nothing is trimmed or inferred, so the same
    parsing rules apply as to the Parquet landing. ``ingested_at`` and
    ``source_file`` are null when the export lacks them. Where fields may hold
    ``line_breaks``, one task reads a whole file; without them, a large file
    is split among many.
    """
    text = schemas.RAW_LINES.fieldNames()[:10]
    df = (
        spark.read.options(header="true", encoding="UTF-8", quote='"', escape='"', multiLine=line_breaks,
                           ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", enforceSchema="false")
        .schema(T.StructType([T.StructField(c, T.StringType()) for c in text]))
        .csv(path)
    )
    return df.select(
        *text,
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.input_file_name().alias("source_file"),
    )


def read_product_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PRODUCT_LABELS).parquet(path)


def read_customers_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CUSTOMERS_SNAPSHOT).parquet(path)


def read_customers_monthly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CUSTOMERS_MONTHLY).parquet(path)


def read_silver_lines(spark: SparkSession, path: str, landed_until: dt.datetime | None = None) -> DataFrame:
    """A written silver lines table (partitioned by YearMonth), with ``landed_until`` only the lines landed by then."""
    lines = spark.read.schema(T.StructType([*schemas.SILVER_LINES, schemas.RAW_LINES["ingested_at"]])).parquet(path)
    if landed_until is not None:
        lines = lines.filter(F.col("ingested_at") <= F.lit(landed_until))
    return lines.select(*schemas.SILVER_LINES.fieldNames())
