"""Monthly KPI tables kept current while lines land, late lines included.

Each micro-batch (``foreachBatch``) writes the invoice summary of its cleaned
lines to a folder named after the batch id, then recomputes the measures of
only the months the batch touched from all summaries of those months
(partition-pruned by ``YearMonth``) and replaces those month partitions of the
measures table. Distinct counts stay exact because a summary names its invoices
and customers, and a touched month is always recounted, never added up across
batches. A batch replayed after a restart
has the same id and the same files, so it overwrites its own folder and the
same month partitions: nothing is counted twice. The final table (ratios,
growth, rounding) is derived from the month measures, which are small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import company, countries, customers, returns
from ledgerline.operators.summaries import invoice_summary
from ledgerline.streaming.landed import gold_stream, landed_stream

def month_filter(months: list[str | None]) -> F.Column:
    known = [mth for mth in months if mth is not None]
    cond = F.col("YearMonth").isin(known) if known else F.lit(False)
    return cond | F.col("YearMonth").isNull() if None in months else cond


def run_monthly_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    measures: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything landed so far and return the month-partitioned measures table.

    ``measures`` must need only what the invoice summary keeps of the lines, which leaves out their products.
    """
    invoices_dir, measures_dir = f"{root}/invoices", f"{root}/measures"

    def process(batch: DataFrame, batch_id: int) -> None:
        invoices = invoice_summary(batch)
        invoices.hint("rebalance", F.col("YearMonth")).write.mode("overwrite").partitionBy("YearMonth").parquet(
            f"{invoices_dir}/batch={batch_id}"
        )
        written = spark.read.schema(invoices.schema).parquet(f"{invoices_dir}/batch={batch_id}")
        touched = [r["YearMonth"] for r in written.select("YearMonth").distinct().collect()]
        dated = [mth for mth in touched if mth is not None]
        if not dated:
            return
        schema = T.StructType([*invoices.schema.fields, T.StructField("batch", T.LongType())])
        landed = spark.read.schema(schema).parquet(invoices_dir)
        fresh = measures(landed.filter(month_filter(dated)).drop("batch"))
        (
            fresh.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("YearMonth")
            .parquet(measures_dir)
        )

    query = (
        gold_stream(landed_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(measures_dir)


def stream_company_monthly(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    monthly = run_monthly_stream(spark, landing_dir, root, company.company_month_measures, max_files_per_trigger)
    return company.company_kpis_from_measures(monthly)


def stream_country_monthly(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shares and growth come from the kept measures of all months, so late lines restate them too."""
    monthly = run_monthly_stream(spark, landing_dir, root, countries.country_month_measures, max_files_per_trigger)
    return countries.country_kpis_from_measures(monthly)


def stream_customer_monthly_base(
    spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    monthly = run_monthly_stream(spark, landing_dir, root, customers.customer_monthly_base, max_files_per_trigger)
    return monthly.select(*customers.MONTHLY_BASE_COLUMNS)


def stream_returns_monthly(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    monthly = run_monthly_stream(spark, landing_dir, root, returns.returns_month_measures, max_files_per_trigger)
    return returns.returns_monthly_from_measures(monthly)
