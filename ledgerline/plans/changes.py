"""What newly landed lines changed in the gold tables, by comparing two versions of each."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.sources import tables

#: What tells the rows of a gold table apart. The executive summary has one row.
KEYS = {
    "company_monthly_kpis": ["YearMonth"],
    "revenue_monthly": ["YearMonth"],
    "executive_summary": [],
    "country_monthly_kpis": ["Country", "YearMonth"],
    "country_kpis": ["Country"],
    "product_monthly_kpis": ["StockCode", "YearMonth"],
    "product_kpis": ["StockCode"],
    "product_abc": ["StockCode"],
    "customer_monthly_kpis": ["customer_id", "YearMonth"],
    "customer_kpis": ["CustomerID"],
    "customer_retention_monthly": ["period"],
    "returns_invoices": ["InvoiceNo"],
    "returns_by_product": ["StockCode"],
    "returns_by_country": ["Country"],
    "returns_monthly": ["YearMonth"],
}
_TOLERANCE = 1e-12


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows ``after`` adds, removes and changes. Nulls are equal, and so are doubles but for rounding noise.

    Both versions are grouped by key instead of joined, so null keys meet too.
    """
    keys = KEYS[name]
    values = [c for c in after.columns if c not in keys]
    sides = [df.select(*keys, F.struct(*values).alias("row"), F.lit(later).alias("later")) for later, df in enumerate((before, after))]
    matched = sides[0].unionByName(sides[1]).groupBy(*keys, *([] if keys else [F.lit(1)])).agg(
        *[F.any_value(F.when(F.col("later") == later, F.col("row")), True).alias(side) for later, side in enumerate(("old", "new"))]
    )

    def equal(c: str) -> F.Column:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        if dict(after.dtypes)[c] != "double":
            return old.eqNullSafe(new)
        near = F.abs(old - new) <= _TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        return old.eqNullSafe(new) | F.coalesce(near, F.lit(False))

    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return matched.agg(
        F.lit(name).alias("table_name"),
        F.count_if(old).alias("rows_before"),
        F.count_if(new).alias("rows_after"),
        F.count_if(new & ~old).alias("rows_added"),
        F.count_if(old & ~new).alias("rows_removed"),
        F.count_if(old & new & ~reduce(lambda a, b: a & b, map(equal, values))).alias("rows_changed"),
    )


def gold_changes(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Rows added, removed and changed in each gold table by the lines of the last ``days`` days before the latest landing.

    The gold tables are written twice, first without those lines. The earlier version stays readable meanwhile. Both
    come from the same silver lines, which keep their landing time, so the landed text is parsed and written once.
    """
    raw = tables.read_retail_lines(spark, tables.table_path(data_dir, "retail_lines"))
    latest = raw.agg(F.unix_micros(F.max("ingested_at"))).first()[0] or 0
    cutoff = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=latest) - dt.timedelta(days=days)
    root = f"{jobs.warehouse_root(spark, data_dir)}/changes"
    carry = ("ingested_at",)
    before = _gold_tables(jobs.Warehouse(spark, data_dir, root, carry=carry, landed_until=cutoff))
    after = _gold_tables(jobs.Warehouse(spark, data_dir, root, carry=carry))
    return reduce(
        DataFrame.unionByName,
        [table_changes(name, before[name] if name in before else df.limit(0), df) for name, df in after.items()],
    )


def _gold_tables(wh: jobs.Warehouse) -> dict[str, DataFrame]:
    """Every gold table, written anew; without any lines there is no executive summary."""
    empty = jobs.silver_lines_written(wh).isEmpty()
    names = [name for name in jobs.GOLD_TASK_ORDER if not (empty and name == "executive_summary")]
    jobs.run_tasks(wh, names)
    written = {name for name, _ in wh.written}
    return {name: wh.read("gold", name) for name in jobs.GOLD_TABLES if name in written}
