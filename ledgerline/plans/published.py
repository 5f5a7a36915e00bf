"""Table queries that keep their result, each taking (spark, data_dir).

Each writes the next version of its table under the warehouse root and returns it as read back; later writes do not
disturb it. They read the silver lines and summaries that are written already, so the landed text is parsed once for
all of them, and again only after it has changed. Rows that break a table's contract are counted and warned about.
The queries in ``batch`` give the same rows from the landed text without writing anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.silver import load_transactions as load_lines
from ledgerline.plans import batch, jobs

Query = Callable[[SparkSession, str], DataFrame]


def _kept(name: str, from_feeds: bool = False) -> Query:
    """The query that builds, writes and returns the silver or gold table ``name``."""
    layer = "gold" if name in jobs.GOLD_TABLES else "silver"

    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        wh = jobs.Warehouse.for_data(spark, data_dir, use_feeds=from_feeds)
        jobs.write_table(wh, name)
        return wh.read(layer, name)

    query.__name__ = name
    query.__doc__ = f"Write and return the {layer} table ``{name}``."
    return query


def _kept_as_computed(layer: str, build: Query) -> Query:
    """``build``, which reads the landed lines, as a query that writes its result and returns the written table."""

    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        wh = jobs.Warehouse.for_data(spark, data_dir)
        wh.write(build(spark, data_dir), layer, build.__name__)
        return wh.read(layer, build.__name__)

    query.__name__ = build.__name__
    query.__doc__ = f"Write and return ``{build.__name__}``."
    return query


# Bronze lines, their profile, and the sale lines that cleaning rejects.
bronze_enrich = _kept_as_computed("bronze", batch.bronze_enrich)
bronze_profile = _kept_as_computed("reports", batch.bronze_profile)
rejected_lines = _kept_as_computed("quarantine", batch.rejected_lines)


def transactions_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver lines by month, warn about dropped sale lines, and return the lines."""
    wh = jobs.Warehouse.for_data(spark, data_dir)
    jobs.write_silver_lines(wh)
    return wh.read("silver", "transactions_base")


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver lines as the gold tables use them; writing them checks them against the line contract."""
    return load_lines(transactions_base(spark, data_dir))


# Silver tables.
invoices_fact = _kept("invoices_fact")
credit_notes_fact = _kept("credit_notes_fact")
dim_customer = _kept("dim_customer")
dim_product = _kept("dim_product")
silver_country_monthly = _kept("silver_country_monthly")
silver_customer_monthly = _kept("silver_customer_monthly")
silver_product_monthly = _kept("silver_product_monthly")

# Gold tables.
company_monthly_kpis = _kept("company_monthly_kpis")
revenue_monthly = _kept("revenue_monthly")
executive_summary = _kept("executive_summary")
country_monthly_kpis = _kept("country_monthly_kpis")
country_kpis = _kept("country_kpis")
product_monthly_kpis = _kept("product_monthly_kpis")
product_kpis = _kept("product_kpis")
product_abc = _kept("product_abc")
customer_monthly_kpis = _kept("customer_monthly_kpis")
customer_kpis = _kept("customer_kpis")
customer_retention_monthly = _kept("customer_retention_monthly")
customer_kpis_from_feeds = _kept("customer_kpis", from_feeds=True)
customer_retention_from_feeds = _kept("customer_retention_monthly", from_feeds=True)
returns_invoices = _kept("returns_invoices")
returns_by_product = _kept("returns_by_product")
returns_by_country = _kept("returns_by_country")
returns_monthly = _kept("returns_monthly")
