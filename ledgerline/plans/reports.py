"""Customer measures, sales analyses and cross-table checks over the stored summaries, each taking (spark, data_dir).

They read a summary of the silver lines, which is written first if it is missing or the landed lines have changed.
The lines are read as well, once, where buyers, orders or days of a product matter; restatements need the landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import bronze, company, countries, crm, customers, demand, products, quality, recommendations, sales, silver
from ledgerline.plans import batch, inputs, jobs
from ledgerline.sources import tables


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.gold_invoices_written(jobs.Warehouse.for_data(spark, data_dir))


def customer_monthly_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_monthly_base(_invoices(spark, data_dir))


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_snapshot(_invoices(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(customer_snapshot(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segments(rfm_scores(spark, data_dir))


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_clv(customer_monthly_base(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_risk(customer_snapshot(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(customer_monthly_base(spark, data_dir))


def retention_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.retention_identity_check(customers.customer_retention_monthly(customer_monthly_base(spark, data_dir)))


def top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_returns(countries.country_monthly_kpis(_invoices(spark, data_dir)))


def reconcile_country_company(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices = _invoices(spark, data_dir)
    return quality.reconcile_country_company(company.company_monthly_kpis(invoices), countries.country_monthly_kpis(invoices))


def kpi_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices = _invoices(spark, data_dir)
    return quality.kpi_consistency_check(
        company.company_monthly_kpis(invoices),
        company.revenue_monthly(invoices),
        countries.country_monthly_kpis(invoices),
        customers.customer_monthly_base(invoices),
    )


def gold_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices = _invoices(spark, data_dir)
    wh = jobs.Warehouse.for_data(spark, data_dir)
    lines, summary = jobs.gold_lines_written(wh), jobs.products_written(wh)
    return quality.gold_contract_violations(
        {
            "company_monthly_kpis": company.company_monthly_kpis(invoices),
            "country_monthly_kpis": countries.country_monthly_kpis(invoices),
            "product_monthly_kpis": products.product_monthly_kpis(lines, inputs.labels(spark, data_dir), summary),
            "customer_monthly_kpis": customers.customer_monthly_kpis(customers.customer_monthly_base(invoices)),
        }
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = jobs.gold_lines_written(jobs.Warehouse.for_data(spark, data_dir))
    return sales.sales_cube(lines, _invoices(spark, data_dir))


def net_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.net_sales_bridge(jobs.products_written(jobs.Warehouse.for_data(spark, data_dir)))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.product_demand_forecast(jobs.gold_lines_written(jobs.Warehouse.for_data(spark, data_dir)))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = jobs.gold_lines_written(jobs.Warehouse.for_data(spark, data_dir))
    return recommendations.product_recommendations(lines, batch.product_labels_clean(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_retail_lines(spark, tables.table_path(data_dir, "retail_lines"))
    carry = ("ingested_at",)
    lines = silver.load_transactions(silver.transactions_base(bronze.enrich_lines(raw, carry), carry))
    return sales.sales_restatements(lines, raw.agg(F.max("ingested_at")).scalar())


def crm_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = tables.read_customers_snapshot(spark, tables.table_path(data_dir, "customers_snapshot"))
    return crm.crm_reconciliation(customer_snapshot(spark, data_dir), feed)
