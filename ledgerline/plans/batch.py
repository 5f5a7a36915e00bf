"""One function per table query, each taking (spark, data_dir) and returning a DataFrame.

``data_dir`` holds the landed tables (``retail_lines``, ``product_labels``,
``customers_snapshot``, ``customers_monthly``). Nothing is written; the
plan of each query starts at the Parquet scans, so Catalyst prunes columns
and pushes filters for the whole chain from landed lines to the KPI table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import bronze as bronze_ops
from ledgerline.operators import baskets, churn, company, countries, customers, products, quality, returns
from ledgerline.operators import silver as silver_ops
from ledgerline.plans.inputs import bronze_lines, customer_feeds, customers_monthly_feed, gold_lines, labels, silver_lines
from ledgerline.sources import tables


# Bronze and silver lines.
def bronze_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_lines(spark, data_dir)


def transactions_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_lines(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.rejected_lines(bronze_lines(spark, data_dir))


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_lines(spark, data_dir)


def conform_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.conform_lines(bronze_lines(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_ops.bronze_profile(bronze_lines(spark, data_dir))


def bronze_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bronze_describe(bronze_lines(spark, data_dir))


def bronze_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bronze_describe(bronze_lines(spark, data_dir), approx_accuracy=10000)


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.contract_violations(gold_lines(spark, data_dir))


# Silver tables.
def invoices_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.invoices_fact(silver_lines(spark, data_dir))


def credit_notes_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.credit_notes_fact(silver_lines(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.dim_customer(silver_lines(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.dim_product(silver_lines(spark, data_dir))


def dim_product_price_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.dim_product(silver_lines(spark, data_dir), approx_accuracy=10000)


def silver_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.silver_country_monthly(silver_lines(spark, data_dir))


def silver_customer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.silver_customer_monthly(silver_lines(spark, data_dir))


def silver_product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.silver_product_monthly(silver_lines(spark, data_dir))


def product_labels_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_ops.product_labels_clean(
        tables.read_product_labels(spark, tables.table_path(data_dir, "product_labels"))
    )


# Company and countries.
def company_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return company.company_monthly_kpis(gold_lines(spark, data_dir))


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return company.revenue_monthly(gold_lines(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return company.executive_summary(company_monthly_kpis(spark, data_dir))


def country_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_monthly_kpis(gold_lines(spark, data_dir))


def country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_kpis(gold_lines(spark, data_dir))


# Products.
def product_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_monthly_kpis(gold_lines(spark, data_dir), labels(spark, data_dir))


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_kpis(gold_lines(spark, data_dir), labels(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_abc(product_kpis(spark, data_dir))


def product_returns_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_returns_outliers(gold_lines(spark, data_dir), labels(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(gold_lines(spark, data_dir), product_labels_clean(spark, data_dir))


# Customers.
def customer_monthly_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_monthly_base(gold_lines(spark, data_dir))


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_snapshot(gold_lines(spark, data_dir))


def customer_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_monthly_kpis(customer_monthly_base(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(customer_snapshot(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segments(rfm_scores(spark, data_dir))


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_clv(customer_monthly_base(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_risk(customer_snapshot(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_kpis_from_lines(gold_lines(spark, data_dir))


def customer_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention_monthly(customer_monthly_base(spark, data_dir))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.customer_churn_model(gold_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(customer_monthly_base(spark, data_dir))


def customer_kpis_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = customer_feeds(spark, data_dir)
    if feeds is None:
        return customer_kpis(spark, data_dir)
    return customers.customer_kpis_from_feeds(*feeds)


def customer_retention_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention_from_feeds(customers_monthly_feed(spark, data_dir))


def customer_monthly_kpis_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_monthly_kpis_from_feeds(customers_monthly_feed(spark, data_dir))


# Returns.
def returns_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.returns_invoices(gold_lines(spark, data_dir))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.returns_by_product(gold_lines(spark, data_dir))


def returns_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.returns_by_country(gold_lines(spark, data_dir))


def returns_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.returns_monthly(gold_lines(spark, data_dir))


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.returns_matched_to_sales(gold_lines(spark, data_dir))


# Cross-table checks.
def reconcile_country_company(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = gold_lines(spark, data_dir)
    return quality.reconcile_country_company(
        company.company_monthly_kpis(lines), countries.country_monthly_kpis(lines)
    )


def top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_returns(country_monthly_kpis(spark, data_dir))


def kpi_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = gold_lines(spark, data_dir)
    return quality.kpi_consistency_check(
        company.company_monthly_kpis(lines),
        company.revenue_monthly(lines),
        countries.country_monthly_kpis(lines),
        customers.customer_monthly_base(lines),
    )


def retention_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.retention_identity_check(customer_retention_monthly(spark, data_dir))


def gold_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = gold_lines(spark, data_dir)
    return quality.gold_contract_violations(
        {
            "company_monthly_kpis": company.company_monthly_kpis(lines),
            "country_monthly_kpis": countries.country_monthly_kpis(lines),
            "product_monthly_kpis": products.product_monthly_kpis(lines, labels(spark, data_dir)),
            "customer_monthly_kpis": customers.customer_monthly_kpis(customers.customer_monthly_base(lines)),
        }
    )
