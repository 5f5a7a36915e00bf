"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

import os

import pytest

from ledgerline.operators import baskets, bronze, company, countries, customers, products, quality, returns, silver
from ledgerline.plans import batch
from tests.helpers import compare, duck

L = silver.with_line_layers

CASES = {
    "bronze_enrich": L("SELECT * FROM bronze"),
    "transactions_base": L("SELECT * FROM silver"),
    "load_transactions": L("SELECT * FROM gold"),
    "rejected_lines": L(silver.REJECTED_LINES_SQL),
    "conform_lines": L(silver.CONFORM_LINES_SQL),
    "bronze_profile": L(bronze.BRONZE_PROFILE_SQL),
    "bronze_describe": L(quality.BRONZE_DESCRIBE_SQL),
    "contract_violations": L(quality.CONTRACT_VIOLATIONS_SQL),
    "invoices_fact": L(silver.INVOICES_FACT_SQL),
    "credit_notes_fact": L(silver.CREDIT_NOTES_FACT_SQL),
    "dim_customer": L(silver.DIM_CUSTOMER_SQL),
    "dim_product": L(silver.DIM_PRODUCT_SQL),
    "silver_country_monthly": L(silver.SILVER_COUNTRY_MONTHLY_SQL),
    "silver_customer_monthly": L(silver.SILVER_CUSTOMER_MONTHLY_SQL),
    "silver_product_monthly": L(silver.SILVER_PRODUCT_MONTHLY_SQL),
    "product_labels_clean": silver.PRODUCT_LABELS_CLEAN_SQL,
    "company_monthly_kpis": L(company.COMPANY_MONTHLY_KPIS_SQL),
    "revenue_monthly": L(company.REVENUE_MONTHLY_SQL),
    "executive_summary": L(company.EXECUTIVE_SUMMARY_SQL),
    "country_monthly_kpis": L(countries.COUNTRY_MONTHLY_KPIS_SQL),
    "country_kpis": L(countries.COUNTRY_KPIS_SQL),
    "reconcile_country_company": L(quality.RECONCILE_COUNTRY_COMPANY_SQL),
    "top_returns": L(quality.TOP_RETURNS_SQL),
    "product_monthly_kpis": L(products.PRODUCT_MONTHLY_KPIS_SQL),
    "product_kpis": L(products.PRODUCT_KPIS_SQL),
    "product_abc": L(products.PRODUCT_ABC_SQL),
    "product_returns_outliers": L(products.PRODUCT_RETURNS_OUTLIERS_SQL),
    "products_bought_together": L(baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "returns_matched_to_sales": L(returns.RETURNS_MATCHED_TO_SALES_SQL),
    "returns_invoices": L(returns.RETURNS_INVOICES_SQL),
    "returns_by_product": L(returns.RETURNS_BY_PRODUCT_SQL),
    "returns_by_country": L(returns.RETURNS_BY_COUNTRY_SQL),
    "returns_monthly": L(returns.RETURNS_MONTHLY_SQL),
    "customer_monthly_base": L(customers.CUSTOMER_MONTHLY_BASE_SQL),
    "customer_snapshot": L(customers.CUSTOMER_SNAPSHOT_SQL),
    "customer_monthly_kpis": L(customers.CUSTOMER_MONTHLY_KPIS_SQL),
    "rfm_scores": L(customers.RFM_SCORES_SQL),
    "rfm_segments": L(customers.RFM_SEGMENTS_SQL),
    "customer_clv": L(customers.CUSTOMER_CLV_SQL),
    "churn_risk": L(customers.CHURN_RISK_SQL),
    "customer_kpis": L(customers.CUSTOMER_KPIS_SQL),
    "customer_retention_monthly": L(customers.CUSTOMER_RETENTION_MONTHLY_SQL),
    "customer_cohort_retention": L(customers.CUSTOMER_COHORT_RETENTION_SQL),
    "customer_kpis_from_feeds": customers.CUSTOMER_KPIS_FROM_FEEDS_SQL,
    "customer_retention_from_feeds": customers.CUSTOMER_RETENTION_FROM_FEEDS_SQL,
    "customer_monthly_kpis_from_feeds": customers.CUSTOMER_MONTHLY_KPIS_FROM_FEEDS_SQL,
    "kpi_consistency_check": L(quality.KPI_CONSISTENCY_CHECK_SQL),
    "retention_identity_check": L(quality.RETENTION_IDENTITY_CHECK_SQL),
    "gold_contract_violations": L(quality.GOLD_CONTRACT_VIOLATIONS_SQL),
}

_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    problems = compare(getattr(batch, name)(spark, path), _con(path), CASES[name])
    assert not problems, "\n".join(problems)
