"""KPIs of a small shop, all worked out by hand from its five lines."""

import pytest

from ledgerline.operators import baskets, bronze, company, countries, customers, products, returns, silver
from tests.lines import SHOP_LINES, landed


@pytest.fixture(scope="module")
def gold(spark):
    return silver.load_transactions(silver.transactions_base(bronze.enrich_lines(landed(spark, SHOP_LINES))))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_company_months(gold):
    rows = by(company.company_monthly_kpis(gold), "YearMonth")
    cols = ["orders", "customers", "items_sold", "gmv", "returns_value", "return_rate_value", "net_sales",
            "cogs_net", "gp_net", "gross_margin_pct", "net_sales_mom", "aov"]
    assert [rows["2023-03"][c] for c in cols] == [1, 1, 12, 50, 0, 0, 50, 22, 28, 0.56, 0, 50]
    assert [rows["2023-04"][c] for c in cols] == [2, 1, 13, 60, 20, 0.3333, 40, 8, 32, 0.8, -0.2, 20]


def test_revenue_monthly_adds_up(gold):
    rows = by(company.revenue_monthly(gold), "YearMonth")
    assert {month: r["net_sales"] for month, r in rows.items()} == {"2023-03": 50, "2023-04": 40}


def test_countries(gold):
    rows = by(countries.country_kpis(gold), "Country")
    assert {c: (r["buyers"], r["net_sales_share_total"]) for c, r in rows.items()} == {"Spain": (2, 0.5556), "Italy": (0, 0.4444)}


def test_products(gold):
    kpis = products.product_kpis(gold, None)
    assert by(kpis, "StockCode")["MUG"]["buyers"] == 2
    rows = by(products.product_abc(kpis, buckets=2), "StockCode")
    assert {c: r["ABC"] for c, r in rows.items()} == {"CUP": "A", "MUG": "C"}
    assert rows["CUP"]["cum_share_net_sales"] == pytest.approx(5 / 9)


def test_credit_notes(gold):
    rows = returns.returns_invoices(gold).collect()
    assert [r["InvoiceNo"] for r in rows] == ["C3"]


def test_retention(gold):
    rows = customers.customer_retention_monthly(customers.customer_monthly_base(gold)).orderBy("period").collect()
    got = [(r["active_customers"], r["new_customers"], r["retained"], r["reactivated"], r["churned"]) for r in rows]
    assert got == [(1, 1, 0, 0, 0), (1, 1, 0, 0, 1)]


def test_unreadable_and_oversized_numbers_are_null(spark):
    # Made-up damaged values.
    lines = [("X1", "A", "a", "12\n", day_, "99999999999.00", None, None, "0.1", "1") for day_ in ["2023-03-04 00:00:00"]]
    row = bronze.enrich_lines(landed(spark, lines)).first()
    assert row["Quantity"] is None and row["UnitPrice"] is None and row["UnitCost"] == 1


def test_pairs_bought_together(spark, gold):
    labels = spark.createDataFrame([("MUG", "Big mug")], "StockCode string, description_mode string")
    pair = baskets.products_bought_together(gold, labels).first()
    assert (pair["product_a"], pair["product_b"], pair["description_a"], pair["description_b"]) == ("CUP", "MUG", None, "Big mug")
    assert pair["baskets_both"] == 1 and pair["confidence_a_b"] == 0.5
    assert [pair["support"], pair["lift"]] == pytest.approx([1 / 3, 0.75])
    assert baskets.products_bought_together(gold, labels, "0.34").count() == 0
    assert baskets.products_bought_together(gold.limit(0), labels).count() == 0


def test_return_finds_its_sale(gold):
    match = returns.returns_matched_to_sales(gold).first()
    assert (match["InvoiceNo"], match["sale_invoice"], match["days_to_return"]) == ("C3", "S2", 7)


def test_month_with_unusual_returns(gold):
    # Mugs: 5 of 15 come back in their lifetime, 5 of 5 in April; that is three times as much and no more.
    assert products.product_returns_outliers(gold, None).count() == 0
    row = products.product_returns_outliers(gold, None, factor=2).first()
    assert (row["StockCode"], row["YearMonth"], row["return_rate_units"]) == ("MUG", "2023-04", 1)
    assert row["excess_units"] == pytest.approx(5 - 5 / 3)
