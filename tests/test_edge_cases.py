"""Edge cases of parsing, cleaning and the KPI rules, on small tables built here (all values made up)."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.numbers import report_round
from ledgerline.operators import bronze, company, countries, customers, products, quality, returns, silver
from tests.lines import day, landed


def gold_of(spark, rows):
    return silver.load_transactions(silver.transactions_base(bronze.enrich_lines(landed(spark, rows))))


def test_unreadable_text_becomes_null(spark):
    rows = [
        ("1", "A", "x", "n/a", "2023-02-30 10:00:00", "1,25", "C", "UK", "", "--2"),
        ("2", "A", "x", "1O", "0000-00-00 00:00:00", "N/A", "C", "UK", "x", "1.0.0"),
        ("3", "A", "x", "12.0", "not recorded", "2.345", "C", "UK", "0.355", "1.2345"),
        ("4", "A", "x", "-3", "2023-1-5 10:00:00", "-0.001", "C", "UK", "-0.001", "0.004"),
    ]
    got = bronze.enrich_lines(landed(spark, rows)).orderBy("InvoiceNo").collect()
    assert [r["Quantity"] for r in got] == [None, None, 12, -3]
    assert [r["InvoiceDate"] for r in got] == [None, None, None, None]
    assert [None if r["UnitPrice"] is None else float(r["UnitPrice"]) for r in got] == [None, None, 2.35, 0.0]
    assert [r["MarginPct"] for r in got] == [None, None, 0.36, 0.0]
    assert [None if r["UnitCost"] is None else float(r["UnitCost"]) for r in got] == [None, None, 1.23, 0.0]
    assert [r["IsReturn"] for r in got] == [False, False, False, True]
    assert got[2]["Sales"] is not None and float(got[2]["Sales"]) == 28.2


def test_cleaning_rules(spark):
    rows = [
        ("1", "A", "x", "2", day("2023-01-02"), "0.00", "C", "UK", "0.3", "1.00"),  # sale at price 0: dropped
        ("2", "A", "x", "-2", day("2023-01-02"), "0.00", "C", "UK", "0.3", "1.00"),  # return at price 0: kept
        ("3", "A", "x", "2", day("2023-01-02"), "", "C", "UK", "0.3", "1.00"),  # null price: kept
        ("4", "A", "x", "2", day("2023-01-02"), "3.00", "C", "UK", "0.3", "-1.00"),  # cost < 0: dropped
        ("5", "A", "x", "0", day("2023-01-02"), "3.00", "C", "UK", "0.3", "1.00"),  # zero quantity: dropped
        ("6", "\tp1 ", " d ", "1", day("2023-01-02"), "3.00", " 007 ", "NA", "0.3", "1.00"),
        ("6", "\tp1 ", " d ", "1", day("2023-01-02"), "3.00", " 007 ", "NA", "0.3", "1.00"),
    ]
    raw = landed(spark, rows)
    clean = silver.transactions_base(bronze.enrich_lines(raw))
    kept = sorted(r["InvoiceNo"] for r in clean.collect())
    assert kept == ["2", "3", "6", "6"]
    rejected = {r["InvoiceNo"]: r["reason"] for r in silver.rejected_lines(bronze.enrich_lines(raw)).collect()}
    assert rejected == {"1": "invalid_sale", "4": "invalid_sale", "5": "quantity"}
    six = clean.filter("InvoiceNo = '6'").first()
    assert (six["StockCode"], six["Description"], six["CustomerID"], six["Country"]) == ("P1", "d", "007", "NA")
    assert bronze.enrich_lines(raw).agg(silver.invalid_sales()).first()[0] == 2
    violations = {(r["column"], r["rule"]): r["failures"]
                  for r in quality.contract_violations(silver.load_transactions(clean)).collect()}
    assert violations == {("UnitPrice", "not_null"): 1, ("Sales", "not_null"): 1, ("GrossProfit", "not_null"): 1}


def test_netted_and_per_line_returns(spark):
    rows = [
        ("C1", "A", "x", "-1", day("2023-01-02"), "10.00", "C", "UK", "0.3", "1.00"),
        ("C2", "A", "x", "-2", day("2023-01-03"), "-2.00", "C", "UK", "0.3", "1.00"),
        ("S1", "A", "x", "5", day("2023-01-03"), "10.00", "C", "UK", "0.3", "1.00"),
    ]
    gold = gold_of(spark, rows)
    assert company.company_monthly_kpis(gold).first()["returns_value"] == 6
    assert returns.returns_monthly(gold).first()["returns_value"] == 14


def test_invoice_with_sale_and_return_is_in_both_facts(spark):
    rows = [
        ("9", "A", "x", "3", day("2023-01-02"), "1.00", None, "UK", "0.3", "0.50"),
        ("9", "B", "x", "-1", day("2023-01-01"), "1.00", "C7", "UK", "0.3", "0.50"),
        ("9", "A", "x", "1", day("2023-01-05"), "1.00", "C7", "UK", "0.3", "0.50"),
    ]
    clean = silver.transactions_base(bronze.enrich_lines(landed(spark, rows)))
    sale = silver.invoices_fact(clean).first()
    note = silver.credit_notes_fact(clean).first()
    assert (sale["CustomerID"], str(sale["InvoiceDate"]), float(sale["qty_total"])) == ("C7", "2023-01-02", 4.0)
    assert (note["items_count"], float(note["sales_total"])) == (1, -1.0)


def test_mode_ties_to_smallest(spark):
    rows = [("1", "A", d, "1", day("2023-01-02"), "1.00", "C", "UK", "0.3", "0.50") for d in ("b", "a", "B", None, None, None)]
    clean = silver.transactions_base(bronze.enrich_lines(landed(spark, rows)))
    assert silver.dim_product(clean).first()["description_mode"] == "B"


def test_return_only_month_and_growth_rules(spark):
    rows = [
        ("1", "P", "x", "1", day("2023-01-02"), "10.00", "C", "UK", "0.3", "5.00"),
        ("2", "P", "x", "-1", day("2023-01-03"), "10.00", "C", "UK", "0.3", "5.00"),
        ("3", "P", "x", "1", day("2023-02-02"), "5.00", "C", "UK", "0.3", "1.00"),
        ("4", "P", "x", "-1", day("2023-03-02"), "10.00", "C", "UK", "0.3", "1.00"),
        ("5", "P", "x", "1", day("2023-04-02"), "5.00", "C", "UK", "0.3", "1.00"),
    ]
    gold = gold_of(spark, rows)
    pm = {r["YearMonth"]: r for r in products.product_monthly_kpis(gold, None).collect()}
    assert [pm[m]["net_sales_mom"] for m in sorted(pm)] == [0.0, 0.0, -3.0, -1.5]
    assert (pm["2023-03"]["orders"], pm["2023-03"]["aov"], pm["2023-03"]["return_rate_units"]) == (0, 0.0, 0.0)
    sm = {r["YearMonth"]: r for r in silver.silver_product_monthly(silver.transactions_base(
        bronze.enrich_lines(landed(spark, rows)))).collect()}
    assert sm["2023-03"]["return_rate_units"] is None and sm["2023-03"]["aov"] == 0.0
    cm = customers.customer_monthly_kpis(customers.customer_monthly_base(gold)).orderBy("YearMonth").collect()
    assert [r["net_sales_mom"] for r in cm] == [None, None, -3.0, -1.5]


def test_negative_month_share(spark):
    rows = [
        ("1", "P", "x", "1", day("2023-01-02"), "10.00", "C", "UK", "0.3", "5.00"),
        ("2", "P", "x", "-3", day("2023-01-03"), "10.00", "D", "FR", "0.3", "5.00"),
    ]
    clean = silver.transactions_base(bronze.enrich_lines(landed(spark, rows)))
    assert {r["Country"]: r["net_sales_share"] for r in silver.silver_country_monthly(clean).collect()} == {
        "UK": None,
        "FR": None,
    }
    shares = {r["Country"]: r["net_sales_share"] for r in countries.country_monthly_kpis(silver.load_transactions(clean)).collect()}
    assert shares == {"UK": -0.5, "FR": 1.5}


def test_return_only_customer(spark):
    rows = [
        ("1", "P", "x", "1", day("2023-01-02"), "10.00", "C1", "UK", "0.3", "5.00"),
        ("2", "P", "x", "-1", day("2023-02-03"), "10.00", "C2", "UK", "0.3", "5.00"),
    ]
    gold = gold_of(spark, rows)
    kpis = {r["CustomerID"]: r for r in customers.customer_kpis(
        customers.customer_snapshot(gold), customers.customer_monthly_base(gold)).collect()}
    assert (kpis["C2"]["recency_days"], kpis["C2"]["churn_risk"], kpis["C2"]["last_purchase"]) == (None, None, None)
    retention = customers.customer_retention_monthly(customers.customer_monthly_base(gold)).orderBy("period").collect()
    assert [(r["active_customers"], r["new_customers"], r["churned"]) for r in retention] == [(1, 1, 0), (1, 1, 1)]


def test_risk_bands(spark):
    df = spark.createDataFrame([(d,) for d in (30, 31, 90, 91, 180, 181, None)], "d bigint")
    got = [r[0] for r in df.select(customers.risk_band(F.col("d"))).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "High", "Very High", None]


def test_scores_with_ties_and_a_single_customer(spark):
    snap = spark.createDataFrame(
        [(f"C{i}", 5, 2.0, float(i)) for i in range(4)], "CustomerID string, recency_days bigint, frequency double, monetary double"
    )
    scores = customers.rfm_scores(snap).collect()
    assert {r["R_score"] for r in scores} == {1} and {r["F_score"] for r in scores} == {1}
    assert sorted(r["M_score"] for r in scores) == [1, 2, 4, 5]
    one = customers.rfm_scores(snap.limit(1)).first()
    assert (one["R_score"], one["F_score"], one["M_score"], one["RFM_score"]) == (1, 1, 1, 111)


def _base(spark, rows):
    return spark.createDataFrame(
        [(c, m, 1.0, 0.0, 0.0, 1, 1.0, 1.0, 0.0) for c, m in rows],
        "CustomerID string, YearMonth string, net_sales double, cogs_net double, gp_net double, orders bigint, "
        "items_sold double, gmv double, returns_value double",
    )


def test_retention_uses_active_months_not_calendar_months(spark):
    quiet_february = customers.customer_retention_monthly(_base(spark, [("A", "2023-01"), ("A", "2023-03")]))
    assert [(r["retained"], r["reactivated"]) for r in quiet_february.orderBy("period").collect()] == [(0, 0), (1, 0)]
    busy_february = customers.customer_retention_monthly(
        _base(spark, [("A", "2023-01"), ("B", "2023-02"), ("A", "2023-03")])
    ).orderBy("period").collect()
    assert [(r["churned"], r["reactivated"]) for r in busy_february] == [(0, 0), (1, 0), (1, 1)]


@pytest.mark.parametrize(
    "sales,expected",
    [([80, 15, 5], ["A", "B", "C"]), ([90, 10], ["B", "C"]), ([-1, -2], ["A", "A"])],
)
def test_abc_thresholds(spark, sales, expected):
    kpis = spark.createDataFrame([(f"P{i}", float(s)) for i, s in enumerate(sales)], "StockCode string, net_sales double")
    got = {r["StockCode"]: r["ABC"] for r in products.product_abc(kpis, buckets=3).collect()}
    assert [got[f"P{i}"] for i in range(len(sales))] == expected


def test_never_returned_product_without_labels(spark):
    gold = gold_of(spark, [("1", "P", "x", "1", day("2023-01-02"), "10.00", "C", "UK", "0.3", "5.00")])
    row = returns.returns_by_product(gold).first()
    assert (row["first_return"], row["last_return"], row["return_rate_units"]) == (None, None, 0.0)
    assert products.product_kpis(gold, None).first()["description_mode"] is None


def test_report_rounding(spark):
    df = spark.createDataFrame([(x,) for x in (0.125, 1.015, 8.345, -0.001, 2.675)], "x double")
    got = [r[0] for r in df.select(report_round("x", 2)).collect()]
    # 2.675 * 100 is exactly 267.5 as a double, so half-to-even gives 268.
    assert got == [0.12, 1.01, 8.35, 0.0, 2.68]
    assert str(got[3]) == "0.0"


def test_reconciliation_gaps(spark):
    comp = spark.createDataFrame([("2023-01", 100.0), ("2023-02", 100.0), ("2023-03", 5.0)], "YearMonth string, net_sales double")
    ctry = spark.createDataFrame(
        [("2023-01", "UK", 99.0), ("2023-02", "UK", 98.99), ("2023-04", "UK", 1.0)],
        "YearMonth string, Country string, net_sales double",
    )
    got = {r["YearMonth"]: (r["gap"], r["mismatch"]) for r in quality.reconcile_country_company(comp, ctry).collect()}
    assert got == {"2023-01": (1.0, False), "2023-02": (1.01, True), "2023-03": (None, True), "2023-04": (None, True)}


def test_empty_input(spark):
    gold = gold_of(spark, [("1", "P", "x", "0", "", "", "", "", "", "")])
    assert gold.count() == 0
    assert company.company_monthly_kpis(gold).count() == 0
    assert countries.country_kpis(gold).count() == 0
    with pytest.raises(Exception, match="at least one month"):
        company.executive_summary(company.company_monthly_kpis(gold)).collect()


def test_cohort_retention_against_brute_force(spark):
    months = {"A": ["2023-01", "2023-02", "2023-04"], "B": ["2023-01", "2023-04"], "C": ["2023-02"], None: ["2023-01"]}
    base = _base(spark, [(c, m) for c, ms in months.items() for m in ms] + [("A", "2023-02")])
    got = {(str(r["cohort_period"]), r["months_since"]): (r["cohort_size"], r["active_customers"], r["retention_rate"])
           for r in customers.customer_cohort_retention(base).collect()}
    def index(month):
        return int(month[:4]) * 12 + int(month[5:])

    want = {}
    known = {c: sorted(set(ms)) for c, ms in months.items() if c is not None}
    for c, ms in known.items():
        first = ms[0]
        size = sum(1 for o in known.values() if o[0] == first)
        for m in ms:
            key = (f"{first}-01", index(m) - index(first))
            n = want.get(key, (size, 0, 0))[1] + 1
            want[key] = (size, n, round(n / size, 4))
    assert got == want


def test_retention_reads_months_with_slashes_and_kpis_do_not(spark):
    # Made-up feed rows: K1 active in January and February, K2 in February only, once with a month nobody can read.
    rows = [("K1", "2023-01"), ("K1 ", "2023/02"), ("K2", "2023-02-01"), ("K2", "2023/13"), (None, "2023-01")]
    feed = spark.createDataFrame(
        [(c, m, 1.0, 1.0, 0.0, 1.0, 1.0, 1, 0.0, None) for c, m in rows],
        "CustomerID string, YearMonth string, net_sales double, cogs_net double, gp_net double, gmv double, items_sold double, "
        "orders bigint, returns_value double, last_purchase timestamp_ntz",
    )
    got = [tuple(r)[1:] for r in customers.customer_retention_from_feeds(feed).orderBy("period").collect()]
    assert got == [(1, 1, 0, 0, 0), (2, 1, 1, 0, 0)]
    kpis = customers.customer_monthly_kpis_from_feeds(feed)
    assert sorted((r.customer_id or "", r.YearMonth) for r in kpis.collect()) == [("", "2023-01"), ("K1", "2023-01"), ("K2", "2023-02")]
