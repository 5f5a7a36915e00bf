"""Sales analyses against reference SQL, a plain calculation and their laws."""

import calendar
import datetime as dt
import os
from collections import defaultdict

import pytest

from ledgerline.operators import bronze, crm, sales, silver
from ledgerline.plans import batch, changes, jobs, reports
from ledgerline.sources import tables, versions
from tests.helpers import compare, duck
from tests.lines import SHOP_LINES, landed


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    spark.conf.set("ledgerline.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    yield
    spark.conf.unset("ledgerline.warehouse.dir")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", [
    ("sales_cube", sales.SALES_CUBE_SQL), ("net_sales_bridge", sales.NET_SALES_BRIDGE_SQL), ("crm_reconciliation", crm.CRM_RECONCILIATION_SQL),
])
def test_matches_reference_sql(spark, data_root, warehouse, folder, name, sql):
    path = os.path.join(data_root, folder)
    tolerance = 2e-6 if name == "net_sales_bridge" else 1e-9
    problems = compare(getattr(reports, name)(spark, path), duck(path), silver.with_line_layers(sql), tolerance)
    assert not problems, "\n".join(problems)


def test_restatements_equal_a_plain_count(spark, data_root):
    path = os.path.join(data_root, "odd")
    con = duck(path)
    con.sql("SET TimeZone = 'UTC'")
    latest = con.sql("SELECT CAST(max(ingested_at) AS DATE) FROM retail_lines").fetchall()[0][0]
    carry = ("ingested_at",)
    raw = tables.read_retail_lines(spark, tables.table_path(path, "retail_lines"))
    lines = silver.transactions_base(bronze.enrich_lines(raw, carry), carry).filter("YearMonth IS NOT NULL")
    by_month = defaultdict(list)
    for r in lines.selectExpr("YearMonth", "CAST(ingested_at AS DATE) AS day", "InvoiceNo", "IsReturn", "CAST(Sales AS DOUBLE) AS sales").collect():
        by_month[r.YearMonth].append(r)

    def end(year, month):
        return dt.date(year, month, calendar.monthrange(year, month)[1])

    expected = {}
    for month, landed_lines in by_month.items():
        year, number = map(int, month.split("-"))
        while True:
            closed = end(year, number)
            known = [r for r in landed_lines if r.day <= closed]
            expected[month, closed] = (len({r.InvoiceNo for r in known if not r.IsReturn}), sum(r.sales or 0 for r in known))
            if closed >= latest:
                break
            year, number = (year + number // 12, number % 12 + 1)
    got = {(r.YearMonth, r.closed_on): r for r in reports.sales_restatements(spark, path).collect()}
    assert set(got) == set(expected)
    assert all(got[k].orders == n and got[k].net_sales == pytest.approx(net, abs=0.006) for k, (n, net) in expected.items())
    last = {m: r for (m, _), r in sorted(got.items())}
    company = {r.YearMonth: (r.orders, r.net_sales) for r in batch.company_monthly_kpis(spark, path).collect()}
    assert {m: (r.orders, r.net_sales) for m, r in last.items()} == company


def test_changes_of_late_lines(spark, scratch):
    """The made-up shop's last line lands two months after the others."""
    early = landed(spark, SHOP_LINES[:4])
    late = landed(spark, SHOP_LINES[4:], start=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    data = os.path.join(scratch, "data")
    early.unionByName(late).write.parquet(os.path.join(data, "retail_lines.parquet"))
    spark.conf.set("ledgerline.warehouse.dir", os.path.join(scratch, "warehouse"))
    try:
        got = {r.table_name: tuple(r)[1:] for r in changes.gold_changes(spark, data).collect()}
        assert versions.count_versions(spark, os.path.join(scratch, "warehouse/changes/silver/transactions_base")) == 1
    finally:
        spark.conf.unset("ledgerline.warehouse.dir")
    assert set(got) == set(jobs.GOLD_TABLES)
    assert got["company_monthly_kpis"] == (2, 2, 0, 0, 1)
    assert got["country_kpis"] == (1, 2, 1, 0, 1)
    assert got["executive_summary"] == (1, 1, 0, 0, 1)
    assert got["returns_invoices"] == (1, 1, 0, 0, 0)
    assert all(after == before + added - removed for before, after, added, removed, _ in got.values())
