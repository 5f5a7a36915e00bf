"""Table-writing jobs: what they write, what they report, and that reruns change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import customers
from ledgerline.plans import batch, jobs, published
from ledgerline.sources import versions
from tests.helpers import compare, duck
from tests.lines import SHOP_LINES, day, landed


@pytest.fixture()
def folder(spark, scratch):
    data = os.path.join(scratch, "data")
    landed(spark, SHOP_LINES).write.parquet(os.path.join(data, "retail_lines.parquet"))
    spark.conf.set("ledgerline.warehouse.dir", "file:" + os.path.join(scratch, "warehouse"))
    yield data
    spark.conf.unset("ledgerline.warehouse.dir")


def report(df):
    return {r["table_name"]: r["rows"] for r in df.collect()}


def test_unknown_task_fails_before_writing(spark, folder, scratch):
    with pytest.raises(ValueError, match="unknown task"):
        jobs.run_artifacts(spark, folder, ["executive_summary", "no_such_task"])
    assert not os.path.exists(os.path.join(scratch, "warehouse"))


def test_run_artifacts_runs_targets_and_their_needs(spark, folder):
    got = report(jobs.run_artifacts(spark, folder, ["executive_summary", "country_tables"]))
    assert got == {
        "transactions_base": 5,
        "company_monthly_kpis": 2,
        "executive_summary": 1,
        "country_monthly_kpis": 3,
        "country_kpis": 2,
    }
    assert jobs.resolve(["executive_summary"]) == ["transactions_base", "company_monthly_kpis", "executive_summary"]


def test_full_refresh_writes_every_table_and_reruns_the_same(spark, folder):
    first = report(jobs.full_refresh(spark, folder))
    assert set(first) == {"transactions_base", *jobs.GOLD_TABLES}
    assert first["customer_kpis"] == 3 and first["product_abc"] == 2
    assert report(jobs.full_refresh(spark, folder)) == first
    summary = {r["table_name"]: r["rows"] for r in jobs.gold_table_summary(spark, folder).collect()}
    assert summary == {k: v for k, v in first.items() if k != "transactions_base"}
    assert report(jobs.publish_gold_tables(spark, folder, dataset="test_gold")) == summary
    assert report(jobs.publish_gold_tables(spark, folder, dataset="test_gold")) == summary


def test_written_tables_equal_the_queries(spark, folder):
    jobs.gold_rebuild(spark, folder)
    wh = jobs.Warehouse.for_data(spark, folder)
    for name in ("company_monthly_kpis", "country_kpis", "product_kpis", "returns_monthly"):
        written = sorted(map(tuple, wh.read("gold", name).collect()), key=str)
        computed = sorted(map(tuple, getattr(batch, name)(spark, folder).collect()), key=str)
        assert written == computed, name


def test_silver_rebuild_reports_eight_tables(spark, folder):
    got = report(jobs.silver_rebuild(spark, folder))
    assert got["transactions_base"] == 5 and got["invoices_fact"] == 3 and got["credit_notes_fact"] == 1
    assert set(got) == set(jobs.SILVER_TABLES)


def test_published_queries_write_and_return_their_table(spark, folder):
    wh = jobs.Warehouse.for_data(spark, folder, use_feeds=False)
    places = {"bronze_enrich": "bronze", "bronze_profile": "reports", "rejected_lines": "quarantine",
              "dim_customer": "silver", "company_monthly_kpis": "gold", "returns_by_product": "gold"}
    published.dim_customer(spark, folder)  # an earlier version, to be replaced
    for name, layer in places.items():
        returned = getattr(published, name)(spark, folder)
        expected = getattr(batch, name)(spark, folder)
        assert returned.dtypes == expected.dtypes, name
        expected = sorted(map(str, expected.collect()))
        assert sorted(map(str, returned.collect())) == expected, name
        assert sorted(map(str, wh.read(layer, name).collect())) == expected, name


def test_writing_lines_counts_dropped_sales_and_breaches(spark, scratch, caplog):
    # Made-up lines: a free gift, a return, a sale without a date, and a good sale.
    rows = [("S1", "MUG", "Mug", "1", day("2023-03-04"), "0", "K1", "Spain", "0.5", "2.00"), *SHOP_LINES[3:4],
            ("S2", "MUG", "Mug", "1", "not recorded", "4.00", "K1", "Spain", "0.5", "2.00"), *SHOP_LINES[:1]]
    data = os.path.join(scratch, "data")
    landed(spark, rows).write.parquet(os.path.join(data, "retail_lines.parquet"))
    wh = jobs.Warehouse(spark, data, os.path.join(scratch, "warehouse"))
    jobs.write_silver_lines(wh)
    assert wh.read("silver", "transactions_base").count() == 3
    assert wh.metrics[jobs.DROPPED_SALES] == 1
    assert {name for name, n in wh.metrics.items() if n} == {jobs.DROPPED_SALES, "InvoiceDate not_null fails", "YearMonth not_null fails"}
    assert f"landed lines: {jobs.DROPPED_SALES} on 1 rows" in caplog.text


def test_a_table_read_before_a_rewrite_keeps_its_rows(spark, folder):
    wh = jobs.Warehouse.for_data(spark, folder)
    wh.write(spark.range(3), "gold", "sample")
    held = wh.read("gold", "sample")
    wh.write(spark.range(5), "gold", "sample")
    assert (held.count(), wh.read("gold", "sample").count()) == (3, 5)
    first = {name: getattr(published, name)(spark, folder) for name in ("company_monthly_kpis", "dim_customer", "transactions_base")}
    rows = {name: df.count() for name, df in first.items()}
    jobs.run_artifacts(spark, folder, ["company_monthly_kpis"])
    published.dim_customer(spark, folder)
    assert {name: df.count() for name, df in first.items()} == rows


def test_a_stopped_write_leaves_the_current_version(spark, folder, monkeypatch):
    wh = jobs.Warehouse.for_data(spark, folder)
    wh.write(spark.range(3), "gold", "sample")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "make_current", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.write(spark.range(5), "gold", "sample")
    assert wh.read("gold", "sample").count() == 3


def test_publishing_switches_only_when_all_tables_are_written(spark, folder, monkeypatch):
    jobs.publish_gold_tables(spark, folder, dataset="switched")
    held, before = spark.table("switched.company_monthly_kpis"), spark.table("switched.company_monthly_kpis").inputFiles()
    write = jobs.Warehouse.write

    def stop_late(wh, df, layer, name, *args, **kwargs):
        if (layer, name) == ("switched", "returns_monthly"):
            raise RuntimeError("stopped")
        return write(wh, df, layer, name, *args, **kwargs)

    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.Warehouse, "write", stop_late)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.publish_gold_tables(spark, folder, dataset="switched")
    assert spark.table("switched.company_monthly_kpis").inputFiles() == before
    jobs.publish_gold_tables(spark, folder, dataset="switched")
    assert spark.table("switched.company_monthly_kpis").inputFiles() != before
    assert held.count() == spark.table("switched.company_monthly_kpis").count() == 2


def test_changed_lines_are_parsed_again(spark, folder):
    assert published.company_monthly_kpis(spark, folder).count() == 2
    landed(spark, SHOP_LINES[:2]).write.mode("overwrite").parquet(os.path.join(folder, "retail_lines.parquet"))
    assert published.company_monthly_kpis(spark, folder).count() == 1


def test_returns_tables_from_another_line_table(spark, folder):
    lines = batch.bronze_enrich(spark, folder)
    got = report(jobs.returns_tables(spark, folder, lines.unionByName(lines)))
    assert got == report(jobs.returns_tables(spark, folder))
    jobs.returns_tables(spark, folder, lines.unionByName(lines))
    twice = jobs.Warehouse.for_data(spark, folder).read("gold", "returns_monthly").agg(F.sum("returns_value")).first()[0]
    once = batch.returns_monthly(spark, folder).agg(F.sum("returns_value")).first()[0]
    assert twice == pytest.approx(2 * once)


def test_returns_tables_of_bronze_lines_leave_the_gold_tables_alone(spark, folder, data_root):
    odd = os.path.join(data_root, "odd")
    assert not compare(jobs.returns_tables_from_lines(spark, odd), duck(odd), jobs.RETURNS_TABLES_FROM_LINES_SQL)
    assert not jobs.Warehouse.for_data(spark, odd).exists("gold", "returns_monthly")


def test_customer_tables_from_feeds_replace_the_earlier_ones(spark, folder, data_root):
    odd = os.path.join(data_root, "odd")
    for _ in range(2):
        assert not compare(jobs.silver_rebuild_from_feeds(spark, odd), duck(odd), customers.DIM_CUSTOMER_FROM_FEED_SQL)
    monthly = jobs.Warehouse.for_data(spark, odd).read("silver", "silver_customer_monthly")
    assert monthly.columns == batch.silver_customer_monthly(spark, folder).columns
    assert monthly.count() == monthly.select("CustomerID", "YearMonth").distinct().count() > 0
