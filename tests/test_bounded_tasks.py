"""Steps whose tasks must not grow with a month, a product or the landing folder. All values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import measures as m
from ledgerline.operators import bronze, products, sales, silver
from ledgerline.operators.summaries import product_summary
from ledgerline.plans import inputs, jobs, streams
from ledgerline.sources import tables
from tests.lines import SHOP_LINES, day, landed


def _lines(spark, rows):
    return silver.load_transactions(silver.transactions_base(bronze.enrich_lines(landed(spark, rows))))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_counts_keep_null_keys_and_skip_null_values(spark):
    rows = spark.createDataFrame([(None, "a", "x"), (None, "a", None), ("k", None, None), ("k", "b", "y"), ("k", "b", "z")], "k string, a string, b string")
    totals = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).unionByName(spark.createDataFrame([("none", 0)], "k string, n long"))
    found = m.with_distinct_counts(totals, ["k"], rows, {"n_a": "a", "n_b": "b"})
    assert {tuple(r) for r in found.collect()} == {(None, 2, 1, 1), ("k", 3, 1, 2), ("none", 0, 0, 0)}


def test_more_lines_are_counted_by_more_tasks(spark, monkeypatch):
    """Else the pairs that one task holds would grow with the lines."""
    monkeypatch.setattr(m, "LINES_PER_TASK", 10)
    for n in (100, 400):
        rows = spark.range(n).selectExpr("'k' k", "cast(id AS string) a")
        found = m.with_distinct_counts(spark.createDataFrame([("k",)], "k string"), ["k"], rows, {"n_a": "a"})
        assert f", {n // 10})" in _plan(found) and found.first()["n_a"] == n


@pytest.mark.parametrize("table", [lambda df: products.product_monthly_kpis(df, None), silver.silver_product_monthly, silver.dim_product])
def test_product_tables_do_not_multiply_the_lines_before_the_shuffle(spark, table):
    assert "Expand" not in _plan(table(_lines(spark, SHOP_LINES)))


def test_cube_counts_an_invoice_and_a_customer_once_per_subtotal(spark):
    split = [
        ("S1", "MUG", "Mug", "1", day(date), "4.00", "K1", country, "0.50", "2.00")
        for date, country in (("2023-03-04", "Spain"), ("2023-03-05", "Italy"), ("2023-04-01", "Spain"), ("2023-04-01", "Spain"))
    ]
    counts = sales._counts_per_cell(_lines(spark, split), "InvoiceNo", "orders")
    row = counts.agg(*[F.sum(c) for c in ("orders_cell", "orders_in_month", "orders_in_country", "orders_in_all")]).first()
    assert tuple(row) == (3, 2, 2, 1)


def test_a_month_that_lands_at_once_is_written_by_several_tasks(spark, scratch):
    rows = [(f"S{i}", "MUG", "Mug", "1", day(f"2023-03-{i % 28 + 1:02d}"), "4.00", "K1", "Spain", "0.50", "2.00") for i in range(280)]
    landed(spark, rows).coalesce(1).write.parquet(f"{scratch}/retail_lines.parquet")
    wh = jobs.Warehouse(spark, scratch, f"{scratch}/warehouse")
    joining = "spark.sql.adaptive.coalescePartitions.enabled"  # Else Spark joins small partitions again.
    spark.conf.set(joining, "false")
    try:
        jobs.write_silver_lines(wh)
    finally:
        spark.conf.unset(joining)
    assert wh.read("silver", "transactions_base").select(F.input_file_name()).distinct().count() > 1


def test_more_landed_lines_make_more_files(spark, scratch):
    rows = [(f"S{i}", *SHOP_LINES[0][1:]) for i in range(100)]
    landed(spark, rows).write.parquet(f"{scratch}/retail_lines.parquet")
    spark.conf.set("ledgerline.warehouse.dir", f"{scratch}/warehouse")
    try:
        files = tables.read_retail_lines(spark, streams.landing_dir(spark, scratch, lines_per_file=5)).groupBy(F.input_file_name()).count()
        assert files.count() > streams.LANDING_FILES and files.agg(F.sum("count")).first()[0] == 100
    finally:
        spark.conf.unset("ledgerline.warehouse.dir")


def test_product_tables_take_amounts_from_the_stored_summary(spark):
    """The lines are read for orders and buyers only, so their amounts need not be there."""
    lines = _lines(spark, SHOP_LINES)
    counted = lines.select("StockCode", "YearMonth", "InvoiceNo", "CustomerID", "IsReturn")
    for table in (products.product_monthly_kpis, products.product_kpis):
        assert sorted(table(counted, None, product_summary(lines)).collect()) == sorted(table(lines, None).collect())


def test_lines_move_before_amounts_are_added(spark, scratch):
    landed(spark, SHOP_LINES).write.parquet(f"{scratch}/retail_lines.parquet")
    lines = inputs.bronze_lines_by_day(spark, scratch)
    above, _, below = _plan(lines).partition("Exchange")
    assert "AS Sales" in above and "AS Sales" not in below and below
    assert sorted(lines.collect(), key=str) == sorted(inputs.bronze_lines(spark, scratch).collect(), key=str)
