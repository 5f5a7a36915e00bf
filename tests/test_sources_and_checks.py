"""CSV round trips, approximate quartiles and contract checks on small made-up tables."""

import os
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from ledgerline.operators import bronze, quality, silver
from ledgerline.plans import batch
from ledgerline.sources.tables import read_retail_lines_csv
from tests.lines import day, landed

# Made-up lines whose text is awkward for CSV: empty and null descriptions, padding, tabs,
# quotes, commas, a line break, accents and a 3,000-character description.
AWKWARD = [
    ("1", "A", "", "1", day("2023-01-02"), "1.00", "C1", " padded ", "0.3", "0.50"),
    ("2", "A", None, "2", day("2023-01-02"), "1.00", None, None, "", "0.50"),
    ("3", "B", 'say "hi", ok', "-1", day("2023-02-02"), "2.50", "C2", "FR\t", "0.3", "1.25"),
    ("4", "B", "line one\nline two", "3", "", "2.50", "C2", "Côte d'Ivoire", "0.3", "1.25"),
    ("5", "C", "é" * 3000, "1", day("2023-03-02"), "", "C3", "UK", "0.3", ""),
    ("5", "C", "é" * 3000, "1", day("2023-03-02"), "", "C3", "UK", "0.3", ""),
]


def test_approximate_quartiles_are_input_values_within_one_percent(spark):
    rows = [(str(i), "A", "x", str(1 + i % 97), day("2023-01-02"), f"{1 + (i * 37) % 500}.00", "C", "UK", "0.3", "0.10")
            for i in range(3000)]
    lines = bronze.enrich_lines(landed(spark, rows))
    approx = {r["measure"]: r for r in quality.bronze_describe(lines, approx_accuracy=10000).collect()}
    exact = {r["measure"]: r for r in quality.bronze_describe(lines).collect()}
    sales = sorted(float(r[0]) for r in lines.select("Sales").collect())
    n = len(sales)
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        v = approx["Sales"][name]
        assert v in sales
        lo, hi = sales.index(v), n - 1 - sales[::-1].index(v)
        target = q * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    for c in ("count", "mean", "std", "min", "max"):
        assert approx["Sales"][c] == exact["Sales"][c]


def test_contract_reports_missing_and_mistyped_columns(spark):
    lines = silver.load_transactions(silver.transactions_base(bronze.enrich_lines(landed(spark, AWKWARD))))
    broken = lines.drop("UnitCost").withColumn("IsReturn", F.col("IsReturn").cast("string"))
    got = {(r["column"], r["rule"]): r["failures"] for r in quality.contract_violations(broken).collect()}
    assert got[("UnitCost", "present")] == 6
    assert got[("IsReturn", "type")] == 6
    assert got[("InvoiceDate", "not_null")] == 1
    assert got[("UnitPrice", "not_null")] == 2


def test_landed_lines_read_from_csv_parse_like_parquet(spark, scratch):
    raw = landed(spark, AWKWARD[:4])
    path = os.path.join(scratch, "landed.csv")
    text = raw.drop("ingested_at", "source_file")
    text.write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                       ignoreTrailingWhiteSpace="false", nullValue="", emptyValue="").csv(path)
    back = bronze.enrich_lines(read_retail_lines_csv(spark, path))
    want = bronze.enrich_lines(raw)
    # The CSV export has no way to tell an empty field from a missing one; both read as null.
    got_rows = sorted(map(tuple, back.collect()), key=str)
    want_rows = sorted((tuple(None if v == "" else v for v in r) for r in want.collect()), key=str)
    assert got_rows == want_rows


def test_a_large_landed_csv_without_line_breaks_is_split(spark, scratch):
    lines = landed(spark, [AWKWARD[0]] * 2000).drop("ingested_at", "source_file").coalesce(1)
    lines.write.options(header="true", escape='"').csv(f"{scratch}/one-file")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        whole, split = (read_retail_lines_csv(spark, f"{scratch}/one-file", line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.count() == whole.count() == 2000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_approximate_prices_are_within_one_percent_of_their_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    prices = {}
    for r in batch.gold_lines(spark, folder).filter("UnitPrice IS NOT NULL").select("StockCode", "UnitPrice").collect():
        prices.setdefault(r.StockCode, []).append(float(r.UnitPrice))
    for r in batch.dim_product_price_approx(spark, folder).collect():
        known = sorted(prices.get(r.StockCode, []))
        for q, price in ((0.5, r.median_price), (0.95, r.p95_price)):
            if not known:
                assert price is None
                continue
            place, slack = q * (len(known) - 1), max(1, 0.01 * len(known))
            assert price in known
            assert bisect_left(known, price) - slack <= place <= bisect_right(known, price) - 1 + slack
