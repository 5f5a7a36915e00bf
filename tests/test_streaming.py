"""Streams and incremental loads end with exactly the batch results, across restarts and repeats."""

import datetime as dt
import os

from ledgerline import streaming
from ledgerline.operators import bronze, company, countries, customers, returns, silver
from ledgerline.streaming import incremental
from tests.helpers import _key, _norm
from tests.lines import day, landed

# Made-up lines over three months, with a repeat, a late line for an old month, a return and
# an anonymous sale.
ROWS = [
    ("1", "A", "a", "2", day("2023-01-02"), "3.00", "C1", "UK", "0.3", "1.00"),
    ("1", "B", "b", "1", day("2023-01-02"), "5.00", "C1", "UK", "0.3", "2.00"),
    ("2", "A", "a", "4", day("2023-01-09"), "3.00", "C2", "FR", "0.3", "1.00"),
    ("2", "A", "a", "4", day("2023-01-09"), "3.00", "C2", "FR", "0.3", "1.00"),
    ("3", "B", "b", "1", day("2023-02-03"), "5.00", None, "UK", "0.3", "2.00"),
    ("C4", "A", "a", "-1", day("2023-02-05"), "3.00", "C1", "UK", "0.3", "1.00"),
    ("5", "A", "a", "3", day("2023-03-01"), "3.00", "C2", "FR", "0.3", "1.00"),
    ("6", "B", "b", "2", day("2023-01-20"), "5.00", "C3", "UK", "0.3", "2.00"),
    ("7", "A", "a", "0", day("2023-03-02"), "3.00", "C3", "UK", "0.3", "1.00"),
]


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def land(spark, folder, rows, files):
    """Write the lines as ``files`` landing files, oldest first."""
    raw = landed(spark, rows)
    raw.repartitionByRange(files, "ingested_at").write.mode("append").parquet(folder)
    return raw


def batch_gold(raw):
    return silver.load_transactions(silver.transactions_base(bronze.enrich_lines(raw)))


def test_clean_lines_stream_keeps_every_row_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    raw = land(spark, landing, ROWS, 3)
    out = streaming.stream_clean_lines(spark, landing, os.path.join(scratch, "out"))
    assert rows_of(out) == rows_of(silver.transactions_base(bronze.enrich_lines(raw)))
    rejected = spark.read.parquet(os.path.join(scratch, "out", "quarantine", "rejected_lines"))
    assert rejected.count() == 1


def test_company_stream_survives_a_restart_without_double_counting(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "stream")
    land(spark, landing, ROWS[:5], 2)
    first = streaming.stream_company_monthly(spark, landing, root)
    assert first.count() == 2
    # The later files land after the first run stopped; the restart reads only them.
    later = landed(spark, ROWS[5:], start=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    later.write.mode("append").parquet(landing)
    again = streaming.stream_company_monthly(spark, landing, root)
    full = landed(spark, ROWS[:5]).unionByName(later)
    assert rows_of(again) == rows_of(company.company_monthly_kpis(batch_gold(full)))


def test_customer_and_returns_streams_equal_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    raw = land(spark, landing, ROWS, 4)
    gold = batch_gold(raw)
    base = streaming.stream_customer_monthly_base(spark, landing, os.path.join(scratch, "c"))
    assert rows_of(base) == rows_of(customers.customer_monthly_base(gold))
    monthly = streaming.stream_returns_monthly(spark, landing, os.path.join(scratch, "r"))
    assert rows_of(monthly) == rows_of(returns.returns_monthly(gold))


def test_incremental_loads_are_idempotent_and_complete(spark, scratch):
    raw = landed(spark, ROWS)
    root = os.path.join(scratch, "inc")
    cuts = incremental.load_cutoffs(raw, 3)
    for cut in cuts:
        incremental.merge_landed_lines(spark, raw, root, cut)
        incremental.upsert_country_monthly(spark, root)
    lines = incremental.read_loaded_lines(spark, root)
    assert rows_of(lines) == rows_of(silver.transactions_base(bronze.enrich_lines(raw)))
    assert incremental.merge_landed_lines(spark, raw, root, cuts[-1]) == []
    assert rows_of(incremental.read_loaded_lines(spark, root)) == rows_of(lines)
    kpis = spark.read.parquet(os.path.join(root, "gold", "country_monthly_kpis")).select(*incremental.COUNTRY_MONTHLY_COLUMNS)
    assert rows_of(kpis) == rows_of(countries.country_monthly_kpis(batch_gold(raw)))


def test_loads_write_their_lines_once(spark, scratch):
    raw = landed(spark, ROWS)
    for cut in incremental.load_cutoffs(raw, 2):
        incremental.merge_landed_lines(spark, raw, scratch, cut)
    assert sorted(os.listdir(scratch)) == ["silver", "state"] and os.listdir(os.path.join(scratch, "state")) == ["marks"]


def test_upsert_makes_good_for_a_load_that_stopped_before_it(spark, scratch):
    raw = landed(spark, ROWS)
    root = os.path.join(scratch, "stopped")
    for k, cut in enumerate(incremental.load_cutoffs(raw, 3)):
        incremental.merge_landed_lines(spark, raw, root, cut)
        if k != 1:  # the second load stops after its merge
            incremental.upsert_country_monthly(spark, root)
    kpis = spark.read.parquet(os.path.join(root, "gold", "country_monthly_kpis")).select(*incremental.COUNTRY_MONTHLY_COLUMNS)
    assert rows_of(kpis) == rows_of(countries.country_monthly_kpis(batch_gold(raw)))
