"""Demand forecasts of a made-up shop."""

import datetime as dt

from ledgerline.operators import bronze, demand, silver
from tests.lines import day, landed

END = dt.date(2024, 6, 30)


def gold(spark, sales):
    rows = [(f"I{i}", code, code, str(n), day(date.isoformat()), "4.00", None, "Spain", "0.50", "2.00") for i, (code, date, n) in enumerate(sales)]
    return silver.load_transactions(silver.transactions_base(bronze.enrich_lines(landed(spark, rows))))


# A mug sells 10 a week for 60 weeks; a cup sold once, long ago. A returned mug is no sale.
SALES = [("MUG", END - dt.timedelta(days=7 * k), 10) for k in range(60)] + [("CUP", END - dt.timedelta(days=300), 3), ("MUG", END, -4)]


def forecasts(df):
    return {(r["as_of"], r["StockCode"], r["week_start"]): (r["units_forecast"], r["units_sold"]) for r in df.collect()}


def test_weeks_units_and_steady_demand(spark):
    got = forecasts(demand.product_demand_forecast(gold(spark, SALES)))
    before = END - dt.timedelta(days=28)
    starts = {(d, code, d + dt.timedelta(days=1 + 7 * k)) for d in (END, before) for code in ("MUG", "CUP") for k in range(4)}
    assert set(got) == starts
    for (as_of, code, _), (forecast, sold) in got.items():
        assert sold == (None if as_of == END else 10 if code == "MUG" else 0)
        assert 8 < forecast < 12 if code == "MUG" else 0 <= forecast < 1


def test_later_lines_leave_the_back_test_forecasts(spark):
    before = END - dt.timedelta(days=28)
    other = [(code, date, 500 if date > before and n > 0 else n) for code, date, n in SALES]
    one, two = (forecasts(demand.product_demand_forecast(gold(spark, rows))) for rows in (SALES, other))
    week = (before, "MUG", before + dt.timedelta(days=1))
    assert abs(one[week][0] - two[week][0]) < 1e-9
    assert (one[week][1], two[week][1]) == (10, 500)


def test_short_or_missing_history(spark):
    first = demand.product_demand_forecast(gold(spark, [("MUG", END, 13)])).collect()
    assert [(r["units_forecast"], r["units_sold"]) for r in first] == [(1.0, None)] * 4
    assert demand.product_demand_forecast(gold(spark, SALES).limit(0)).count() == 0
