"""Small landed-line tables built by the tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerline.sources.schemas import RAW_LINES

FIELDS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
          "MarginPct", "UnitCost")


def landed(spark, rows, start=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)):
    """Rows as tuples or dicts of landed text; ingested_at increases by a minute per row."""
    out = []
    for i, r in enumerate(rows):
        d = dict(zip(FIELDS, r)) if not isinstance(r, dict) else dict(r)
        d.setdefault("MarginPct", "0.30")
        out.append(tuple(d.get(f) for f in FIELDS) + (start + dt.timedelta(minutes=i), f"landing/part-{i // 3}.csv"))
    return spark.createDataFrame(out, RAW_LINES)


def day(s: str) -> str:
    return f"{s} 00:00:00"


# A small gift shop: two months, two products, two known customers and an anonymous one abroad.
SHOP_LINES = [
    ("S1", "MUG", "Mug", "10", day("2023-03-04"), "4.00", "K1", "Spain", "0.50", "2.00"),
    ("S1", "CUP", "Cup", "2", day("2023-03-04"), "5.00", "K1", "Spain", "0.80", "1.00"),
    ("S2", "MUG", "Mug", "5", day("2023-04-02"), "4.00", "K2", "Spain", "0.50", "2.00"),
    ("C3", "MUG", "Mug", "-5", day("2023-04-09"), "4.00", "K2", "Spain", "0.50", "2.00"),
    ("S4", "CUP", "Cup", "8", day("2023-04-20"), "5.00", None, "Italy", "0.80", "1.00"),
]
