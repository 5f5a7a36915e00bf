"""Summaries of gold lines, stored once and read by many tables in place of the lines.

Both have the columns of lines and keep apart lines whose amounts have different signs. So sums of amounts, and of
absolute amounts, over a summary equal those over its lines, and an operator that only needs these columns takes
either. ``n_lines`` is the number of lines behind a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNTS = ("Quantity", "Sales", "COGS", "GrossProfit")


def _summed(lines: DataFrame, keys: tuple[str, ...], *extra: F.Column) -> DataFrame:
    signs = {"_sales_sign": F.signum("Sales"), "_cogs_sign": F.signum("COGS")}
    summed = lines.withColumns(signs).groupBy(*keys, *signs).agg(
        *[F.sum(c).alias(c) for c in AMOUNTS], F.count(F.lit(1)).alias("n_lines"), *extra
    )
    return summed.drop(*signs)


def invoice_summary(gold_lines: DataFrame) -> DataFrame:
    """Amounts per invoice, day, customer, country and return flag: about one row for every fifteen lines.

    It has no products. Company, country and customer tables and the monthly returns need none.
    """
    return _summed(gold_lines, ("YearMonth", "InvoiceDate", "InvoiceNo", "CustomerID", "Country", "IsReturn"))


def product_summary(gold_lines: DataFrame) -> DataFrame:
    """Amounts per product, month, description, price and return flag, with the first and last day.

    It has no invoices or customers. ``n_lines`` gives exact price percentiles and most frequent descriptions.
    """
    return _summed(
        gold_lines,
        ("YearMonth", "StockCode", "Description", "UnitPrice", "IsReturn"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
    )
