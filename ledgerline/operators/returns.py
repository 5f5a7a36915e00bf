"""Returns gold tables: per credit note, per product, per country and per month.

Returns are measured line by line in absolute value, and each return counts
in its own month: it is never matched to the sale it reverses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import measures as m
from ledgerline.functions import sqlexpr
from ledgerline.functions.dates import month_start
from ledgerline.functions.numbers import ratio, report_round
from ledgerline.operators.summaries import product_summary


def returns_invoices(gold_lines: DataFrame) -> DataFrame:
    """Absolute totals per credit note (any invoice number with a return line); unrounded."""
    lines = gold_lines.filter(F.col("IsReturn") & F.col("InvoiceNo").isNotNull())
    totals = lines.groupBy("InvoiceNo").agg(
        F.min("InvoiceDate").alias("InvoiceDate"),
        F.min("CustomerID").alias("CustomerID"),
        F.min("Country").alias("Country"),
        F.count_distinct("StockCode").alias("items_distinct"),
        m.return_units_lines().alias("return_units_abs"),
        m.returns_value_lines().alias("returns_value"),
        m.returns_cogs().alias("returns_cogs"),
    )
    return totals.select(
        "InvoiceNo",
        "InvoiceDate",
        "CustomerID",
        "Country",
        "items_distinct",
        F.col("return_units_abs").cast("double").alias("return_units_abs"),
        F.col("returns_value").cast("double").alias("returns_value"),
        F.col("returns_cogs").cast("double").alias("returns_cogs"),
        F.trunc("InvoiceDate", "month").alias("period"),
    )


def _rates() -> list[F.Column]:
    return [
        report_round(ratio("return_units_abs", "units_sold"), 4).alias("return_rate_units"),
        report_round(ratio("returns_value", "gmv"), 4).alias("return_rate_value"),
    ]


def returns_by_product(gold_lines: DataFrame) -> DataFrame:
    """Returns against sales for every product sold or returned, with return dates and rates.

    The lines are summed per product, description and price first. The few rows of a product then give both its
    totals and its most frequent description (ties to the smallest), so the lines are read once, or not at all when
    ``gold_lines`` is the stored product summary.
    """
    ret = F.col("IsReturn")
    summary = gold_lines if "n_lines" in gold_lines.columns else product_summary(gold_lines)
    per_text = summary.filter(F.col("StockCode").isNotNull()).groupBy("StockCode", "Description").agg(
        F.sum("n_lines").alias("n_lines"),
        m.items_sold().alias("units_sold"),
        m.gmv().alias("gmv"),
        m.return_units_lines().alias("return_units_abs"),
        m.returns_value_lines().alias("returns_value"),
        m.returns_cogs().alias("returns_cogs"),
        F.min(F.when(ret, F.col("first_date"))).alias("first_return"),
        F.max(F.when(ret, F.col("last_date"))).alias("last_return"),
    )
    described = F.when(F.col("Description").isNotNull(), F.struct((-F.col("n_lines")).alias("n"), "Description"))
    per_product = per_text.groupBy("StockCode").agg(
        *[F.sum(c).alias(c) for c in ("units_sold", "gmv", "return_units_abs", "returns_value", "returns_cogs")],
        F.min("first_return").alias("first_return"),
        F.max("last_return").alias("last_return"),
        F.min(described)["Description"].alias("Description"),
    )
    return per_product.select(
        "StockCode",
        F.col("units_sold").cast("double").alias("units_sold"),
        report_round("gmv", 2).alias("gmv"),
        F.col("return_units_abs").cast("double").alias("return_units_abs"),
        report_round("returns_value", 2).alias("returns_value"),
        report_round("returns_cogs", 2).alias("returns_cogs"),
        "first_return",
        "last_return",
        "Description",
        *_rates(),
    )


def returns_by_country(gold_lines: DataFrame) -> DataFrame:
    """Returns against sales per country with buyers, orders, credit notes and rates."""
    per_country = gold_lines.filter(F.col("Country").isNotNull()).groupBy("Country").agg(
        m.items_sold().alias("units_sold"),
        m.gmv().alias("gmv"),
        m.orders().alias("orders"),
        m.customers().alias("buyers"),
        m.return_units_lines().alias("return_units_abs"),
        m.returns_value_lines().alias("returns_value"),
        m.returns_cogs().alias("returns_cogs"),
        m.credit_notes().alias("credit_notes"),
    )
    return per_country.select(
        "Country",
        F.col("units_sold").cast("double").alias("units_sold"),
        report_round("gmv", 2).alias("gmv"),
        "orders",
        "buyers",
        F.col("return_units_abs").cast("double").alias("return_units_abs"),
        report_round("returns_value", 2).alias("returns_value"),
        report_round("returns_cogs", 2).alias("returns_cogs"),
        "credit_notes",
        *_rates(),
    )


def returns_month_measures(gold_lines: DataFrame) -> DataFrame:
    """Unrounded sale and return measures per month (exact decimals)."""
    return gold_lines.filter(F.col("YearMonth").isNotNull()).groupBy("YearMonth").agg(
        m.items_sold().alias("units_sold"),
        m.gmv().alias("gmv"),
        m.orders().alias("orders"),
        m.return_units_lines().alias("return_units_abs"),
        m.returns_value_lines().alias("returns_value"),
        m.returns_cogs().alias("returns_cogs"),
        m.credit_notes().alias("credit_notes"),
    )


def returns_monthly_from_measures(per_month: DataFrame) -> DataFrame:
    return per_month.select(
        "YearMonth",
        F.col("units_sold").cast("double").alias("units_sold"),
        report_round("gmv", 2).alias("gmv"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("return_units_abs").cast("double").alias("return_units_abs"),
        report_round("returns_value", 2).alias("returns_value"),
        report_round("returns_cogs", 2).alias("returns_cogs"),
        F.col("credit_notes").cast("bigint").alias("credit_notes"),
        month_start("YearMonth").alias("period"),
        *_rates(),
    )


def returns_monthly(gold_lines: DataFrame) -> DataFrame:
    """Returns against sales per month; a return belongs to its own month."""
    return returns_monthly_from_measures(returns_month_measures(gold_lines))


def returns_matched_to_sales(gold_lines: DataFrame) -> DataFrame:
    """Each return line with the latest sale of that product to that customer on or before its date.

    The days on which a customer bought a product and the returns are put in one order per customer and
    product, where the last sale seen so far is the match. So no return is paired with all earlier sales.
    Returns without a customer or a date match nothing and stay out of that order.
    """
    known = F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull()
    sales = (
        gold_lines.filter(~F.col("IsReturn") & known)
        .select("CustomerID", "StockCode", "InvoiceDate", "InvoiceNo")
        .distinct()
        .withColumn("sale", F.struct(F.col("InvoiceNo").alias("sale_invoice"), F.col("InvoiceDate").alias("sale_date")))
    )
    found = gold_lines.filter("IsReturn").select(
        "InvoiceNo",
        "StockCode",
        "CustomerID",
        "Country",
        "InvoiceDate",
        F.abs("Quantity").cast("double").alias("return_units"),
        F.abs("Sales").cast("double").alias("returns_value"),
    )
    # On one day sales come before returns, and of several invoices the smallest comes last.
    order = Window.partitionBy("CustomerID", "StockCode").orderBy(
        "InvoiceDate", F.col("sale").isNull(), F.desc("InvoiceNo")
    )
    matched = (
        found.filter(known)
        .unionByName(sales, allowMissingColumns=True)
        .withColumn("match", F.last("sale", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .filter("sale IS NULL")
        .drop("sale")
    )
    unmatched = found.filter(~known).withColumn("match", F.lit(None).cast(sales.schema["sale"].dataType))
    return matched.unionByName(unmatched).select(
        *found.columns,
        "match.sale_invoice",
        "match.sale_date",
        F.datediff("InvoiceDate", "match.sale_date").cast("bigint").alias("days_to_return"),
    )


# Reference SQL (DuckDB) over the ``gold`` line layer.
RETURNS_MATCHED_TO_SALES_SQL = """
WITH sales AS (
  SELECT CustomerID, StockCode, InvoiceDate AS sale_date, min(InvoiceNo) AS sale_invoice
  FROM gold WHERE NOT IsReturn AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY ALL)
SELECT r.InvoiceNo, r.StockCode, r.CustomerID, r.Country, r.InvoiceDate,
       CAST(abs(r.Quantity) AS DOUBLE) AS return_units, CAST(abs(r.Sales) AS DOUBLE) AS returns_value,
       s.sale_invoice, s.sale_date, CAST(date_diff('day', s.sale_date, r.InvoiceDate) AS BIGINT) AS days_to_return
FROM (SELECT * FROM gold WHERE IsReturn) r ASOF LEFT JOIN sales s
  ON r.CustomerID = s.CustomerID AND r.StockCode = s.StockCode AND r.InvoiceDate >= s.sale_date
"""
_S, _R = "NOT IsReturn", "IsReturn"
_RETURN_SUMS_SQL = f"""
         {sqlexpr.zsum(f'CASE WHEN {_R} THEN abs(Quantity) END')} AS return_units_abs,
         {sqlexpr.zsum(f'CASE WHEN {_R} THEN abs(Sales) END')} AS returns_value,
         {sqlexpr.zsum(f'CASE WHEN {_R} THEN abs(COGS) END')} AS returns_cogs"""
_SALE_SUMS_SQL = f"""
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity END')} AS units_sold,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Sales END')} AS gmv"""
_RATES_SQL = f"""
       {sqlexpr.rnd(sqlexpr.div('return_units_abs', 'units_sold'), 4)} AS return_rate_units,
       {sqlexpr.rnd(sqlexpr.div('returns_value', 'gmv'), 4)} AS return_rate_value"""
_ORDERS_SQL = f"CAST(count(DISTINCT CASE WHEN {_S} THEN InvoiceNo END) AS BIGINT)"
_NOTES_SQL = f"CAST(count(DISTINCT CASE WHEN {_R} THEN InvoiceNo END) AS BIGINT)"

RETURNS_INVOICES_SQL = f"""
SELECT InvoiceNo, min(InvoiceDate) AS InvoiceDate, min(CustomerID) AS CustomerID, min(Country) AS Country,
       CAST(count(DISTINCT StockCode) AS BIGINT) AS items_distinct,
       CAST({sqlexpr.zsum('abs(Quantity)')} AS DOUBLE) AS return_units_abs,
       CAST({sqlexpr.zsum('abs(Sales)')} AS DOUBLE) AS returns_value,
       CAST({sqlexpr.zsum('abs(COGS)')} AS DOUBLE) AS returns_cogs,
       CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS period
FROM gold WHERE IsReturn AND InvoiceNo IS NOT NULL GROUP BY InvoiceNo
"""

RETURNS_BY_PRODUCT_SQL = f"""
WITH a AS (
  SELECT StockCode, {_SALE_SUMS_SQL}, {_RETURN_SUMS_SQL},
         min(CASE WHEN {_R} THEN InvoiceDate END) AS first_return,
         max(CASE WHEN {_R} THEN InvoiceDate END) AS last_return
  FROM gold WHERE StockCode IS NOT NULL GROUP BY StockCode),
d AS (SELECT StockCode, first(Description ORDER BY cnt DESC, Description ASC) AS Description
      FROM (SELECT StockCode, Description, count(*) AS cnt FROM gold WHERE Description IS NOT NULL
            GROUP BY StockCode, Description) GROUP BY StockCode)
SELECT a.StockCode, CAST(units_sold AS DOUBLE) AS units_sold, {sqlexpr.rnd('gmv', 2)} AS gmv,
       CAST(return_units_abs AS DOUBLE) AS return_units_abs, {sqlexpr.rnd('returns_value', 2)} AS returns_value,
       {sqlexpr.rnd('returns_cogs', 2)} AS returns_cogs, first_return, last_return, d.Description, {_RATES_SQL}
FROM a LEFT JOIN d ON a.StockCode = d.StockCode
"""

RETURNS_BY_COUNTRY_SQL = f"""
WITH a AS (
  SELECT Country, {_SALE_SUMS_SQL}, {_ORDERS_SQL} AS orders,
         CAST(count(DISTINCT CASE WHEN {_S} THEN CustomerID END) AS BIGINT) AS buyers,
         {_RETURN_SUMS_SQL}, {_NOTES_SQL} AS credit_notes
  FROM gold WHERE Country IS NOT NULL GROUP BY Country)
SELECT Country, CAST(units_sold AS DOUBLE) AS units_sold, {sqlexpr.rnd('gmv', 2)} AS gmv, orders, buyers,
       CAST(return_units_abs AS DOUBLE) AS return_units_abs, {sqlexpr.rnd('returns_value', 2)} AS returns_value,
       {sqlexpr.rnd('returns_cogs', 2)} AS returns_cogs, credit_notes, {_RATES_SQL}
FROM a
"""

RETURNS_MONTHLY_SQL = f"""
WITH a AS (
  SELECT YearMonth, {_SALE_SUMS_SQL}, {_ORDERS_SQL} AS orders, {_RETURN_SUMS_SQL}, {_NOTES_SQL} AS credit_notes
  FROM gold WHERE YearMonth IS NOT NULL GROUP BY YearMonth)
SELECT YearMonth, CAST(units_sold AS DOUBLE) AS units_sold, {sqlexpr.rnd('gmv', 2)} AS gmv, orders,
       CAST(return_units_abs AS DOUBLE) AS return_units_abs, {sqlexpr.rnd('returns_value', 2)} AS returns_value,
       {sqlexpr.rnd('returns_cogs', 2)} AS returns_cogs, credit_notes, {sqlexpr.month_start('YearMonth')} AS period,
       {_RATES_SQL}
FROM a
"""
