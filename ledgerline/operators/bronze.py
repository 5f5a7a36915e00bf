"""Bronze layer: typed invoice lines with line amounts, plus their quality profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sqlexpr
from ledgerline.functions.dates import parse_invoice_date
from ledgerline.functions.numbers import parse_number, report_round
from ledgerline.sources.schemas import AMOUNT, BRONZE_LINES, QTY


def _money(text: str) -> F.Column:
    """Parse a landed price or cost and round it to cents on the double value; one too large for a price is null."""
    return report_round(parse_number(text), 2).try_cast(QTY)


def enrich_lines(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse landed lines and add Sales, COGS, GrossProfit, IsReturn and GrossMarginPct.

    Text keys are copied unchanged. Unreadable numbers and dates become null;
    no row is dropped and repeated rows stay repeated. ``carry`` names landed
    columns (such as ``ingested_at``) kept at the end for lineage.
    """
    return with_amounts(typed_lines(raw, carry), carry)


def typed_lines(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Landed lines with numbers and dates read, and no more columns than landed. Move lines in this form: it is narrow."""
    return raw.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        parse_number("Quantity", "decimal(12,2)").alias("Quantity"),
        parse_invoice_date("InvoiceDate").alias("InvoiceDate"),
        _money("UnitPrice").alias("UnitPrice"),
        "CustomerID",
        "Country",
        report_round(parse_number("MarginPct"), 2).alias("MarginPct"),
        _money("UnitCost").alias("UnitCost"),
        *carry,
    )


def without_amounts(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``typed_lines`` back from bronze lines that have been read already."""
    added = ("Sales", "COGS", "GrossProfit", "IsReturn", "GrossMarginPct")
    return bronze.select(*[c for c in BRONZE_LINES.fieldNames() if c not in added], *carry)


def with_amounts(typed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bronze lines from ``typed_lines``."""
    sales = (F.col("Quantity") * F.col("UnitPrice")).cast(AMOUNT)
    cogs = (F.col("Quantity") * F.col("UnitCost")).cast(AMOUNT)
    amounts = typed.withColumns({"Sales": sales, "COGS": cogs}).withColumn(
        "GrossProfit", (F.col("Sales") - F.col("COGS")).cast(AMOUNT)
    )
    return amounts.withColumns(
        {
            "IsReturn": F.coalesce(F.col("Quantity") < 0, F.lit(False)),
            "GrossMarginPct": F.when(
                F.col("Sales") != 0, F.col("GrossProfit").cast("double") / F.col("Sales").cast("double")
            ),
        }
    ).select(*BRONZE_LINES.fieldNames(), *carry)


def bronze_profile(bronze: DataFrame) -> DataFrame:
    """One row of counts: rows, null dates, negatives, bad prices and costs, anonymous lines, date range."""
    return bronze.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("InvoiceDate").isNull()).alias("nulls_InvoiceDate"),
        F.count_if(F.col("Quantity") < 0).alias("qty_negatives"),
        F.count_if(F.col("UnitPrice") <= 0).alias("prices_le_0"),
        F.count_if(F.col("UnitCost") < 0).alias("costs_lt_0"),
        F.count_if(F.col("CustomerID").isNull()).alias("nulls_CustomerID"),
        F.min("InvoiceDate").alias("min_date"),
        F.max("InvoiceDate").alias("max_date"),
        F.count_if(F.col("GrossProfit").isNull()).alias("grossprofit_nans"),
    )


# Reference SQL (DuckDB) for the bronze lines, over the landed ``retail_lines`` view.
BRONZE_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, MarginPct, UnitCost,
       Sales, COGS, CAST(Sales - COGS AS DECIMAL(25,4)) AS GrossProfit,
       coalesce(Quantity < 0, false) AS IsReturn,
       CASE WHEN Sales <> 0 THEN CAST(Sales - COGS AS DOUBLE) / CAST(Sales AS DOUBLE) END AS GrossMarginPct
FROM (
  SELECT *, CAST(Quantity * UnitPrice AS DECIMAL(25,4)) AS Sales, CAST(Quantity * UnitCost AS DECIMAL(25,4)) AS COGS
  FROM (
    SELECT InvoiceNo, StockCode, Description,
           {sqlexpr.number('Quantity', 'DECIMAL(12,2)')} AS Quantity,
           {sqlexpr.invoice_date('InvoiceDate')} AS InvoiceDate,
           CAST({sqlexpr.rnd(sqlexpr.number('UnitPrice'), 2)} AS DECIMAL(12,2)) AS UnitPrice,
           CustomerID, Country,
           {sqlexpr.rnd(sqlexpr.number('MarginPct'), 2)} AS MarginPct,
           CAST({sqlexpr.rnd(sqlexpr.number('UnitCost'), 2)} AS DECIMAL(12,2)) AS UnitCost
    FROM retail_lines
  ) typed
) priced
"""

BRONZE_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_total,
       CAST(count_if(InvoiceDate IS NULL) AS BIGINT) AS nulls_InvoiceDate,
       CAST(count_if(Quantity < 0) AS BIGINT) AS qty_negatives,
       CAST(count_if(UnitPrice <= 0) AS BIGINT) AS prices_le_0,
       CAST(count_if(UnitCost < 0) AS BIGINT) AS costs_lt_0,
       CAST(count_if(CustomerID IS NULL) AS BIGINT) AS nulls_CustomerID,
       min(InvoiceDate) AS min_date, max(InvoiceDate) AS max_date,
       CAST(count_if(GrossProfit IS NULL) AS BIGINT) AS grossprofit_nans
FROM bronze
"""
