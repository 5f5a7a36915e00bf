"""Fixed schemas of every input and of the line layers. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Landed invoice lines: every business field is text exactly as exported.
RAW_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", S),
        T.StructField("StockCode", S),
        T.StructField("Description", S),
        T.StructField("Quantity", S),
        T.StructField("InvoiceDate", S),
        T.StructField("UnitPrice", S),
        T.StructField("CustomerID", S),
        T.StructField("Country", S),
        T.StructField("MarginPct", S),
        T.StructField("UnitCost", S),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", S),
    ]
)

QTY = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(25, 4)

BRONZE_LINES = T.StructType(
    [
        T.StructField("InvoiceNo", S),
        T.StructField("StockCode", S),
        T.StructField("Description", S),
        T.StructField("Quantity", QTY),
        T.StructField("InvoiceDate", T.DateType()),
        T.StructField("UnitPrice", QTY),
        T.StructField("CustomerID", S),
        T.StructField("Country", S),
        T.StructField("MarginPct", T.DoubleType()),
        T.StructField("UnitCost", QTY),
        T.StructField("Sales", AMOUNT),
        T.StructField("COGS", AMOUNT),
        T.StructField("GrossProfit", AMOUNT),
        T.StructField("IsReturn", T.BooleanType()),
        T.StructField("GrossMarginPct", T.DoubleType()),
    ]
)

SILVER_LINES = T.StructType(
    list(BRONZE_LINES.fields)
    + [
        T.StructField("is_sale", T.BooleanType()),
        T.StructField("YearMonth", S),
        T.StructField("Date", T.DateType()),
    ]
)

PRODUCT_LABELS = T.StructType([T.StructField("StockCode", S), T.StructField("description_mode", S)])

D = T.DoubleType()
CUSTOMERS_SNAPSHOT = T.StructType(
    [
        T.StructField("CustomerID", S),
        T.StructField("net_sales", D),
        T.StructField("cogs_net", D),
        T.StructField("gross_profit_net", D),
        T.StructField("first_purchase", T.TimestampNTZType()),
        T.StructField("last_purchase", T.TimestampNTZType()),
        T.StructField("orders", T.LongType()),
        T.StructField("items_sold", D),
        T.StructField("gmv", D),
        T.StructField("returns_value", D),
        T.StructField("recency_days", T.LongType()),
        T.StructField("frequency", D),
        T.StructField("monetary", D),
    ]
)

CUSTOMERS_MONTHLY = T.StructType(
    [
        T.StructField("CustomerID", S),
        T.StructField("YearMonth", S),
        T.StructField("net_sales", D),
        T.StructField("cogs_net", D),
        T.StructField("gp_net", D),
        T.StructField("orders", T.LongType()),
        T.StructField("items_sold", D),
        T.StructField("gmv", D),
        T.StructField("returns_value", D),
        T.StructField("last_purchase", T.TimestampNTZType()),
    ]
)
