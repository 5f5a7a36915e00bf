"""Silver layer: clean lines, quarantine, gold loading, facts, dimensions and monthly measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import measures as m
from ledgerline.functions import sqlexpr
from ledgerline.functions.dates import month_label
from ledgerline.functions.numbers import ratio, report_round
from ledgerline.functions.text import strip_ws
from ledgerline.operators.ranking import frozen
from ledgerline.operators.summaries import invoice_summary, product_summary
from ledgerline.sources.schemas import BRONZE_LINES, SILVER_LINES

def _qty_bad() -> F.Column:
    return F.col("Quantity").isNull() | (F.col("Quantity") == 0)


def _sale_bad() -> F.Column:
    """A sale priced at or below zero or costed below zero; null prices and costs pass."""
    return (F.col("Quantity") > 0) & F.coalesce((F.col("UnitPrice") <= 0) | (F.col("UnitCost") < 0), F.lit(False))


def _reject() -> F.Column:
    return _qty_bad() | _sale_bad()


def transactions_base(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean bronze lines: normalised keys, invalid lines removed, month columns added.

    A line is dropped when its quantity is null or zero, or when it is a sale
    priced at or below zero or costed below zero. Null prices and costs never
    drop a line and returns are kept at any price.
    """
    kept = bronze.filter(~_reject())
    return kept.select(
        "InvoiceNo",
        F.upper(strip_ws("StockCode")).alias("StockCode"),
        strip_ws("Description").alias("Description"),
        "Quantity",
        "InvoiceDate",
        "UnitPrice",
        strip_ws("CustomerID").alias("CustomerID"),
        "Country",
        "MarginPct",
        "UnitCost",
        "Sales",
        "COGS",
        "GrossProfit",
        (F.col("Quantity") < 0).alias("IsReturn"),
        "GrossMarginPct",
        (F.col("Quantity") >= 0).alias("is_sale"),
        month_label("InvoiceDate").alias("YearMonth"),
        F.col("InvoiceDate").alias("Date"),
        *carry,
    ).select(*SILVER_LINES.fieldNames(), *carry)


def invalid_sales() -> F.Column:
    """The number of bronze sale lines that cleaning drops for a price <= 0 or a cost < 0."""
    return F.count_if(~_qty_bad() & _sale_bad())


def rejected_lines(bronze: DataFrame) -> DataFrame:
    """Exactly the bronze lines the cleaning drops, unchanged, with the reason."""
    return bronze.filter(_reject()).select(
        *BRONZE_LINES.fieldNames(),
        F.when(_qty_bad(), F.lit("quantity")).otherwise(F.lit("invalid_sale")).alias("reason"),
    )


def default_country(c: F.Column) -> F.Column:
    """Strip the country; null or empty becomes 'Unspecified'."""
    return F.coalesce(F.nullif(strip_ws(c), F.lit("")), F.lit("Unspecified"))


def load_transactions(silver: DataFrame) -> DataFrame:
    """Gold lines: the silver lines with the country defaulted.

    Contract failures are reported by ``quality.contract_violations`` and do
    not remove rows.
    """
    return silver.withColumn("Country", default_country(F.col("Country")))


def conform_lines(lines: DataFrame) -> DataFrame:
    """Accept a line table from another source for the returns job.

    Derives a missing ``IsReturn`` from the quantity and a missing
    ``YearMonth`` from the date; normalises the product code and description.
    """
    cols = set(lines.columns)
    is_return = F.col("IsReturn") if "IsReturn" in cols else F.coalesce(F.col("Quantity") < 0, F.lit(False))
    year_month = F.col("YearMonth") if "YearMonth" in cols else month_label("InvoiceDate")
    return lines.select(
        "InvoiceNo",
        F.upper(strip_ws("StockCode")).alias("StockCode"),
        strip_ws("Description").alias("Description"),
        "Quantity",
        "InvoiceDate",
        "UnitPrice",
        "CustomerID",
        "Country",
        "UnitCost",
        "Sales",
        "COGS",
        "GrossProfit",
        is_return.alias("IsReturn"),
        year_month.alias("YearMonth"),
    )


def _document_fact(lines: DataFrame, invoices: DataFrame | None, returned: bool) -> DataFrame:
    """Headers and amounts come from the invoice summary, and only the products from the lines."""
    wanted = (F.col("IsReturn") == returned) & F.col("InvoiceNo").isNotNull()
    if invoices is None:
        invoices = frozen(invoice_summary(lines.filter(wanted)))
    zero = F.lit(0)
    totals = invoices.filter(wanted).groupBy("InvoiceNo").agg(
        F.min("InvoiceDate").alias("InvoiceDate"),
        F.coalesce(F.sum("Quantity"), zero).cast("decimal(22,2)").alias("qty_total"),
        *[
            F.coalesce(F.sum(c), zero).cast("decimal(35,4)").alias(name)
            for c, name in (("Sales", "sales_total"), ("COGS", "cogs_total"), ("GrossProfit", "gross_profit_total"))
        ],
    )
    headed = m.with_smallest_text(totals, "InvoiceNo", ["CustomerID", "Country"], invoices.filter(wanted))
    items = lines.filter(wanted).groupBy("InvoiceNo").agg(F.count_distinct("StockCode").alias("items_count"))
    return headed.join(items, "InvoiceNo").select(
        "InvoiceNo",
        "InvoiceDate",
        "CustomerID",
        "Country",
        "items_count",
        "qty_total",
        "sales_total",
        "cogs_total",
        "gross_profit_total",
        month_label("InvoiceDate").alias("YearMonth"),
    )


def invoices_fact(silver: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """Header and totals per invoice from its sale lines only. ``invoices`` is the stored invoice summary, if any."""
    return _document_fact(silver, invoices, returned=False)


def credit_notes_fact(silver: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """Header and signed totals per invoice number from its return lines only."""
    return _document_fact(silver, invoices, returned=True)


def _invoices(lines: DataFrame) -> DataFrame:
    """The invoice summary of lines, written once; a summary stays as it is."""
    return lines if "n_lines" in lines.columns else frozen(invoice_summary(lines))


def dim_customer(silver: DataFrame) -> DataFrame:
    """Lifetime net totals, modal country, activity dates, tenure and recency per customer.

    Dates and the recency anchor include returns. Totals are rounded before
    the ratios are taken. ``silver`` has lines or their invoice summary.
    """
    grain = _invoices(silver)
    anchor = grain.agg(F.max("InvoiceDate")).scalar()
    per_customer = grain.groupBy("CustomerID").agg(
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
        report_round(m.net_sales(), 2).alias("net_sales_total"),
        report_round(m.cogs_net(), 2).alias("cogs_total"),
        report_round(m.gp_net(), 2).alias("gp_total"),
        m.orders().alias("orders_total"),
    )
    per_customer = m.with_mode(per_customer, ["CustomerID"], "Country", "country_mode", grain, F.sum("n_lines"))
    return per_customer.select(
        "CustomerID",
        "first_purchase",
        "last_purchase",
        "country_mode",
        "net_sales_total",
        "cogs_total",
        "gp_total",
        "orders_total",
        report_round(ratio("net_sales_total", "orders_total"), 2).alias("aov_lifetime"),
        report_round(ratio("gp_total", "net_sales_total", None), 4).alias("gross_margin_pct"),
        F.datediff("last_purchase", "first_purchase").cast("bigint").alias("tenure_days"),
        F.datediff(anchor, F.col("last_purchase")).cast("bigint").alias("recency_days"),
    )


def dim_product(silver: DataFrame, approx_accuracy: int | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Modal description, first and last date, median and p95 price, buyers and invoices per product.

    Prices are exact linear-interpolated percentiles by default. With
    ``approx_accuracy`` they come from ``percentile_approx``, for products with
    very many distinct prices; each is then a price of the product's lines.
    Only buyers and invoices are counted from the lines; the rest comes from
    ``summary``, the stored product summary, whose rows say how many lines have
    each price and description.
    """
    summary = frozen(product_summary(silver)) if summary is None else summary
    price = F.col("UnitPrice").cast("double")
    exact = F.percentile(price, F.array(F.lit(0.5), F.lit(0.95)), F.col("n_lines")).alias("_pct")
    approximate = F.percentile_approx(price, [0.5, 0.95], approx_accuracy or 1).alias("_pct")
    agg = summary.groupBy("StockCode").agg(
        F.min("first_date").alias("first_sold"), F.max("last_date").alias("last_sold"), *([] if approx_accuracy else [exact])
    )
    agg = m.with_mode(agg, ["StockCode"], "Description", "description_mode", summary, F.sum("n_lines"))
    agg = m.with_distinct_counts(agg, ["StockCode"], silver, {"buyer_count_total": "CustomerID", "orders_total": "InvoiceNo"})
    if approx_accuracy:
        prices = silver.groupBy(F.col("StockCode").alias("_code")).agg(approximate)
        agg = agg.join(prices, F.col("StockCode").eqNullSafe(F.col("_code")))
    return agg.select(
        "StockCode",
        "description_mode",
        "first_sold",
        "last_sold",
        F.col("_pct")[0].cast("double").alias("median_price"),
        F.col("_pct")[1].cast("double").alias("p95_price"),
        "buyer_count_total",
        "orders_total",
    )


def silver_country_monthly(silver: DataFrame) -> DataFrame:
    """Country x month measures with each country's share of the month; raw country, unrounded."""
    dated = silver.filter(F.col("YearMonth").isNotNull())
    agg = dated.groupBy("Country", "YearMonth").agg(
        m.gmv().alias("gmv"),
        m.returns_value_lines().alias("returns_value"),
        m.net_sales().alias("net_sales"),
        m.gp_net().alias("gp_net"),
        m.orders().alias("orders"),
        m.customers().alias("customers"),
        m.items_sold().alias("items_sold"),
    )
    month_total = F.sum("net_sales").over(Window.partitionBy("YearMonth"))
    return agg.select(
        "Country",
        "YearMonth",
        F.col("gmv").cast("double").alias("gmv"),
        F.col("returns_value").cast("double").alias("returns_value"),
        F.col("net_sales").cast("double").alias("net_sales"),
        F.col("gp_net").cast("double").alias("gp_net"),
        "orders",
        "customers",
        F.col("items_sold").cast("double").alias("items_sold"),
        ratio("net_sales", "orders").alias("aov"),
        ratio("gp_net", "net_sales", None).alias("gross_margin_pct"),
        F.when(month_total > 0, F.col("net_sales").cast("double") / month_total.cast("double")).alias(
            "net_sales_share"
        ),
    )


def silver_customer_monthly(silver: DataFrame) -> DataFrame:
    """Customer x month measures with last activity and modal country; unrounded. Takes lines or their invoice summary."""
    dated = _invoices(silver.filter(F.col("YearMonth").isNotNull()))
    agg = dated.groupBy("CustomerID", "YearMonth").agg(
        m.gmv().alias("gmv"),
        m.returns_value_lines().alias("returns_value"),
        m.net_sales().alias("net_sales"),
        m.cogs_net().alias("cogs_net"),
        m.gp_net().alias("gp_net"),
        m.orders().alias("orders"),
        m.items_sold().alias("items_sold"),
        F.max("InvoiceDate").alias("last_purchase"),
    )
    agg = m.with_mode(agg, ["CustomerID", "YearMonth"], "Country", "country_mode", dated, F.sum("n_lines"))
    return agg.select(
        "CustomerID",
        "YearMonth",
        *[F.col(c).cast("double").alias(c) for c in ("gmv", "returns_value", "net_sales", "cogs_net", "gp_net")],
        "orders",
        F.col("items_sold").cast("double").alias("items_sold"),
        "last_purchase",
        "country_mode",
        ratio("net_sales", "orders").alias("aov"),
        ratio("gp_net", "net_sales", None).alias("gross_margin_pct"),
    )


def silver_product_monthly(silver: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Product x month measures with unit return rate and the month's modal description.

    ``summary`` is the stored product summary, if any; the description comes from it.
    """
    dated = silver.filter(F.col("YearMonth").isNotNull())
    texts = frozen(product_summary(dated)) if summary is None else summary.filter(F.col("YearMonth").isNotNull())
    agg = dated.groupBy("StockCode", "YearMonth").agg(
        m.items_sold().alias("units_sold"),
        m.gmv().alias("gmv"),
        m.return_units_netted().alias("return_units_abs"),
        m.returns_value_netted().alias("returns_value"),
        m.net_sales().alias("net_sales"),
        m.cogs_net().alias("cogs_net"),
        m.gp_net().alias("gp_net"),
    )
    agg = m.with_distinct_counts(agg, ["StockCode", "YearMonth"], dated.filter(~F.col("IsReturn")), {"orders": "InvoiceNo", "buyers": "CustomerID"})
    agg = m.with_mode(agg, ["StockCode", "YearMonth"], "Description", "description_mode", texts, F.sum("n_lines"))
    money = ("units_sold", "gmv", "return_units_abs", "returns_value", "net_sales", "cogs_net", "gp_net")
    return agg.select(
        "StockCode",
        "YearMonth",
        *[report_round(c, 2).alias(c) for c in money],
        "orders",
        "buyers",
        "description_mode",
        report_round(ratio("return_units_abs", "units_sold", None), 4).alias("return_rate_units"),
        report_round(ratio("gp_net", "net_sales", None), 4).alias("gross_margin_pct"),
        report_round(ratio("net_sales", "orders"), 2).alias("aov"),
    )


def product_labels_clean(labels: DataFrame) -> DataFrame:
    """One catalog label per normalised product code: the smallest non-null label."""
    return (
        labels.select(F.upper(strip_ws("StockCode")).alias("StockCode"), "description_mode")
        .groupBy("StockCode")
        .agg(F.min("description_mode").alias("description_mode"))
    )


# Reference SQL (DuckDB). ``bronze``, ``silver`` and ``gold`` are the line
# layers as common table expressions; ``with_line_layers`` puts them in front
# of a query written against them.
def _sql_kept(flag: str) -> str:
    qty_bad = "(Quantity IS NULL OR Quantity = 0)"
    sale_bad = "(Quantity > 0 AND coalesce(UnitPrice <= 0 OR UnitCost < 0, false))"
    return f"({qty_bad} OR {sale_bad}) = {flag}"


TRANSACTIONS_BASE_SQL = f"""
SELECT InvoiceNo, upper({sqlexpr.strip('StockCode')}) AS StockCode, {sqlexpr.strip('Description')} AS Description,
       Quantity, InvoiceDate, UnitPrice, {sqlexpr.strip('CustomerID')} AS CustomerID, Country, MarginPct, UnitCost,
       Sales, COGS, GrossProfit, Quantity < 0 AS IsReturn, GrossMarginPct, Quantity >= 0 AS is_sale,
       strftime(InvoiceDate, '%Y-%m') AS YearMonth, InvoiceDate AS Date
FROM bronze WHERE {_sql_kept('false')}
"""

GOLD_LINES_SQL = f"""
SELECT * REPLACE (coalesce(nullif({sqlexpr.strip('Country')}, ''), 'Unspecified') AS Country) FROM silver
"""

REJECTED_LINES_SQL = f"""
SELECT *, CASE WHEN Quantity IS NULL OR Quantity = 0 THEN 'quantity' ELSE 'invalid_sale' END AS reason
FROM bronze WHERE {_sql_kept('true')}
"""

CONFORM_LINES_SQL = f"""
SELECT InvoiceNo, upper({sqlexpr.strip('StockCode')}) AS StockCode, {sqlexpr.strip('Description')} AS Description,
       Quantity, InvoiceDate, UnitPrice, CustomerID, Country, UnitCost, Sales, COGS, GrossProfit, IsReturn,
       strftime(InvoiceDate, '%Y-%m') AS YearMonth
FROM bronze
"""


def _document_fact_sql(returns: str) -> str:
    return f"""
SELECT InvoiceNo, min(InvoiceDate) AS InvoiceDate, min(CustomerID) AS CustomerID, min(Country) AS Country,
       CAST(count(DISTINCT StockCode) AS BIGINT) AS items_count,
       CAST(coalesce(sum(Quantity), 0) AS DECIMAL(22,2)) AS qty_total,
       CAST(coalesce(sum(Sales), 0) AS DECIMAL(35,4)) AS sales_total,
       CAST(coalesce(sum(COGS), 0) AS DECIMAL(35,4)) AS cogs_total,
       CAST(coalesce(sum(GrossProfit), 0) AS DECIMAL(35,4)) AS gross_profit_total,
       strftime(min(InvoiceDate), '%Y-%m') AS YearMonth
FROM silver WHERE IsReturn = {returns} AND InvoiceNo IS NOT NULL GROUP BY InvoiceNo
"""


INVOICES_FACT_SQL = _document_fact_sql("false")
CREDIT_NOTES_FACT_SQL = _document_fact_sql("true")

_SALE = "NOT IsReturn"
_RET = "IsReturn"


def _mode_sql(key: str, value: str, source: str) -> str:
    """Most frequent non-null value per key, ties to the smallest."""
    return f"""
SELECT {key}, first({value} ORDER BY cnt DESC, {value} ASC) AS mode_value
FROM (SELECT {key}, {value}, count(*) AS cnt FROM {source} WHERE {value} IS NOT NULL GROUP BY {key}, {value})
GROUP BY {key}
"""


DIM_CUSTOMER_SQL = f"""
WITH c AS (
  SELECT CustomerID, min(InvoiceDate) AS first_purchase, max(InvoiceDate) AS last_purchase,
         {sqlexpr.rnd(sqlexpr.zsum('Sales'), 2)} AS net_sales_total,
         {sqlexpr.rnd(sqlexpr.zsum('COGS'), 2)} AS cogs_total,
         {sqlexpr.rnd(sqlexpr.zsum('GrossProfit'), 2)} AS gp_total,
         CAST(count(DISTINCT CASE WHEN {_SALE} THEN InvoiceNo END) AS BIGINT) AS orders_total
  FROM silver GROUP BY CustomerID),
cm AS ({_mode_sql('CustomerID', 'Country', 'silver')})
SELECT c.CustomerID, first_purchase, last_purchase, cm.mode_value AS country_mode,
       net_sales_total, cogs_total, gp_total, orders_total,
       {sqlexpr.rnd(sqlexpr.div('net_sales_total', 'orders_total'), 2)} AS aov_lifetime,
       {sqlexpr.rnd(sqlexpr.div('gp_total', 'net_sales_total', 'NULL'), 4)} AS gross_margin_pct,
       CAST(date_diff('day', first_purchase, last_purchase) AS BIGINT) AS tenure_days,
       CAST(date_diff('day', last_purchase, (SELECT max(InvoiceDate) FROM silver)) AS BIGINT) AS recency_days
FROM c LEFT JOIN cm ON c.CustomerID IS NOT DISTINCT FROM cm.CustomerID
"""

DIM_PRODUCT_SQL = f"""
WITH p AS (
  SELECT StockCode, min(InvoiceDate) AS first_sold, max(InvoiceDate) AS last_sold,
         quantile_cont(CAST(UnitPrice AS DOUBLE), 0.5) AS median_price,
         quantile_cont(CAST(UnitPrice AS DOUBLE), 0.95) AS p95_price,
         CAST(count(DISTINCT CustomerID) AS BIGINT) AS buyer_count_total,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS orders_total
  FROM silver GROUP BY StockCode),
pm AS ({_mode_sql('StockCode', 'Description', 'silver')})
SELECT p.StockCode, pm.mode_value AS description_mode, first_sold, last_sold, median_price, p95_price,
       buyer_count_total, orders_total
FROM p LEFT JOIN pm ON p.StockCode IS NOT DISTINCT FROM pm.StockCode
"""

SILVER_COUNTRY_MONTHLY_SQL = f"""
WITH a AS (
  SELECT Country, YearMonth,
         {sqlexpr.zsum(f'CASE WHEN {_SALE} THEN Sales END')} AS gmv,
         {sqlexpr.zsum(f'CASE WHEN {_RET} THEN abs(Sales) END')} AS returns_value,
         {sqlexpr.zsum('Sales')} AS net_sales, {sqlexpr.zsum('GrossProfit')} AS gp_net,
         CAST(count(DISTINCT CASE WHEN {_SALE} THEN InvoiceNo END) AS BIGINT) AS orders,
         CAST(count(DISTINCT CASE WHEN {_SALE} THEN CustomerID END) AS BIGINT) AS customers,
         {sqlexpr.zsum(f'CASE WHEN {_SALE} THEN Quantity END')} AS items_sold
  FROM silver WHERE YearMonth IS NOT NULL GROUP BY Country, YearMonth),
t AS (SELECT *, sum(net_sales) OVER (PARTITION BY YearMonth) AS month_total FROM a)
SELECT Country, YearMonth, CAST(gmv AS DOUBLE) AS gmv, CAST(returns_value AS DOUBLE) AS returns_value,
       CAST(net_sales AS DOUBLE) AS net_sales, CAST(gp_net AS DOUBLE) AS gp_net, orders, customers,
       CAST(items_sold AS DOUBLE) AS items_sold,
       {sqlexpr.div('net_sales', 'orders')} AS aov,
       {sqlexpr.div('gp_net', 'net_sales', 'NULL')} AS gross_margin_pct,
       CASE WHEN month_total > 0 THEN CAST(net_sales AS DOUBLE) / CAST(month_total AS DOUBLE) END AS net_sales_share
FROM t
"""

SILVER_CUSTOMER_MONTHLY_SQL = f"""
WITH a AS (
  SELECT CustomerID, YearMonth,
         {sqlexpr.zsum(f'CASE WHEN {_SALE} THEN Sales END')} AS gmv,
         {sqlexpr.zsum(f'CASE WHEN {_RET} THEN abs(Sales) END')} AS returns_value,
         {sqlexpr.zsum('Sales')} AS net_sales, {sqlexpr.zsum('COGS')} AS cogs_net, {sqlexpr.zsum('GrossProfit')} AS gp_net,
         CAST(count(DISTINCT CASE WHEN {_SALE} THEN InvoiceNo END) AS BIGINT) AS orders,
         {sqlexpr.zsum(f'CASE WHEN {_SALE} THEN Quantity END')} AS items_sold,
         max(InvoiceDate) AS last_purchase
  FROM silver WHERE YearMonth IS NOT NULL GROUP BY CustomerID, YearMonth),
cm AS ({_mode_sql('CustomerID, YearMonth', 'Country', '(SELECT * FROM silver WHERE YearMonth IS NOT NULL)')})
SELECT a.CustomerID, a.YearMonth, CAST(gmv AS DOUBLE) AS gmv, CAST(returns_value AS DOUBLE) AS returns_value,
       CAST(net_sales AS DOUBLE) AS net_sales, CAST(cogs_net AS DOUBLE) AS cogs_net, CAST(gp_net AS DOUBLE) AS gp_net,
       orders, CAST(items_sold AS DOUBLE) AS items_sold, last_purchase, cm.mode_value AS country_mode,
       {sqlexpr.div('net_sales', 'orders')} AS aov,
       {sqlexpr.div('gp_net', 'net_sales', 'NULL')} AS gross_margin_pct
FROM a LEFT JOIN cm ON a.CustomerID IS NOT DISTINCT FROM cm.CustomerID AND a.YearMonth = cm.YearMonth
"""

SILVER_PRODUCT_MONTHLY_SQL = f"""
WITH a AS (
  SELECT StockCode, YearMonth,
         {sqlexpr.zsum(f'CASE WHEN {_SALE} THEN Quantity END')} AS units_sold,
         {sqlexpr.zsum(f'CASE WHEN {_SALE} THEN Sales END')} AS gmv,
         abs({sqlexpr.zsum(f'CASE WHEN {_RET} THEN Quantity END')}) AS return_units_abs,
         abs({sqlexpr.zsum(f'CASE WHEN {_RET} THEN Sales END')}) AS returns_value,
         {sqlexpr.zsum('Sales')} AS net_sales, {sqlexpr.zsum('COGS')} AS cogs_net, {sqlexpr.zsum('GrossProfit')} AS gp_net,
         CAST(count(DISTINCT CASE WHEN {_SALE} THEN InvoiceNo END) AS BIGINT) AS orders,
         CAST(count(DISTINCT CASE WHEN {_SALE} THEN CustomerID END) AS BIGINT) AS buyers
  FROM silver WHERE YearMonth IS NOT NULL GROUP BY StockCode, YearMonth),
pm AS ({_mode_sql('StockCode, YearMonth', 'Description', '(SELECT * FROM silver WHERE YearMonth IS NOT NULL)')})
SELECT a.StockCode, a.YearMonth,
       {sqlexpr.rnd('units_sold', 2)} AS units_sold, {sqlexpr.rnd('gmv', 2)} AS gmv,
       {sqlexpr.rnd('return_units_abs', 2)} AS return_units_abs, {sqlexpr.rnd('returns_value', 2)} AS returns_value,
       {sqlexpr.rnd('net_sales', 2)} AS net_sales, {sqlexpr.rnd('cogs_net', 2)} AS cogs_net, {sqlexpr.rnd('gp_net', 2)} AS gp_net,
       orders, buyers, pm.mode_value AS description_mode,
       {sqlexpr.rnd(sqlexpr.div('return_units_abs', 'units_sold', 'NULL'), 4)} AS return_rate_units,
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales', 'NULL'), 4)} AS gross_margin_pct,
       {sqlexpr.rnd(sqlexpr.div('net_sales', 'orders'), 2)} AS aov
FROM a LEFT JOIN pm ON a.StockCode IS NOT DISTINCT FROM pm.StockCode AND a.YearMonth = pm.YearMonth
"""

PRODUCT_LABELS_CLEAN_SQL = f"""
SELECT upper({sqlexpr.strip('StockCode')}) AS StockCode, min(description_mode) AS description_mode
FROM product_labels GROUP BY 1
"""


def with_line_layers(sql: str) -> str:
    """A reference query over ``bronze``, ``silver``, ``gold`` and ``labels``, made self-contained."""
    from ledgerline.operators.bronze import BRONZE_LINES_SQL

    return sqlexpr.with_ctes(
        [
            ("bronze", BRONZE_LINES_SQL),
            ("silver", TRANSACTIONS_BASE_SQL),
            ("gold", GOLD_LINES_SQL),
            ("labels", PRODUCT_LABELS_CLEAN_SQL),
        ],
        sql,
    )
