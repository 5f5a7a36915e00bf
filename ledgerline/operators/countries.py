"""Country gold tables: country x month KPIs and lifetime country KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import measures as m
from ledgerline.functions import sqlexpr
from ledgerline.functions.dates import month_label, month_start
from ledgerline.functions.numbers import growth, ratio, report_round


def _country_measures(lines: DataFrame, keys: list[str], buyers_name: str, *extra: F.Column) -> DataFrame:
    return lines.groupBy(*keys).agg(
        *extra,
        m.orders().alias("orders"),
        m.customers().alias(buyers_name),
        m.items_sold().alias("items_sold"),
        m.gmv().alias("gmv"),
        m.returns_value_netted().alias("returns_value"),
        m.return_units_netted().alias("return_units_abs"),
        m.net_sales().alias("net_sales"),
        m.cogs_net().alias("cogs_net"),
        m.gp_net().alias("gp_net"),
    )


def country_month_measures(gold_lines: DataFrame) -> DataFrame:
    """Unrounded country x month measures (exact decimals) over dated lines."""
    return _country_measures(gold_lines.filter(F.col("YearMonth").isNotNull()), ["Country", "YearMonth"], "customers")


def country_kpis_from_measures(monthly: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Share of the month, per-country growth, ratios and rounding over the measures.

    With ``months``, only rows of those months are returned; shares and growth
    still see every row they depend on (the whole month, the previous row).
    """
    month_total = F.sum("net_sales").over(Window.partitionBy("YearMonth"))
    previous = F.lag("net_sales").over(Window.partitionBy("Country").orderBy("YearMonth"))
    kpis = monthly.select(
        month_start("YearMonth").alias("period"),
        "YearMonth",
        "Country",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("customers").cast("bigint").alias("customers"),
        report_round("items_sold", 2).alias("items_sold"),
        report_round("gmv", 2).alias("gmv"),
        report_round("returns_value", 2).alias("returns_value"),
        report_round("return_units_abs", 2).alias("return_units_abs"),
        report_round("net_sales", 2).alias("net_sales"),
        report_round("cogs_net", 2).alias("cogs_net"),
        report_round("gp_net", 2).alias("gp_net"),
        report_round(ratio("gp_net", "net_sales"), 4).alias("gross_margin_pct"),
        report_round(ratio(F.col("net_sales"), month_total), 4).alias("net_sales_share"),
        report_round(growth(F.col("net_sales"), previous), 4).alias("net_sales_mom"),
        report_round(ratio("net_sales", "orders"), 2).alias("aov"),
        report_round(ratio("returns_value", "gmv"), 4).alias("return_rate_value"),
        report_round(ratio("return_units_abs", "items_sold"), 4).alias("return_rate_units"),
    )
    return kpis if months is None else kpis.filter(F.col("YearMonth").isin(months))


def country_monthly_kpis(gold_lines: DataFrame) -> DataFrame:
    """Country x month KPIs with the signed share of the month's net sales and per-country growth."""
    return country_kpis_from_measures(country_month_measures(gold_lines))


def country_kpis(gold_lines: DataFrame) -> DataFrame:
    """Lifetime country KPIs with distinct buyers and the share of positive net sales.

    Distinct counts are recomputed from the lines, never summed from months.
    The period range is the month of the first and last dated line (the month
    label orders like the date), so the aggregation keeps fixed-width buffers
    and runs as a hash aggregation.
    The share divides by a table-wide total over countries, a table bounded by
    the number of countries.
    """
    lifetime = _country_measures(
        gold_lines,
        ["Country"],
        "buyers",
        F.min("InvoiceDate").alias("_first_date"),
        F.max("InvoiceDate").alias("_last_date"),
    )
    positive = F.greatest(F.col("net_sales"), F.lit(0))
    total = F.sum(positive).over(Window.partitionBy())
    share = positive.cast("double") / F.when(total == 0, F.lit(1)).otherwise(total).cast("double")
    return lifetime.select(
        "Country",
        month_label("_first_date").alias("first_period"),
        month_label("_last_date").alias("last_period"),
        "orders",
        "buyers",
        report_round("items_sold", 2).alias("items_sold"),
        report_round("return_units_abs", 2).alias("return_units_abs"),
        report_round("gmv", 2).alias("gmv"),
        report_round("returns_value", 2).alias("returns_value"),
        report_round("net_sales", 2).alias("net_sales"),
        report_round("cogs_net", 2).alias("cogs_net"),
        report_round("gp_net", 2).alias("gp_net"),
        report_round(ratio("gp_net", "net_sales"), 4).alias("gross_margin_pct"),
        report_round(share, 4).alias("net_sales_share_total"),
    )


# Reference SQL (DuckDB) over the ``gold`` line layer.
_S, _R = "NOT IsReturn", "IsReturn"


def _measures_sql(buyers: str) -> str:
    return f"""
         CAST(count(DISTINCT CASE WHEN {_S} THEN InvoiceNo END) AS BIGINT) AS orders,
         CAST(count(DISTINCT CASE WHEN {_S} THEN CustomerID END) AS BIGINT) AS {buyers},
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity END')} AS items_sold,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Sales END')} AS gmv,
         abs({sqlexpr.zsum(f'CASE WHEN {_R} THEN Sales END')}) AS returns_value,
         abs({sqlexpr.zsum(f'CASE WHEN {_R} THEN Quantity END')}) AS return_units_abs,
         {sqlexpr.zsum('Sales')} AS net_sales, {sqlexpr.zsum('COGS')} AS cogs_net, {sqlexpr.zsum('GrossProfit')} AS gp_net"""


COUNTRY_MONTHLY_KPIS_SQL = f"""
WITH a AS (
  SELECT Country, YearMonth, {_measures_sql('customers')}
  FROM gold WHERE YearMonth IS NOT NULL GROUP BY Country, YearMonth),
w AS (SELECT *, sum(net_sales) OVER (PARTITION BY YearMonth) AS month_total,
             lag(net_sales) OVER (PARTITION BY Country ORDER BY YearMonth) AS prev FROM a)
SELECT {sqlexpr.month_start('YearMonth')} AS period, YearMonth, Country, orders, customers,
       {sqlexpr.rnd('items_sold', 2)} AS items_sold, {sqlexpr.rnd('gmv', 2)} AS gmv,
       {sqlexpr.rnd('returns_value', 2)} AS returns_value, {sqlexpr.rnd('return_units_abs', 2)} AS return_units_abs,
       {sqlexpr.rnd('net_sales', 2)} AS net_sales, {sqlexpr.rnd('cogs_net', 2)} AS cogs_net,
       {sqlexpr.rnd('gp_net', 2)} AS gp_net,
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales'), 4)} AS gross_margin_pct,
       {sqlexpr.rnd(sqlexpr.div('net_sales', 'month_total'), 4)} AS net_sales_share,
       {sqlexpr.rnd(sqlexpr.growth('net_sales', 'prev'), 4)} AS net_sales_mom,
       {sqlexpr.rnd(sqlexpr.div('net_sales', 'orders'), 2)} AS aov,
       {sqlexpr.rnd(sqlexpr.div('returns_value', 'gmv'), 4)} AS return_rate_value,
       {sqlexpr.rnd(sqlexpr.div('return_units_abs', 'items_sold'), 4)} AS return_rate_units
FROM w
"""

COUNTRY_KPIS_SQL = f"""
WITH a AS (
  SELECT Country, min(YearMonth) AS first_period, max(YearMonth) AS last_period, {_measures_sql('buyers')}
  FROM gold GROUP BY Country),
w AS (SELECT *, greatest(net_sales, 0) AS pos, sum(greatest(net_sales, 0)) OVER () AS total FROM a)
SELECT Country, first_period, last_period, orders, buyers,
       {sqlexpr.rnd('items_sold', 2)} AS items_sold, {sqlexpr.rnd('return_units_abs', 2)} AS return_units_abs,
       {sqlexpr.rnd('gmv', 2)} AS gmv, {sqlexpr.rnd('returns_value', 2)} AS returns_value,
       {sqlexpr.rnd('net_sales', 2)} AS net_sales, {sqlexpr.rnd('cogs_net', 2)} AS cogs_net,
       {sqlexpr.rnd('gp_net', 2)} AS gp_net,
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales'), 4)} AS gross_margin_pct,
       {sqlexpr.rnd('CAST(pos AS DOUBLE) / CAST(CASE WHEN total = 0 THEN 1 ELSE total END AS DOUBLE)', 4)}
         AS net_sales_share_total
FROM w
"""
