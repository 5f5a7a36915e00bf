"""Company-level gold tables: monthly KPIs, the revenue statement and the executive summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import measures as m
from ledgerline.functions import sqlexpr
from ledgerline.functions.dates import month_start
from ledgerline.functions.numbers import growth, ratio, report_round

def company_month_measures(gold_lines: DataFrame) -> DataFrame:
    """Unrounded company measures per month (exact decimals); undated lines are left out."""
    return (
        gold_lines.filter(F.col("YearMonth").isNotNull())
        .groupBy("YearMonth")
        .agg(
            m.orders().alias("orders"),
            m.customers().alias("customers"),
            m.items_sold().alias("items_sold"),
            m.gmv().alias("gmv"),
            m.returns_value_netted().alias("returns_value"),
            m.net_sales().alias("net_sales"),
            m.cogs_net().alias("cogs_net"),
            m.gp_net().alias("gp_net"),
        )
    )


def company_kpis_from_measures(monthly: DataFrame) -> DataFrame:
    """Ratios, growth and report rounding over the month measures.

    Growth compares with the previous month that has lines (the month table
    is sparse) and is 0 for the first month and after a zero month. The
    month window is unpartitioned, which is bounded by the number of months.
    """
    previous = F.lag("net_sales").over(Window.orderBy("YearMonth"))
    return monthly.select(
        month_start("YearMonth").alias("period"),
        "YearMonth",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("customers").cast("bigint").alias("customers"),
        report_round("items_sold", 2).alias("items_sold"),
        report_round("gmv", 2).alias("gmv"),
        report_round("returns_value", 2).alias("returns_value"),
        report_round(ratio("returns_value", "gmv"), 4).alias("return_rate_value"),
        report_round("net_sales", 2).alias("net_sales"),
        report_round("cogs_net", 2).alias("cogs_net"),
        report_round("gp_net", 2).alias("gp_net"),
        report_round(ratio("gp_net", "net_sales"), 4).alias("gross_margin_pct"),
        report_round(growth(F.col("net_sales"), previous), 4).alias("net_sales_mom"),
        report_round(ratio("net_sales", "orders"), 2).alias("aov"),
    )


def company_monthly_kpis(gold_lines: DataFrame) -> DataFrame:
    """One row per month: orders, customers, units, GMV, returns, net, cost, margin, growth, AOV."""
    return company_kpis_from_measures(company_month_measures(gold_lines))


def revenue_monthly(gold_lines: DataFrame) -> DataFrame:
    """Monthly gross-to-net statement from the amounts of lines, which are quantity times price or cost.

    Returns are taken line by line in absolute value, so net sales are gross
    sales minus absolute returns.
    """
    sale = ~F.col("IsReturn")
    ret = F.col("IsReturn")
    gross, cost = F.col("Sales"), F.col("COGS")
    zero = F.lit(0).cast("decimal(1,0)")
    monthly = (
        gold_lines.filter(F.col("InvoiceDate").isNotNull())
        .withColumn("YearMonth", F.date_format("InvoiceDate", "yyyy-MM"))
        .groupBy("YearMonth")
        .agg(
            F.coalesce(F.sum(F.when(sale, gross)), zero).alias("sales_gross"),
            F.coalesce(F.sum(F.when(ret, F.abs(gross))), zero).alias("returns_gross"),
            F.coalesce(F.sum(F.when(sale, cost)), zero).alias("cogs_sales"),
            F.coalesce(F.sum(F.when(ret, F.abs(cost))), zero).alias("cogs_returns"),
            m.orders().alias("orders"),
            m.credit_notes().alias("credit_notes"),
        )
        .withColumns(
            {
                "net_sales": F.col("sales_gross") - F.col("returns_gross"),
                "net_cogs": F.col("cogs_sales") - F.col("cogs_returns"),
            }
        )
        .withColumn("gross_profit", F.col("net_sales") - F.col("net_cogs"))
    )
    return monthly.select(
        month_start("YearMonth").alias("period"),
        "YearMonth",
        *[
            report_round(c, 2).alias(c)
            for c in ("sales_gross", "returns_gross", "net_sales", "cogs_sales", "cogs_returns", "net_cogs", "gross_profit")
        ],
        report_round(ratio("gross_profit", "net_sales"), 4).alias("margin_pct"),
        report_round(ratio("returns_gross", "sales_gross"), 4).alias("return_rate_pct"),
        "orders",
        "credit_notes",
    )


def executive_summary(company_monthly: DataFrame) -> DataFrame:
    """One row totalling the rounded company monthly rows; fails on an empty input.

    ``customers`` is a sum of monthly distinct counts, so it counts
    customer-months. Rounded report values are summed as decimals so the total
    does not depend on summation order.
    """

    def total(c: str) -> F.Column:
        return F.sum(F.col(c).cast("decimal(30,2)"))

    summary = company_monthly.agg(
        F.count(F.lit(1)).alias("months"),
        F.min("YearMonth").alias("first_period"),
        F.max("YearMonth").alias("last_period"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("customers").cast("bigint").alias("customers"),
        *[total(c).alias(c) for c in ("items_sold", "gmv", "returns_value", "net_sales", "cogs_net", "gp_net")],
    )
    checked = summary.withColumn(
        "months",
        F.when(F.col("months") == 0, F.raise_error(F.lit("executive summary needs at least one month")).cast("bigint"))
        .otherwise(F.col("months")),
    )
    return checked.select(
        "first_period",
        "last_period",
        "months",
        "orders",
        "customers",
        *[report_round(c, 2).alias(c) for c in ("items_sold", "gmv", "returns_value", "net_sales", "cogs_net", "gp_net")],
        report_round(ratio("gp_net", "net_sales"), 4).alias("gross_margin_pct"),
    )


# Reference SQL (DuckDB) over the ``gold`` line layer (see ``silver.with_line_layers``).
_S, _R = "NOT IsReturn", "IsReturn"

COMPANY_MONTHLY_KPIS_SQL = f"""
WITH a AS (
  SELECT YearMonth,
         CAST(count(DISTINCT CASE WHEN {_S} THEN InvoiceNo END) AS BIGINT) AS orders,
         CAST(count(DISTINCT CASE WHEN {_S} THEN CustomerID END) AS BIGINT) AS customers,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity END')} AS items_sold,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Sales END')} AS gmv,
         abs({sqlexpr.zsum(f'CASE WHEN {_R} THEN Sales END')}) AS returns_value,
         {sqlexpr.zsum('Sales')} AS net_sales, {sqlexpr.zsum('COGS')} AS cogs_net, {sqlexpr.zsum('GrossProfit')} AS gp_net
  FROM gold WHERE YearMonth IS NOT NULL GROUP BY YearMonth),
w AS (SELECT *, lag(net_sales) OVER (ORDER BY YearMonth) AS prev FROM a)
SELECT {sqlexpr.month_start('YearMonth')} AS period, YearMonth, orders, customers,
       {sqlexpr.rnd('items_sold', 2)} AS items_sold, {sqlexpr.rnd('gmv', 2)} AS gmv,
       {sqlexpr.rnd('returns_value', 2)} AS returns_value,
       {sqlexpr.rnd(sqlexpr.div('returns_value', 'gmv'), 4)} AS return_rate_value,
       {sqlexpr.rnd('net_sales', 2)} AS net_sales, {sqlexpr.rnd('cogs_net', 2)} AS cogs_net,
       {sqlexpr.rnd('gp_net', 2)} AS gp_net,
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales'), 4)} AS gross_margin_pct,
       {sqlexpr.rnd(sqlexpr.growth('net_sales', 'prev'), 4)} AS net_sales_mom,
       {sqlexpr.rnd(sqlexpr.div('net_sales', 'orders'), 2)} AS aov
FROM w
"""

REVENUE_MONTHLY_SQL = f"""
WITH a AS (
  SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity * UnitPrice END')} AS sales_gross,
         {sqlexpr.zsum(f'CASE WHEN {_R} THEN abs(Quantity * UnitPrice) END')} AS returns_gross,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity * UnitCost END')} AS cogs_sales,
         {sqlexpr.zsum(f'CASE WHEN {_R} THEN abs(Quantity * UnitCost) END')} AS cogs_returns,
         CAST(count(DISTINCT CASE WHEN {_S} THEN InvoiceNo END) AS BIGINT) AS orders,
         CAST(count(DISTINCT CASE WHEN {_R} THEN InvoiceNo END) AS BIGINT) AS credit_notes
  FROM gold WHERE InvoiceDate IS NOT NULL GROUP BY 1),
b AS (SELECT *, sales_gross - returns_gross AS net_sales, cogs_sales - cogs_returns AS net_cogs FROM a)
SELECT {sqlexpr.month_start('YearMonth')} AS period, YearMonth,
       {sqlexpr.rnd('sales_gross', 2)} AS sales_gross, {sqlexpr.rnd('returns_gross', 2)} AS returns_gross,
       {sqlexpr.rnd('net_sales', 2)} AS net_sales, {sqlexpr.rnd('cogs_sales', 2)} AS cogs_sales,
       {sqlexpr.rnd('cogs_returns', 2)} AS cogs_returns, {sqlexpr.rnd('net_cogs', 2)} AS net_cogs,
       {sqlexpr.rnd('net_sales - net_cogs', 2)} AS gross_profit,
       {sqlexpr.rnd(sqlexpr.div('net_sales - net_cogs', 'net_sales'), 4)} AS margin_pct,
       {sqlexpr.rnd(sqlexpr.div('returns_gross', 'sales_gross'), 4)} AS return_rate_pct,
       orders, credit_notes
FROM b
"""

_SUMMED = ("items_sold", "gmv", "returns_value", "net_sales", "cogs_net", "gp_net")

EXECUTIVE_SUMMARY_SQL = sqlexpr.with_ctes(
    [("company_monthly", COMPANY_MONTHLY_KPIS_SQL)],
    f"""
WITH t AS (
  SELECT min(YearMonth) AS first_period, max(YearMonth) AS last_period, CAST(count(*) AS BIGINT) AS months,
         CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(customers) AS BIGINT) AS customers,
         {", ".join(f"sum(CAST({c} AS DECIMAL(30,2))) AS {c}" for c in _SUMMED)}
  FROM company_monthly)
SELECT first_period, last_period, months, orders, customers,
       {", ".join(f"{sqlexpr.rnd(c, 2)} AS {c}" for c in _SUMMED)},
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales'), 4)} AS gross_margin_pct
FROM t
""",
)
