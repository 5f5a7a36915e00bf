"""Sales figures for dashboards and for explaining changes: cube, month-to-month bridge, and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import measures as m
from ledgerline.functions import sqlexpr
from ledgerline.functions.dates import month_start
from ledgerline.functions.numbers import ratio, report_round

DIMENSIONS = ("YearMonth", "Country", "StockCode")


#: The rows of the cube that name a product, by the other dimensions that they name.
_WITH_PRODUCT = {"cell": ["YearMonth", "Country"], "in_month": ["YearMonth"], "in_country": ["Country"], "in_all": []}


def _subtotals_without_products(invoices: DataFrame) -> DataFrame:
    return invoices.groupingSets([[F.col("YearMonth"), F.col("Country")], [F.col("YearMonth")], [F.col("Country")], []], "YearMonth", "Country").agg(
        m.orders().alias("orders"),
        m.customers().alias("customers"),
        m.items_sold().alias("items_sold"),
        m.gmv().alias("gmv"),
        m.returns_value_netted().alias("returns_value"),
        m.net_sales().alias("net_sales"),
        m.gp_net().alias("gp_net"),
    ).withColumn("StockCode", F.lit(None).cast("string"))


def _counts_per_cell(lines: DataFrame, value: str, name: str) -> DataFrame:
    """Distinct values of the sale lines per month, country and product, in a form that adds up to subtotals.

    For each kind of subtotal, a value counts only in the first cell that has it. So the sum of ``name_in_month`` over the
    countries of a month is the number of distinct values in that month, and so on.
    """
    sold = lines.filter(~F.col("IsReturn") & F.col(value).isNotNull()).select(*DIMENSIONS, value)
    distinct = sold.repartition("StockCode", value).distinct()

    def first(named: list[str]) -> F.Column:
        rest = [c for c in _WITH_PRODUCT["cell"] if c not in named]
        return F.row_number().over(Window.partitionBy("StockCode", value, *named).orderBy(*rest)) == 1 if rest else F.lit(True)

    flagged = distinct.select(*DIMENSIONS, *[first(named).alias(kind) for kind, named in _WITH_PRODUCT.items()])
    return flagged.groupBy(*DIMENSIONS).agg(*[F.count_if(kind).alias(f"{name}_{kind}") for kind in _WITH_PRODUCT])


def _subtotals_with_products(lines: DataFrame) -> DataFrame:
    """Cells of month, country and product are computed once; the subtotals are sums of them."""
    amounts = {"items_sold": m.items_sold(), "gmv": m.gmv(), "returned": m.net_sales() - m.gmv(), "net_sales": m.net_sales(), "gp_net": m.gp_net()}
    cells = lines.groupBy(*DIMENSIONS).agg(*[c.alias(name) for name, c in amounts.items()])
    for value, name in (("InvoiceNo", "orders"), ("CustomerID", "customers")):
        cells = cells.unionByName(_counts_per_cell(lines, value, name), allowMissingColumns=True)
    sets = [[*map(F.col, named), F.col("StockCode")] for named in _WITH_PRODUCT.values()]
    sums = [F.sum(c).alias(c) for c in cells.columns if c not in DIMENSIONS]
    totals = cells.groupingSets(sets, *DIMENSIONS).agg(
        *sums, F.grouping("YearMonth").alias("all_months"), F.grouping("Country").alias("all_countries")
    )

    def of_kind(name: str) -> F.Column:
        one_month, one_country = F.col("all_months") == 0, F.col("all_countries") == 0
        count = F.when(one_month & one_country, F.col(f"{name}_cell")).when(one_month, F.col(f"{name}_in_month"))
        return F.coalesce(count.when(one_country, F.col(f"{name}_in_country")).otherwise(F.col(f"{name}_in_all")), F.lit(0)).alias(name)

    return totals.select(
        *DIMENSIONS, of_kind("orders"), of_kind("customers"), "items_sold", "gmv", F.abs("returned").alias("returns_value"), "net_sales", "gp_net"
    )


def _with_ratios(totals: DataFrame) -> DataFrame:
    return totals.select(
        *DIMENSIONS,
        "orders",
        "customers",
        *[report_round(c, 2).alias(c) for c in ("items_sold", "gmv", "returns_value", "net_sales", "gp_net")],
        report_round(ratio("returns_value", "gmv"), 4).alias("return_rate_value"),
        report_round(ratio("gp_net", "net_sales"), 4).alias("gross_margin_pct"),
        report_round(ratio("net_sales", "orders"), 2).alias("aov"),
    )


def sales_cube(gold_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """KPIs for every combination of month, country and product, and for every subtotal; null means all values.

    Orders and customers are distinct within each row. Subtotals over all products come from the invoice summary.
    """
    dated, dated_invoices = (df.filter(F.col("YearMonth").isNotNull()) for df in (gold_lines, invoices))
    return _with_ratios(_subtotals_with_products(dated).unionByName(_subtotals_without_products(dated_invoices)))


def net_sales_bridge(lines: DataFrame) -> DataFrame:
    """Why net sales changed against the month before: per product by volume, price, range and returns.

    The month before is the nearest earlier one with any line. Each product's month is added to its own row and, as
    the earlier side, to the row of the following month, so no months are joined. ``lines`` may be the stored product
    summary.
    """
    dated = lines.filter(F.col("YearMonth").isNotNull())
    months = dated.select("YearMonth").distinct()
    in_order = Window.orderBy("YearMonth")
    months = months.select(
        "YearMonth", F.lead("YearMonth").over(in_order).alias("following"), F.lag("YearMonth").over(in_order).isNull().alias("is_first")
    )
    returned = F.coalesce(F.sum(F.when(F.col("IsReturn"), F.col("Sales"))), F.lit(0).cast("decimal(1,0)"))
    monthly = dated.groupBy("YearMonth", "StockCode").agg(m.items_sold().alias("u"), m.gmv().alias("g"), returned.alias("r"))
    own = F.struct(F.col("YearMonth").alias("month"), F.lit(False).alias("earlier"), F.col("is_first").alias("left_out"))
    next_ = F.struct(F.col("following").alias("month"), F.lit(True).alias("earlier"), F.col("following").isNull().alias("left_out"))
    sides = monthly.join(months, "YearMonth").withColumn("side", F.explode(F.array(own, next_))).filter("NOT side.left_out")

    def total(c: str, earlier: bool) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side.earlier") == earlier, F.col(c))), F.lit(0)).cast("double")

    both = sides.groupBy(F.col("side.month").alias("YearMonth"), "StockCode").agg(
        *[total(c, earlier).alias(c + "0" * earlier) for c in "ugr" for earlier in (False, True)]
    )
    u, g, r, u0, g0, r0 = (F.col(c) for c in ("u", "g", "r", "u0", "g0", "r0"))
    sold_in_both = (u > 0) & (u0 > 0)
    effects = {
        "net_sales_change": (g + r) - (g0 + r0),
        "volume_effect": F.when(sold_in_both, (u - u0) * g0 / u0).otherwise(0.0),
        "price_effect": F.when(sold_in_both, g - u * g0 / u0).otherwise(0.0),
        "range_effect": F.when(sold_in_both, 0.0).otherwise(g - g0),
        "returns_effect": r - r0,
    }
    return both.select("YearMonth", "StockCode", *[report_round(c, 6).alias(name) for name, c in effects.items()])


def sales_restatements(gold_lines: DataFrame, latest_landing: F.Column) -> DataFrame:
    """Each month's orders and net sales as known at its own and every later month-end, up to the latest landing.

    ``gold_lines`` carry ``ingested_at``, and ``latest_landing`` is the latest one of all landed lines. A line counts
    from the first month-end on or after its landing, and an order from its first line's. Both are summed per such
    month-end first, so the running totals run over months only.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    closed_on = F.greatest(F.last_day(month_start("YearMonth")), F.last_day(day)).alias("closed_on")
    landed = gold_lines.filter(F.col("YearMonth").isNotNull()).select("YearMonth", closed_on, "InvoiceNo", "IsReturn", "Sales")
    per_invoice = landed.groupBy("YearMonth", "InvoiceNo", "closed_on").agg(
        F.sum("Sales").alias("sales"), F.bool_or(~F.col("IsReturn")).alias("sold")
    )
    first_sold = F.min(F.when(F.col("sold"), F.col("closed_on"))).over(Window.partitionBy("YearMonth", "InvoiceNo"))
    counted = F.col("sold") & F.col("InvoiceNo").isNotNull() & (F.col("closed_on") == first_sold)
    changes = per_invoice.withColumn("ordered", counted).groupBy("YearMonth", "closed_on").agg(
        F.count_if("ordered").alias("orders"), F.coalesce(F.sum("sales"), F.lit(0)).alias("net")
    )
    own_end = F.last_day(month_start("YearMonth"))
    last_landing = F.last_day(F.date_from_unix_date(F.floor(F.unix_seconds(latest_landing) / 86400).cast("int")))
    months = F.sequence(F.trunc(own_end, "month"), F.trunc(F.greatest(own_end, last_landing), "month"), F.expr("INTERVAL 1 MONTH"))
    grid = changes.select("YearMonth").distinct().select("YearMonth", F.explode(months).alias("closed_on"))
    grid = grid.withColumn("closed_on", F.last_day("closed_on"))
    by_end = Window.partitionBy("YearMonth").orderBy("closed_on")
    so_far = by_end.rowsBetween(Window.unboundedPreceding, 0)
    known = grid.join(changes, ["YearMonth", "closed_on"], "left").select(
        "YearMonth",
        "closed_on",
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("net").over(so_far), F.lit(0)).alias("net"),
    )
    final = F.last("net").over(by_end.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.select(
        "YearMonth",
        "closed_on",
        "orders",
        report_round("net", 2).alias("net_sales"),
        report_round(F.col("net") - F.lag("net").over(by_end), 2).alias("net_sales_change"),
        report_round(ratio(F.col("net"), final), 4).alias("known_share"),
    )


# Reference SQL (DuckDB) over the ``gold`` line layer.
_S, _R = "NOT IsReturn", "IsReturn"

SALES_CUBE_SQL = f"""
WITH a AS (
  SELECT YearMonth, Country, StockCode,
         CAST(count(DISTINCT CASE WHEN {_S} THEN InvoiceNo END) AS BIGINT) AS orders,
         CAST(count(DISTINCT CASE WHEN {_S} THEN CustomerID END) AS BIGINT) AS customers,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity END')} AS items_sold,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Sales END')} AS gmv,
         abs({sqlexpr.zsum(f'CASE WHEN {_R} THEN Sales END')}) AS returns_value,
         {sqlexpr.zsum('Sales')} AS net_sales, {sqlexpr.zsum('GrossProfit')} AS gp_net
  FROM gold WHERE YearMonth IS NOT NULL GROUP BY CUBE (YearMonth, Country, StockCode))
SELECT YearMonth, Country, StockCode, orders, customers,
       {", ".join(f"{sqlexpr.rnd(c, 2)} AS {c}" for c in ("items_sold", "gmv", "returns_value", "net_sales", "gp_net"))},
       {sqlexpr.rnd(sqlexpr.div('returns_value', 'gmv'), 4)} AS return_rate_value,
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales'), 4)} AS gross_margin_pct,
       {sqlexpr.rnd(sqlexpr.div('net_sales', 'orders'), 2)} AS aov
FROM a
"""

NET_SALES_BRIDGE_SQL = f"""
WITH p AS (
  SELECT YearMonth, StockCode, CAST({sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity END')} AS DOUBLE) AS u,
         CAST({sqlexpr.zsum(f'CASE WHEN {_S} THEN Sales END')} AS DOUBLE) AS g,
         CAST({sqlexpr.zsum(f'CASE WHEN {_R} THEN Sales END')} AS DOUBLE) AS r
  FROM gold WHERE YearMonth IS NOT NULL GROUP BY YearMonth, StockCode),
m AS (SELECT YearMonth, lag(YearMonth) OVER (ORDER BY YearMonth) AS before FROM (SELECT DISTINCT YearMonth FROM p)),
k AS (SELECT DISTINCT m.YearMonth, m.before, p.StockCode FROM m JOIN p ON p.YearMonth IN (m.YearMonth, m.before)
      WHERE m.before IS NOT NULL),
b AS (SELECT k.YearMonth, k.StockCode, coalesce(c.u, 0) AS u, coalesce(c.g, 0) AS g, coalesce(c.r, 0) AS r,
             coalesce(e.u, 0) AS u0, coalesce(e.g, 0) AS g0, coalesce(e.r, 0) AS r0
      FROM k LEFT JOIN p c ON c.YearMonth = k.YearMonth AND c.StockCode = k.StockCode
             LEFT JOIN p e ON e.YearMonth = k.before AND e.StockCode = k.StockCode)
SELECT YearMonth, StockCode, {sqlexpr.rnd('(g + r) - (g0 + r0)', 6)} AS net_sales_change,
       {sqlexpr.rnd('CASE WHEN u > 0 AND u0 > 0 THEN (u - u0) * g0 / u0 ELSE 0 END', 6)} AS volume_effect,
       {sqlexpr.rnd('CASE WHEN u > 0 AND u0 > 0 THEN g - u * g0 / u0 ELSE 0 END', 6)} AS price_effect,
       {sqlexpr.rnd('CASE WHEN u > 0 AND u0 > 0 THEN 0 ELSE g - g0 END', 6)} AS range_effect,
       {sqlexpr.rnd('r - r0', 6)} AS returns_effect
FROM b
"""
