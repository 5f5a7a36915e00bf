"""Product gold tables: labelled product x month KPIs, lifetime product KPIs and ABC classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import measures as m
from ledgerline.functions import sqlexpr
from ledgerline.functions.dates import month_label, month_start
from ledgerline.functions.numbers import growth, ratio, report_round
from ledgerline.operators.ranking import frozen, running_total
from ledgerline.operators.summaries import product_summary


def _product_measures(lines: DataFrame, keys: list[str], summary: DataFrame | None, *extra: F.Column) -> DataFrame:
    """Amounts come from the product summary, and only the orders and buyers from the lines."""
    summary = product_summary(lines) if summary is None else summary
    totals = summary.groupBy(*keys).agg(
        *extra,
        m.items_sold().alias("units_sold"),
        m.gmv().alias("gmv"),
        m.returns_value_netted().alias("returns_value"),
        m.return_units_netted().alias("return_units_abs"),
        m.net_sales().alias("net_sales"),
        m.cogs_net().alias("cogs_net"),
        m.gp_net().alias("gp_net"),
    )
    return m.with_distinct_counts(totals, keys, lines.filter(~F.col("IsReturn")), {"orders": "InvoiceNo", "buyers": "CustomerID"})


def _with_labels(products: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Attach the catalog label (one per code); null without a label or a label table.

    The products are aggregated before the join, and the catalog is a fixed
    table, so Catalyst can broadcast it when its measured size allows.
    """
    if labels is None:
        return products.withColumn("description_mode", F.lit(None).cast("string"))
    return products.join(labels.select("StockCode", "description_mode"), "StockCode", "left")


def product_monthly_kpis(gold_lines: DataFrame, labels: DataFrame | None, summary: DataFrame | None = None) -> DataFrame:
    """Product x month KPIs with the lifetime catalog label and per-product growth.

    ``summary`` is the stored product summary of the lines, if any.
    """
    dated = [df if df is None else df.filter(F.col("YearMonth").isNotNull()) for df in (gold_lines, summary)]
    monthly = _with_labels(_product_measures(dated[0], ["StockCode", "YearMonth"], dated[1]), labels)
    previous = F.lag("net_sales").over(Window.partitionBy("StockCode").orderBy("YearMonth"))
    return monthly.select(
        month_start("YearMonth").alias("period"),
        "YearMonth",
        "StockCode",
        "description_mode",
        report_round("units_sold", 2).alias("units_sold"),
        report_round("gmv", 2).alias("gmv"),
        report_round("returns_value", 2).alias("returns_value"),
        report_round("return_units_abs", 2).alias("return_units_abs"),
        report_round("net_sales", 2).alias("net_sales"),
        report_round("cogs_net", 2).alias("cogs_net"),
        report_round("gp_net", 2).alias("gp_net"),
        "orders",
        "buyers",
        report_round(ratio("net_sales", "orders"), 2).alias("aov"),
        report_round(ratio("gp_net", "net_sales"), 4).alias("gross_margin_pct"),
        report_round(ratio("return_units_abs", "units_sold"), 4).alias("return_rate_units"),
        report_round(ratio("returns_value", "gmv"), 4).alias("return_rate_value"),
        report_round(growth(F.col("net_sales"), previous), 4).alias("net_sales_mom"),
    )


def product_kpis(gold_lines: DataFrame, labels: DataFrame | None, summary: DataFrame | None = None) -> DataFrame:
    """Lifetime product KPIs with the catalog label, distinct lifetime buyers and return rates.

    ``summary`` is the stored product summary of the lines, if any.
    """
    lifetime = _with_labels(
        _product_measures(
            gold_lines,
            ["StockCode"],
            summary,
            F.min("first_date").alias("_first_date"),
            F.max("last_date").alias("_last_date"),
        ),
        labels,
    )
    return lifetime.select(
        "StockCode",
        "description_mode",
        month_label("_first_date").alias("first_period"),
        month_label("_last_date").alias("last_period"),
        "orders",
        "buyers",
        report_round("units_sold", 2).alias("units_sold"),
        report_round("return_units_abs", 2).alias("return_units_abs"),
        report_round("gmv", 2).alias("gmv"),
        report_round("returns_value", 2).alias("returns_value"),
        report_round("net_sales", 2).alias("net_sales"),
        report_round("cogs_net", 2).alias("cogs_net"),
        report_round("gp_net", 2).alias("gp_net"),
        report_round(ratio("gp_net", "net_sales"), 4).alias("gross_margin_pct"),
        report_round(ratio("return_units_abs", "units_sold"), 4).alias("return_rate_units"),
        report_round(ratio("returns_value", "gmv"), 4).alias("return_rate_value"),
    )


def product_abc(
    product_kpis_df: DataFrame, a_share: float = 0.80, b_share: float = 0.95, buckets: int | None = None
) -> DataFrame:
    """Pareto class from the cumulative share of positive net sales.

    Products are ordered by rounded net sales descending, ties by code. The
    running sum is distributed (``ranking.running_total``); the grand total is
    a scalar subquery. The (code, net sales) pairs are checkpointed once so
    both read them without recomputing the product KPIs. Rounded net sales
    are re-read as decimals so the sums are exact.
    """
    base = frozen(
        product_kpis_df.select(
            "StockCode",
            F.col("net_sales").cast("decimal(30,2)").alias("_net"),
        ).withColumn("_pos", F.greatest(F.col("_net"), F.lit(0).cast("decimal(30,2)")))
    )
    total = base.agg(F.sum("_pos")).scalar()
    ranked = running_total(base, [F.col("_net").desc(), F.col("StockCode").asc()], "_pos", "_cum", buckets=buckets)
    denominator = F.when(total == 0, F.lit(1)).otherwise(total).cast("double")
    share = F.col("_cum").cast("double") / denominator
    return ranked.select(
        "StockCode",
        F.when(share <= a_share, "A").when(share <= b_share, "B").otherwise("C").alias("ABC"),
        share.alias("cum_share_net_sales"),
    )


def product_returns_outliers(gold_lines: DataFrame, labels: DataFrame | None, factor: int = 3) -> DataFrame:
    """Product-months whose unit return rate is more than ``factor`` times the product's lifetime rate.

    Lifetime units are the sums of the product's months, undated lines included, so the lines are read once.
    Rates are compared by cross-multiplied exact decimals.
    """
    monthly = gold_lines.groupBy("StockCode", "YearMonth").agg(
        m.items_sold().cast("decimal(19,2)").alias("sold"),
        m.return_units_netted().cast("decimal(19,2)").alias("returned"),
    )
    lifetime = Window.partitionBy("StockCode")
    rated = monthly.select(
        "*",
        F.sum("sold").over(lifetime).cast("decimal(19,2)").alias("sold_ever"),
        F.sum("returned").over(lifetime).cast("decimal(19,2)").alias("returned_ever"),
    ).filter(
        F.col("YearMonth").isNotNull()
        & (F.col("sold") > 0)
        & (F.col("returned") * F.col("sold_ever") > F.col("returned_ever") * F.col("sold") * F.lit(factor))
    )
    usual = ratio("returned_ever", "sold_ever")
    return _with_labels(rated, labels).select(
        "StockCode",
        "YearMonth",
        "description_mode",
        F.col("sold").cast("double").alias("units_sold"),
        F.col("returned").cast("double").alias("return_units_abs"),
        ratio("returned", "sold").alias("return_rate_units"),
        usual.alias("lifetime_return_rate_units"),
        (F.col("returned").cast("double") - usual * F.col("sold").cast("double")).alias("excess_units"),
    )


# Reference SQL (DuckDB) over the ``gold`` and ``labels`` layers.
_S, _R = "NOT IsReturn", "IsReturn"
_PRODUCT_MEASURES_SQL = f"""
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity END')} AS units_sold,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Sales END')} AS gmv,
         abs({sqlexpr.zsum(f'CASE WHEN {_R} THEN Sales END')}) AS returns_value,
         abs({sqlexpr.zsum(f'CASE WHEN {_R} THEN Quantity END')}) AS return_units_abs,
         {sqlexpr.zsum('Sales')} AS net_sales, {sqlexpr.zsum('COGS')} AS cogs_net, {sqlexpr.zsum('GrossProfit')} AS gp_net,
         CAST(count(DISTINCT CASE WHEN {_S} THEN InvoiceNo END) AS BIGINT) AS orders,
         CAST(count(DISTINCT CASE WHEN {_S} THEN CustomerID END) AS BIGINT) AS buyers"""

PRODUCT_MONTHLY_KPIS_SQL = f"""
WITH a AS (
  SELECT StockCode, YearMonth, {_PRODUCT_MEASURES_SQL}
  FROM gold WHERE YearMonth IS NOT NULL GROUP BY StockCode, YearMonth),
w AS (SELECT a.*, l.description_mode, lag(net_sales) OVER (PARTITION BY a.StockCode ORDER BY YearMonth) AS prev
      FROM a LEFT JOIN labels l ON a.StockCode = l.StockCode)
SELECT {sqlexpr.month_start('YearMonth')} AS period, YearMonth, StockCode, description_mode,
       {sqlexpr.rnd('units_sold', 2)} AS units_sold, {sqlexpr.rnd('gmv', 2)} AS gmv,
       {sqlexpr.rnd('returns_value', 2)} AS returns_value, {sqlexpr.rnd('return_units_abs', 2)} AS return_units_abs,
       {sqlexpr.rnd('net_sales', 2)} AS net_sales, {sqlexpr.rnd('cogs_net', 2)} AS cogs_net,
       {sqlexpr.rnd('gp_net', 2)} AS gp_net, orders, buyers,
       {sqlexpr.rnd(sqlexpr.div('net_sales', 'orders'), 2)} AS aov,
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales'), 4)} AS gross_margin_pct,
       {sqlexpr.rnd(sqlexpr.div('return_units_abs', 'units_sold'), 4)} AS return_rate_units,
       {sqlexpr.rnd(sqlexpr.div('returns_value', 'gmv'), 4)} AS return_rate_value,
       {sqlexpr.rnd(sqlexpr.growth('net_sales', 'prev'), 4)} AS net_sales_mom
FROM w
"""

PRODUCT_KPIS_SQL = f"""
WITH a AS (
  SELECT StockCode, min(YearMonth) AS first_period, max(YearMonth) AS last_period, {_PRODUCT_MEASURES_SQL}
  FROM gold GROUP BY StockCode)
SELECT a.StockCode, l.description_mode, first_period, last_period, orders, buyers,
       {sqlexpr.rnd('units_sold', 2)} AS units_sold, {sqlexpr.rnd('return_units_abs', 2)} AS return_units_abs,
       {sqlexpr.rnd('gmv', 2)} AS gmv, {sqlexpr.rnd('returns_value', 2)} AS returns_value,
       {sqlexpr.rnd('net_sales', 2)} AS net_sales, {sqlexpr.rnd('cogs_net', 2)} AS cogs_net,
       {sqlexpr.rnd('gp_net', 2)} AS gp_net,
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales'), 4)} AS gross_margin_pct,
       {sqlexpr.rnd(sqlexpr.div('return_units_abs', 'units_sold'), 4)} AS return_rate_units,
       {sqlexpr.rnd(sqlexpr.div('returns_value', 'gmv'), 4)} AS return_rate_value
FROM a LEFT JOIN labels l ON a.StockCode = l.StockCode
"""

PRODUCT_ABC_SQL = sqlexpr.with_ctes(
    [("product_kpis", PRODUCT_KPIS_SQL)],
    """
WITH b AS (SELECT StockCode, CAST(net_sales AS DECIMAL(30,2)) AS net,
                  greatest(CAST(net_sales AS DECIMAL(30,2)), 0) AS pos FROM product_kpis),
c AS (SELECT StockCode,
             sum(pos) OVER (ORDER BY net DESC, StockCode ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(pos) OVER () AS total FROM b),
d AS (SELECT StockCode, CAST(cum AS DOUBLE) / CAST(CASE WHEN total = 0 THEN 1 ELSE total END AS DOUBLE) AS share FROM c)
SELECT StockCode, CASE WHEN share <= 0.80 THEN 'A' WHEN share <= 0.95 THEN 'B' ELSE 'C' END AS ABC,
       share AS cum_share_net_sales
FROM d
""",
)

PRODUCT_RETURNS_OUTLIERS_SQL = """
WITH monthly AS (
  SELECT StockCode, YearMonth, coalesce(sum(CASE WHEN NOT IsReturn THEN Quantity END), 0) AS sold,
         abs(coalesce(sum(CASE WHEN IsReturn THEN Quantity END), 0)) AS returned
  FROM gold GROUP BY ALL),
lifetime AS (SELECT StockCode, sum(sold) AS sold_ever, sum(returned) AS returned_ever FROM monthly GROUP BY StockCode)
SELECT StockCode, YearMonth, description_mode, CAST(sold AS DOUBLE) AS units_sold,
       CAST(returned AS DOUBLE) AS return_units_abs,
       CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) AS return_rate_units,
       CAST(returned_ever AS DOUBLE) / CAST(sold_ever AS DOUBLE) AS lifetime_return_rate_units,
       CAST(returned AS DOUBLE) - CAST(returned_ever AS DOUBLE) / CAST(sold_ever AS DOUBLE) * CAST(sold AS DOUBLE)
         AS excess_units
FROM monthly JOIN lifetime USING (StockCode) LEFT JOIN labels USING (StockCode)
WHERE YearMonth IS NOT NULL AND sold > 0
  AND CAST(returned AS HUGEINT) * CAST(sold_ever AS HUGEINT) > 3 * CAST(returned_ever AS HUGEINT) * CAST(sold AS HUGEINT)
"""
