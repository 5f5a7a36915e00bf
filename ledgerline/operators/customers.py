"""Customer gold tables: monthly base and KPIs, lifetime snapshot, RFM, CLV, churn risk, retention.

All per-customer windows run on the customer x month table, never on raw
lines, so an account holding a large share of the lines still has at most
one row per month. The anonymous customer is one null row: counted in the
monthly base, snapshot and scores, left out of lifetime value and retention.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import measures as m
from ledgerline.functions import sqlexpr
from ledgerline.functions.dates import month_from_text, month_label, month_start
from ledgerline.functions.numbers import growth, ratio, report_round
from ledgerline.functions.text import strip_ws
from ledgerline.operators.ranking import frozen, quantile_cut_points, score_from_cuts

MONTHLY_BASE_COLUMNS = [
    "CustomerID",
    "YearMonth",
    "net_sales",
    "cogs_net",
    "gp_net",
    "orders",
    "items_sold",
    "gmv",
    "returns_value",
]

KPI_COLUMNS = [
    "CustomerID",
    "first_purchase",
    "last_purchase",
    "recency_days",
    "recency_bucket",
    "churn_risk",
    "gmv",
    "returns_value",
    "net_sales",
    "cogs_net",
    "gross_profit_net",
    "orders",
    "items_sold",
    "aov",
    "frequency",
    "monetary",
    "gross_margin_pct",
    "R_score",
    "F_score",
    "M_score",
    "RFM_score",
    "clv_monthly_avg",
    "clv_12m_est",
]


def risk_band(days: Column, low: int = 30, medium: int = 90, high: int = 180) -> Column:
    """Low / Medium / High / Very High by days since the last sale; null stays null."""
    return (
        F.when(days.isNull(), F.lit(None).cast("string"))
        .when(days <= low, "Low")
        .when(days <= medium, "Medium")
        .when(days <= high, "High")
        .otherwise("Very High")
    )


def customer_monthly_base(gold_lines: DataFrame) -> DataFrame:
    """Unrounded customer x month measures; anonymous lines of a month form one null-customer row."""
    monthly = (
        gold_lines.filter(F.col("YearMonth").isNotNull())
        .groupBy("CustomerID", "YearMonth")
        .agg(
            m.net_sales().alias("net_sales"),
            m.cogs_net().alias("cogs_net"),
            m.gp_net().alias("gp_net"),
            m.orders().alias("orders"),
            m.items_sold().alias("items_sold"),
            m.gmv().alias("gmv"),
            m.returns_value_netted().alias("returns_value"),
        )
    )
    return monthly.select(
        "CustomerID",
        "YearMonth",
        *[F.col(c).cast("double").alias(c) for c in ("net_sales", "cogs_net", "gp_net")],
        "orders",
        *[F.col(c).cast("double").alias(c) for c in ("items_sold", "gmv", "returns_value")],
    )


def customer_snapshot(gold_lines: DataFrame) -> DataFrame:
    """Lifetime measures per customer with first and last sale, recency, frequency and monetary value."""
    return snapshot_from_grain(frozen(customer_invoice_grain(gold_lines)))


def customer_invoice_grain(gold_lines: DataFrame) -> DataFrame:
    """Lines pre-aggregated to (customer, month, invoice, return flag), exact decimal sums.

    Much smaller than the lines, and enough for both the monthly base and the
    lifetime snapshot: an invoice is one row per month and flag, so monthly
    orders are a count of rows and lifetime orders a distinct count over this
    table. Undated lines keep a null month (the snapshot counts them).
    """
    return gold_lines.groupBy("CustomerID", "YearMonth", "InvoiceNo", "IsReturn").agg(
        m.net_sales().alias("sales"),
        m.cogs_net().alias("cogs"),
        m.gp_net().alias("gp"),
        F.coalesce(F.sum("Quantity"), F.lit(0).cast("decimal(1,0)")).alias("qty"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
    )


def _grain_sums(sale: F.Column) -> list[F.Column]:
    zero = F.lit(0).cast("decimal(1,0)")
    ret = ~sale
    return [
        F.coalesce(F.sum("sales"), zero).alias("net_sales"),
        F.coalesce(F.sum("cogs"), zero).alias("cogs_net"),
        F.coalesce(F.sum("gp"), zero).alias("gp_net"),
        F.coalesce(F.sum(F.when(sale, F.col("qty"))), zero).alias("items_sold"),
        F.coalesce(F.sum(F.when(sale, F.col("sales"))), zero).alias("gmv"),
        F.abs(F.coalesce(F.sum(F.when(ret, F.col("sales"))), zero)).alias("returns_value"),
    ]


def monthly_base_from_grain(grain: DataFrame) -> DataFrame:
    """``customer_monthly_base`` from ``customer_invoice_grain``."""
    sale = ~F.col("IsReturn")
    monthly = (
        grain.filter(F.col("YearMonth").isNotNull())
        .groupBy("CustomerID", "YearMonth")
        .agg(*_grain_sums(sale), F.count_if(sale & F.col("InvoiceNo").isNotNull()).alias("orders"))
    )
    return monthly.select(
        "CustomerID",
        "YearMonth",
        *[F.col(c).cast("double").alias(c) for c in ("net_sales", "cogs_net", "gp_net")],
        "orders",
        *[F.col(c).cast("double").alias(c) for c in ("items_sold", "gmv", "returns_value")],
    )


def snapshot_from_grain(grain: DataFrame) -> DataFrame:
    """``customer_snapshot`` from ``customer_invoice_grain``.

    Dates use sale lines only. Recency counts days to the latest sale in the
    data (anonymous sales included), a scalar subquery, never to today.
    """
    sale = ~F.col("IsReturn")
    anchor = grain.filter(sale).agg(F.max("last_date")).scalar()
    lifetime = grain.groupBy("CustomerID").agg(
        *_grain_sums(sale),
        F.min(F.when(sale, F.col("first_date"))).alias("first_purchase"),
        F.max(F.when(sale, F.col("last_date"))).alias("last_purchase"),
        F.count_distinct(F.when(sale, F.col("InvoiceNo"))).alias("orders"),
    ).withColumnRenamed("gp_net", "gross_profit_net")
    recency = F.datediff(anchor, F.col("last_purchase")).cast("bigint")
    return lifetime.withColumn("recency_days", recency).select(
        "CustomerID",
        *[F.col(c).cast("double").alias(c) for c in ("net_sales", "cogs_net", "gross_profit_net")],
        "first_purchase",
        "last_purchase",
        "orders",
        *[F.col(c).cast("double").alias(c) for c in ("items_sold", "gmv", "returns_value")],
        "recency_days",
        risk_band(F.col("recency_days")).alias("recency_bucket"),
        F.col("orders").cast("double").alias("frequency"),
        F.col("net_sales").cast("double").alias("monetary"),
        ratio("net_sales", "orders").alias("aov"),
        ratio("gross_profit_net", "net_sales").alias("gross_margin_pct"),
    )


def customer_kpis_from_lines(gold_lines: DataFrame, horizon_months: int = 12) -> DataFrame:
    """``customer_kpis`` with one pass over the lines: both inputs come from one frozen invoice grain."""
    grain = frozen(customer_invoice_grain(gold_lines))
    return customer_kpis(snapshot_from_grain(grain), monthly_base_from_grain(grain), horizon_months)


def customer_monthly_kpis(monthly_base: DataFrame) -> DataFrame:
    """Customer x month KPIs: AOV, margin and growth against the customer's previous active month.

    Growth is null (not 0) for a first month, after a zero month, and always
    for the anonymous customer.
    """
    previous = F.lag("net_sales").over(Window.partitionBy("CustomerID").orderBy("YearMonth"))
    mom = F.when(F.col("CustomerID").isNotNull(), growth(F.col("net_sales"), previous, None))
    return monthly_base.select(
        F.col("CustomerID").alias("customer_id"),
        month_start("YearMonth").alias("period"),
        "YearMonth",
        "orders",
        *[
            report_round(c, 2).alias(c)
            for c in ("items_sold", "gmv", "returns_value", "net_sales", "cogs_net", "gp_net")
        ],
        report_round(ratio("net_sales", "orders"), 2).alias("aov"),
        report_round(ratio("gp_net", "net_sales"), 4).alias("gross_margin_pct"),
        report_round(mom, 4).alias("net_sales_mom"),
    )


def add_rfm_scores(snapshot: DataFrame, bins: int = 5, buckets: int | None = None) -> DataFrame:
    """Add R, F, M quintile scores and the 3-digit RFM code to every snapshot row.

    R scores minus recency, a missing recency being the worst; missing
    frequency and monetary values count as 0. The anonymous row is part of
    the population. One ranking pass finds four cut points per measure; the
    scores are then plain column expressions, with no join back.
    """
    values = {
        "R_score": F.coalesce(-F.col("recency_days").cast("double"), F.lit(float("-inf"))),
        "F_score": F.coalesce(F.col("frequency").cast("double"), F.lit(0.0)),
        "M_score": F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)),
    }
    snapshot = frozen(snapshot)
    cuts = quantile_cut_points(snapshot, values, bins, buckets)
    scored = snapshot.withColumns({name: score_from_cuts(v, cuts[name]) for name, v in values.items()})
    code = F.col("R_score") * 100 + F.col("F_score") * 10 + F.col("M_score")
    return scored.withColumn("RFM_score", code.cast("int"))


def rfm_scores(snapshot: DataFrame, bins: int = 5, buckets: int | None = None) -> DataFrame:
    """Recency, frequency and monetary scores and the RFM code per customer."""
    return add_rfm_scores(snapshot, bins, buckets).select(
        "CustomerID", "recency_days", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_score"
    )


def segment(r: Column, f: Column, mv: Column) -> Column:
    """Named segment; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (mv >= 4), "Champions")
        .when((r >= 4) & (f >= 3), "Loyal")
        .when((r >= 3) & (mv >= 4), "Big Spenders")
        .when((r <= 2) & (f <= 2), "At Risk")
        .when((r >= 4) & (f <= 2), "Potential Loyalist")
        .otherwise("Regular")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.select(
        "CustomerID",
        "R_score",
        "F_score",
        "M_score",
        segment(F.col("R_score"), F.col("F_score"), F.col("M_score")).alias("segment"),
    )


def customer_clv(monthly_base: DataFrame, horizon_months: int = 12, last_months: int = 3) -> DataFrame:
    """Mean net sales of a known customer's last active months, times a horizon.

    The last ``last_months`` rows by month are taken however old or far apart;
    the mean may be negative, the estimate is clipped at 0. The mean is an
    exact decimal sum divided by the row count.
    """
    order = Window.partitionBy("CustomerID").orderBy(F.col("YearMonth").desc())
    recent = (
        monthly_base.filter(F.col("CustomerID").isNotNull())
        .withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") <= last_months)
    )
    avg = F.sum(F.col("net_sales").cast("decimal(38,10)")).cast("double") / F.count(F.lit(1)).cast("double")
    return recent.groupBy("CustomerID").agg(avg.alias("clv_monthly_avg")).withColumn(
        "clv_12m_est", F.greatest(F.col("clv_monthly_avg"), F.lit(0.0)) * F.lit(float(horizon_months))
    )


def churn_risk(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("CustomerID", "recency_days", risk_band(F.col("recency_days")).alias("churn_risk"))


def customer_kpis(snapshot: DataFrame, monthly_base: DataFrame, horizon_months: int = 12) -> DataFrame:
    """One row per snapshot row: lifetime measures, recency band, churn risk, RFM scores and CLV.

    Snapshot columns the input lacks are null. The anonymous customer has no
    lifetime value.
    """
    for c in ("aov", "gross_margin_pct", "recency_bucket"):
        if c not in snapshot.columns:
            snapshot = snapshot.withColumn(c, F.lit(None).cast("string" if c == "recency_bucket" else "double"))
    scored = add_rfm_scores(snapshot)
    clv = customer_clv(monthly_base, horizon_months)
    joined = scored.join(clv, "CustomerID", "left").withColumn("churn_risk", risk_band(F.col("recency_days")))
    return joined.select(*KPI_COLUMNS)


def customer_retention_monthly(monthly_base: DataFrame) -> DataFrame:
    """Active, new, retained, reactivated and churned known customers per active month.

    "Previous" is the previous month in which any known customer was active.
    Months are numbered once (a table bounded by the number of months); each
    customer's previous active month number comes from a lag over that
    customer's months, so no customer x month matrix is built.
    """
    active = frozen(
        monthly_base.filter(F.col("CustomerID").isNotNull())
        .select("CustomerID", month_start("YearMonth").alias("period"))
        .distinct()
    )
    months = active.select("period").distinct().withColumn("_i", F.row_number().over(Window.orderBy("period")))
    indexed = active.join(F.broadcast(months), "period")
    prev = F.lag("_i").over(Window.partitionBy("CustomerID").orderBy("_i"))
    flagged = indexed.withColumn("_p", prev)
    per_month = flagged.groupBy("period", "_i").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_p").isNull()).alias("new_customers"),
        F.count_if(F.col("_p") == F.col("_i") - 1).alias("retained"),
        F.count_if(F.col("_p") < F.col("_i") - 1).alias("reactivated"),
    )
    before = F.lag("active_customers").over(Window.orderBy("_i"))
    return per_month.select(
        "period",
        "active_customers",
        "new_customers",
        "retained",
        "reactivated",
        F.coalesce(before - F.col("retained"), F.lit(0)).cast("bigint").alias("churned"),
    )


def customer_cohort_retention(monthly_base: DataFrame) -> DataFrame:
    """Cohort retention: of the known customers first active in a month, how many are active k months later.

    A customer's cohort is its first active month (any customer-month row,
    returns included); ``months_since`` counts calendar months from it.
    One row per (cohort, months_since) with at least one active customer;
    ``retention_rate`` is active over cohort size, to 4 places. The cohort
    comes from a window over each customer's months, and the result is a
    table of at most months x months rows.
    """
    active = frozen(
        monthly_base.filter(F.col("CustomerID").isNotNull())
        .select("CustomerID", month_start("YearMonth").alias("period"))
        .distinct()
    )
    cohorts = active.withColumn("cohort_period", F.min("period").over(Window.partitionBy("CustomerID")))
    since = F.months_between("period", "cohort_period").cast("bigint")
    counts = cohorts.groupBy("cohort_period", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_period")
    )
    return counts.select(
        "cohort_period",
        "months_since",
        size.cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        report_round(ratio(F.col("active_customers"), size), 4).alias("retention_rate"),
    )


def snapshot_from_feed(feed: DataFrame) -> DataFrame:
    """Normalise the CRM snapshot: trimmed IDs, dates as dates, exact repeats once."""
    return feed.select(
        strip_ws("CustomerID").alias("CustomerID"),
        "net_sales",
        "cogs_net",
        "gross_profit_net",
        F.to_date("first_purchase").alias("first_purchase"),
        F.to_date("last_purchase").alias("last_purchase"),
        "orders",
        "items_sold",
        "gmv",
        "returns_value",
        "recency_days",
        "frequency",
        "monetary",
    ).distinct()


def monthly_from_feed(feed: DataFrame, slashes: bool = False) -> DataFrame:
    """Normalise the CRM monthly feed into the monthly-base shape.

    IDs are trimmed, exact repeats count once, the month is the first seven
    characters plus '-01'; rows whose month cannot be read are left out.
    ``slashes`` also reads months written 'yyyy/MM'.
    """
    normalised = feed.withColumn("CustomerID", strip_ws("CustomerID")).distinct()
    period = month_from_text(F.col("YearMonth"), slashes)
    return (
        normalised.withColumn("_period", period)
        .filter(F.col("_period").isNotNull())
        .withColumn("YearMonth", month_label("_period"))
        .drop("_period")
    )


def customer_kpis_from_feeds(snapshot_feed: DataFrame, monthly_feed: DataFrame) -> DataFrame:
    """Customer KPI table from the precomputed CRM snapshot and monthly feeds."""
    return customer_kpis(snapshot_from_feed(snapshot_feed), monthly_from_feed(monthly_feed))


def customer_retention_from_feeds(monthly_feed: DataFrame) -> DataFrame:
    """Retention from the CRM monthly feed, however a month is written: 2023-05, 2023-05-01 and 2023/05 are one.

    Activity is all that counts here, so these rows can be read. The KPI tables leave them out: they may repeat the
    amounts of a month that the feed also has in its usual form.
    """
    return customer_retention_monthly(monthly_from_feed(monthly_feed, slashes=True))


def customer_monthly_kpis_from_feeds(monthly_feed: DataFrame) -> DataFrame:
    return customer_monthly_kpis(monthly_from_feed(monthly_feed).select(*MONTHLY_BASE_COLUMNS))


def dim_customer_from_feed(feed: DataFrame) -> DataFrame:
    """The customer dimension from the CRM snapshot; the feed has no country.

    Rows that are equal once the id is trimmed count once; others of one customer are combined.
    """
    per_customer = (
        feed.withColumn("CustomerID", strip_ws("CustomerID"))
        .distinct()
        .groupBy("CustomerID")
        .agg(
            F.to_date(F.min("first_purchase")).alias("first_purchase"),
            F.to_date(F.max("last_purchase")).alias("last_purchase"),
            report_round(F.sum("net_sales"), 2).alias("net_sales_total"),
            report_round(F.sum("cogs_net"), 2).alias("cogs_total"),
            report_round(F.sum("gross_profit_net"), 2).alias("gp_total"),
            F.sum("orders").alias("orders_total"),
            F.min("recency_days").alias("recency_days"),
        )
    )
    return per_customer.select(
        "CustomerID",
        "first_purchase",
        "last_purchase",
        F.lit(None).cast("string").alias("country_mode"),
        "net_sales_total",
        "cogs_total",
        "gp_total",
        "orders_total",
        report_round(ratio("net_sales_total", "orders_total"), 2).alias("aov_lifetime"),
        report_round(ratio("gp_total", "net_sales_total", None), 4).alias("gross_margin_pct"),
        F.datediff("last_purchase", "first_purchase").cast("bigint").alias("tenure_days"),
        F.when(F.col("last_purchase").isNotNull(), F.col("recency_days")).alias("recency_days"),
    )


def silver_customer_monthly_from_feed(feed: DataFrame) -> DataFrame:
    """The silver customer-month table from the CRM monthly feed; measures unrounded, no country."""
    measures = ("gmv", "returns_value", "net_sales", "cogs_net", "gp_net")
    monthly = monthly_from_feed(feed).groupBy("CustomerID", "YearMonth").agg(
        *[F.sum(c).alias(c) for c in (*measures, "orders", "items_sold")],
        F.to_date(F.max("last_purchase")).alias("last_purchase"),
    )
    return monthly.select(
        "CustomerID",
        "YearMonth",
        *measures,
        "orders",
        "items_sold",
        "last_purchase",
        F.lit(None).cast("string").alias("country_mode"),
        ratio("net_sales", "orders").alias("aov"),
        ratio("gp_net", "net_sales", None).alias("gross_margin_pct"),
    )


# Reference SQL (DuckDB). The customer queries are written against named
# inputs so the same text serves the line-derived and the CRM-feed variants.
_S, _R = "NOT IsReturn", "IsReturn"


def _band_sql(days: str) -> str:
    return (
        f"CASE WHEN {days} IS NULL THEN NULL WHEN {days} <= 30 THEN 'Low' WHEN {days} <= 90 THEN 'Medium' "
        f"WHEN {days} <= 180 THEN 'High' ELSE 'Very High' END"
    )


CUSTOMER_MONTHLY_BASE_SQL = f"""
SELECT CustomerID, YearMonth,
       CAST({sqlexpr.zsum('Sales')} AS DOUBLE) AS net_sales, CAST({sqlexpr.zsum('COGS')} AS DOUBLE) AS cogs_net,
       CAST({sqlexpr.zsum('GrossProfit')} AS DOUBLE) AS gp_net,
       CAST(count(DISTINCT CASE WHEN {_S} THEN InvoiceNo END) AS BIGINT) AS orders,
       CAST({sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity END')} AS DOUBLE) AS items_sold,
       CAST({sqlexpr.zsum(f'CASE WHEN {_S} THEN Sales END')} AS DOUBLE) AS gmv,
       CAST(abs({sqlexpr.zsum(f'CASE WHEN {_R} THEN Sales END')}) AS DOUBLE) AS returns_value
FROM gold WHERE YearMonth IS NOT NULL GROUP BY CustomerID, YearMonth
"""

CUSTOMER_SNAPSHOT_SQL = f"""
WITH a AS (
  SELECT CustomerID, {sqlexpr.zsum('Sales')} AS net_sales, {sqlexpr.zsum('COGS')} AS cogs_net,
         {sqlexpr.zsum('GrossProfit')} AS gross_profit_net,
         min(CASE WHEN {_S} THEN InvoiceDate END) AS first_purchase,
         max(CASE WHEN {_S} THEN InvoiceDate END) AS last_purchase,
         CAST(count(DISTINCT CASE WHEN {_S} THEN InvoiceNo END) AS BIGINT) AS orders,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Quantity END')} AS items_sold,
         {sqlexpr.zsum(f'CASE WHEN {_S} THEN Sales END')} AS gmv,
         abs({sqlexpr.zsum(f'CASE WHEN {_R} THEN Sales END')}) AS returns_value
  FROM gold GROUP BY CustomerID),
b AS (SELECT *, CAST(date_diff('day', last_purchase, (SELECT max(InvoiceDate) FROM gold WHERE {_S})) AS BIGINT)
             AS recency_days FROM a)
SELECT CustomerID, CAST(net_sales AS DOUBLE) AS net_sales, CAST(cogs_net AS DOUBLE) AS cogs_net,
       CAST(gross_profit_net AS DOUBLE) AS gross_profit_net, first_purchase, last_purchase, orders,
       CAST(items_sold AS DOUBLE) AS items_sold, CAST(gmv AS DOUBLE) AS gmv, CAST(returns_value AS DOUBLE) AS returns_value,
       recency_days, {_band_sql('recency_days')} AS recency_bucket,
       CAST(orders AS DOUBLE) AS frequency, CAST(net_sales AS DOUBLE) AS monetary,
       {sqlexpr.div('net_sales', 'orders')} AS aov, {sqlexpr.div('gross_profit_net', 'net_sales')} AS gross_margin_pct
FROM b
"""


def customer_monthly_kpis_sql(base: str) -> str:
    return f"""
WITH w AS (SELECT *, lag(net_sales) OVER (PARTITION BY CustomerID ORDER BY YearMonth) AS prev FROM {base})
SELECT CustomerID AS customer_id, {sqlexpr.month_start('YearMonth')} AS period, YearMonth, orders,
       {", ".join(f"{sqlexpr.rnd(c, 2)} AS {c}" for c in ("items_sold", "gmv", "returns_value", "net_sales", "cogs_net", "gp_net"))},
       {sqlexpr.rnd(sqlexpr.div('net_sales', 'orders'), 2)} AS aov,
       {sqlexpr.rnd(sqlexpr.div('gp_net', 'net_sales'), 4)} AS gross_margin_pct,
       {sqlexpr.rnd(f"CASE WHEN CustomerID IS NOT NULL THEN {sqlexpr.growth('net_sales', 'prev', 'NULL')} END", 4)}
         AS net_sales_mom
FROM w
"""


def _score_sql(rank: str) -> str:
    return f"CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * {rank} + n - 2) // (n - 1)) END AS INTEGER)"


def rfm_scores_sql(snapshot: str) -> str:
    """Scores by rank: ``rank() - 1`` is the number of rows with a strictly smaller value."""
    return f"""
WITH v AS (SELECT *, coalesce(-CAST(recency_days AS DOUBLE), CAST('-inf' AS DOUBLE)) AS rv,
                  coalesce(CAST(frequency AS DOUBLE), 0.0) AS fv, coalesce(CAST(monetary AS DOUBLE), 0.0) AS mv,
                  count(*) OVER () AS n FROM {snapshot}),
r AS (SELECT *, rank() OVER (ORDER BY rv) - 1 AS rr, rank() OVER (ORDER BY fv) - 1 AS rf,
             rank() OVER (ORDER BY mv) - 1 AS rm FROM v),
s AS (SELECT *, {_score_sql('rr')} AS R_score, {_score_sql('rf')} AS F_score, {_score_sql('rm')} AS M_score FROM r)
SELECT * EXCLUDE (rv, fv, mv, n, rr, rf, rm), CAST(R_score * 100 + F_score * 10 + M_score AS INTEGER) AS RFM_score
FROM s
"""


def customer_clv_sql(base: str, horizon: int = 12) -> str:
    return f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY YearMonth DESC) AS rn
           FROM {base} WHERE CustomerID IS NOT NULL),
a AS (SELECT CustomerID, CAST(sum(CAST(net_sales AS DECIMAL(38,10))) AS DOUBLE) / CAST(count(*) AS DOUBLE)
             AS clv_monthly_avg FROM t WHERE rn <= 3 GROUP BY CustomerID)
SELECT CustomerID, clv_monthly_avg, greatest(clv_monthly_avg, 0.0) * {float(horizon)} AS clv_12m_est FROM a
"""


def customer_kpis_sql(snapshot: str, base: str) -> str:
    return sqlexpr.with_ctes(
        [("scored", rfm_scores_sql(snapshot)), ("clv", customer_clv_sql(base))],
        f"""
SELECT s.CustomerID, first_purchase, last_purchase, recency_days, recency_bucket, {_band_sql('recency_days')} AS churn_risk,
       gmv, returns_value, net_sales, cogs_net, gross_profit_net, orders, items_sold, aov, frequency, monetary,
       gross_margin_pct, R_score, F_score, M_score, RFM_score, clv.clv_monthly_avg, clv.clv_12m_est
FROM scored s LEFT JOIN clv ON s.CustomerID = clv.CustomerID
""",
    )


def retention_sql(base: str) -> str:
    """Retention by set definitions: membership of the previous and of any earlier active month."""
    return f"""
WITH a AS (SELECT DISTINCT CustomerID, {sqlexpr.month_start('YearMonth')} AS period FROM {base}
           WHERE CustomerID IS NOT NULL),
m AS (SELECT period, row_number() OVER (ORDER BY period) AS i FROM (SELECT DISTINCT period FROM a)),
ai AS (SELECT a.CustomerID, m.i, m.period FROM a JOIN m USING (period)),
f AS (SELECT x.period, x.i,
             EXISTS (SELECT 1 FROM ai y WHERE y.CustomerID = x.CustomerID AND y.i = x.i - 1) AS in_prev,
             EXISTS (SELECT 1 FROM ai y WHERE y.CustomerID = x.CustomerID AND y.i < x.i) AS seen
      FROM ai x),
p AS (SELECT period, i, count(*) AS active, count_if(NOT seen) AS new, count_if(in_prev) AS retained,
             count_if(seen AND NOT in_prev) AS reactivated FROM f GROUP BY period, i),
c AS (SELECT y.i + 1 AS i, count(*) AS churned FROM ai y
      WHERE NOT EXISTS (SELECT 1 FROM ai z WHERE z.CustomerID = y.CustomerID AND z.i = y.i + 1) GROUP BY y.i + 1)
SELECT period, CAST(active AS BIGINT) AS active_customers, CAST(new AS BIGINT) AS new_customers,
       CAST(retained AS BIGINT) AS retained, CAST(reactivated AS BIGINT) AS reactivated,
       CAST(coalesce(c.churned, 0) AS BIGINT) AS churned
FROM p LEFT JOIN c USING (i)
"""


SNAPSHOT_FROM_FEED_SQL = f"""
SELECT DISTINCT {sqlexpr.strip('CustomerID')} AS CustomerID, net_sales, cogs_net, gross_profit_net,
       CAST(first_purchase AS DATE) AS first_purchase, CAST(last_purchase AS DATE) AS last_purchase, orders,
       items_sold, gmv, returns_value, recency_days, frequency, monetary,
       CAST(NULL AS DOUBLE) AS aov, CAST(NULL AS DOUBLE) AS gross_margin_pct, CAST(NULL AS VARCHAR) AS recency_bucket
FROM customers_snapshot
"""

def monthly_from_feed_sql(slashes: bool = False) -> str:
    month = sqlexpr.month_from_text("YearMonth", slashes)
    return f"""
SELECT CustomerID, strftime({month}, '%Y-%m') AS YearMonth, net_sales, cogs_net, gp_net,
       orders, items_sold, gmv, returns_value, last_purchase
FROM (SELECT DISTINCT {sqlexpr.strip('CustomerID')} AS CustomerID, YearMonth, net_sales, cogs_net, gp_net, orders,
             items_sold, gmv, returns_value, last_purchase FROM customers_monthly)
WHERE {month} IS NOT NULL
"""


_LINE_INPUTS = [("snapshot", CUSTOMER_SNAPSHOT_SQL), ("base", CUSTOMER_MONTHLY_BASE_SQL)]
_FEED_INPUTS = [("snapshot", SNAPSHOT_FROM_FEED_SQL), ("base", monthly_from_feed_sql())]

CUSTOMER_MONTHLY_KPIS_SQL = sqlexpr.with_ctes(_LINE_INPUTS, customer_monthly_kpis_sql("base"))
RFM_SCORES_SQL = sqlexpr.with_ctes(
    _LINE_INPUTS,
    "SELECT CustomerID, recency_days, frequency, monetary, R_score, F_score, M_score, RFM_score FROM ("
    + rfm_scores_sql("snapshot")
    + ")",
)
RFM_SEGMENTS_SQL = sqlexpr.with_ctes(
    [("scores", RFM_SCORES_SQL)],
    """
SELECT CustomerID, R_score, F_score, M_score,
       CASE WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
            WHEN R_score >= 4 AND F_score >= 3 THEN 'Loyal'
            WHEN R_score >= 3 AND M_score >= 4 THEN 'Big Spenders'
            WHEN R_score <= 2 AND F_score <= 2 THEN 'At Risk'
            WHEN R_score >= 4 AND F_score <= 2 THEN 'Potential Loyalist'
            ELSE 'Regular' END AS segment
FROM scores
""",
)
CUSTOMER_CLV_SQL = sqlexpr.with_ctes(_LINE_INPUTS, customer_clv_sql("base"))
CHURN_RISK_SQL = sqlexpr.with_ctes(
    _LINE_INPUTS, f"SELECT CustomerID, recency_days, {_band_sql('recency_days')} AS churn_risk FROM snapshot"
)
CUSTOMER_KPIS_SQL = sqlexpr.with_ctes(_LINE_INPUTS, customer_kpis_sql("snapshot", "base"))
CUSTOMER_RETENTION_MONTHLY_SQL = sqlexpr.with_ctes(_LINE_INPUTS, retention_sql("base"))
CUSTOMER_KPIS_FROM_FEEDS_SQL = sqlexpr.with_ctes(_FEED_INPUTS, customer_kpis_sql("snapshot", "base"))
CUSTOMER_COHORT_RETENTION_SQL = sqlexpr.with_ctes(
    _LINE_INPUTS,
    f"""
WITH a AS (SELECT DISTINCT CustomerID, {sqlexpr.month_start('YearMonth')} AS period FROM base WHERE CustomerID IS NOT NULL),
c AS (SELECT CustomerID, min(period) AS cohort_period FROM a GROUP BY CustomerID),
k AS (SELECT c.cohort_period, CAST(date_diff('month', c.cohort_period, a.period) AS BIGINT) AS months_since,
             count(*) AS active_customers
      FROM a JOIN c USING (CustomerID) GROUP BY 1, 2),
s AS (SELECT cohort_period, active_customers AS cohort_size FROM k WHERE months_since = 0)
SELECT k.cohort_period, k.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(k.active_customers AS BIGINT) AS active_customers,
       {sqlexpr.rnd(sqlexpr.div('k.active_customers', 's.cohort_size'), 4)} AS retention_rate
FROM k JOIN s USING (cohort_period)
""",
)
CUSTOMER_RETENTION_FROM_FEEDS_SQL = sqlexpr.with_ctes([("base", monthly_from_feed_sql(slashes=True))], retention_sql("base"))
CUSTOMER_MONTHLY_KPIS_FROM_FEEDS_SQL = sqlexpr.with_ctes(_FEED_INPUTS, customer_monthly_kpis_sql("base"))

DIM_CUSTOMER_FROM_FEED_SQL = f"""
WITH feed AS (
  SELECT DISTINCT * REPLACE ({sqlexpr.strip('CustomerID')} AS CustomerID) FROM customers_snapshot),
c AS (
  SELECT CustomerID, CAST(min(first_purchase) AS DATE) AS first_purchase, CAST(max(last_purchase) AS DATE) AS last_purchase,
         {sqlexpr.rnd('sum(net_sales)', 2)} AS net_sales_total, {sqlexpr.rnd('sum(cogs_net)', 2)} AS cogs_total,
         {sqlexpr.rnd('sum(gross_profit_net)', 2)} AS gp_total, CAST(sum(orders) AS BIGINT) AS orders_total,
         min(recency_days) AS recency
  FROM feed GROUP BY CustomerID)
SELECT CustomerID, first_purchase, last_purchase, CAST(NULL AS VARCHAR) AS country_mode, net_sales_total, cogs_total,
       gp_total, orders_total,
       {sqlexpr.rnd(sqlexpr.div('net_sales_total', 'orders_total'), 2)} AS aov_lifetime,
       {sqlexpr.rnd(sqlexpr.div('gp_total', 'net_sales_total', 'NULL'), 4)} AS gross_margin_pct,
       CAST(date_diff('day', first_purchase, last_purchase) AS BIGINT) AS tenure_days,
       CASE WHEN last_purchase IS NOT NULL THEN recency END AS recency_days
FROM c
"""
