"""Reconciliation of the CRM customer extract with the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sqlexpr
from ledgerline.functions.numbers import report_round
from ledgerline.functions.text import strip_ws
from ledgerline.operators.customers import CUSTOMER_SNAPSHOT_SQL


def crm_reconciliation(snapshot: DataFrame, feed: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Orders and net sales of every customer on either side, and whether the two sides agree.

    ``snapshot`` comes from the lines and ``feed`` is the CRM extract. Feed rows that are equal once the id is trimmed
    count once; others of one customer are added up. The anonymous customer is one row. Sides are ``equal`` when orders
    match and net sales differ by ``tolerance`` at most.
    """
    crm = feed.withColumn("CustomerID", strip_ws("CustomerID")).distinct()
    sides = snapshot.select("CustomerID", "orders", "net_sales", F.lit("lines").alias("side")).unionByName(
        crm.select("CustomerID", "orders", "net_sales", F.lit("crm").alias("side"))
    )

    def total(c: str, side: str) -> F.Column:
        return F.sum(F.when(F.col("side") == side, F.col(c)))

    both = sides.groupBy("CustomerID").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in ("lines", "crm")],
        *[total("orders", side).alias(f"orders_{side}") for side in ("lines", "crm")],
        *[report_round(total("net_sales", side), 2).alias(f"net_sales_{side}") for side in ("lines", "crm")],
    )
    gap = report_round(F.abs(F.col("net_sales_lines") - F.col("net_sales_crm")), 2)
    differs = ~F.col("orders_lines").eqNullSafe(F.col("orders_crm")) | (gap > tolerance)
    status = F.when(F.col("crm") == 0, "lines_only").when(F.col("lines") == 0, "crm_only").when(differs, "different").otherwise("equal")
    return both.select(
        "CustomerID", status.alias("status"), "orders_lines", "orders_crm", "net_sales_lines", "net_sales_crm", gap.alias("net_sales_gap")
    )


# Reference SQL (DuckDB) over the ``gold`` line layer.
CRM_RECONCILIATION_SQL = sqlexpr.with_ctes(
    [("snapshot", CUSTOMER_SNAPSHOT_SQL)],
    f"""
WITH l AS (SELECT CustomerID, orders, {sqlexpr.rnd('net_sales', 2)} AS net FROM snapshot),
c AS (SELECT CustomerID, CAST(sum(orders) AS BIGINT) AS orders, {sqlexpr.rnd('sum(net_sales)', 2)} AS net
      FROM (SELECT DISTINCT * REPLACE ({sqlexpr.strip('CustomerID')} AS CustomerID) FROM customers_snapshot) GROUP BY CustomerID),
j AS (SELECT coalesce(l.CustomerID, c.CustomerID) AS CustomerID, l.orders AS ol, c.orders AS oc, l.net AS nl, c.net AS nc,
             {sqlexpr.rnd('abs(l.net - c.net)', 2)} AS gap
      FROM l FULL JOIN c ON l.CustomerID IS NOT DISTINCT FROM c.CustomerID)
SELECT CustomerID, CASE WHEN oc IS NULL THEN 'lines_only' WHEN ol IS NULL THEN 'crm_only'
                        WHEN ol <> oc OR gap > 1.0 THEN 'different' ELSE 'equal' END AS status,
       ol AS orders_lines, oc AS orders_crm, nl AS net_sales_lines, nc AS net_sales_crm, gap AS net_sales_gap
FROM j
""",
)
