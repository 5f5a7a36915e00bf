"""Market baskets: products that customers buy on the same invoice."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import frozen


def products_bought_together(gold_lines: DataFrame, labels: DataFrame, min_support: str = "0.001") -> DataFrame:
    """Product pairs found together in at least ``min_support`` of all baskets, with confidence and lift.

    A basket is the set of products on an invoice's sale lines. Only products that reach the support
    themselves are paired, so an invoice with very many products gives pairs of its frequent ones alone.
    """
    items = frozen(
        gold_lines.filter(~F.col("IsReturn") & F.col("InvoiceNo").isNotNull()).select("InvoiceNo", "StockCode").distinct()
    )
    baskets = items.agg(F.count_distinct("InvoiceNo")).first()[0]
    needed = math.ceil(Decimal(min_support) * baskets)
    frequent = frozen(items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= needed))
    codes = (
        items.join(frequent, "StockCode", "left_semi")
        .groupBy("InvoiceNo")
        .agg(F.sort_array(F.collect_list("StockCode")).alias("codes"))
        .select("codes", F.posexplode("codes").alias("at", "product_a"))
    )
    later = F.slice("codes", F.col("at") + 2, F.size("codes") - F.col("at") - 1)
    pairs = (
        codes.select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets_both"))
        .filter(F.col("baskets_both") >= needed)
    )
    known = frequent.join(labels, "StockCode", "left")
    for side in ("a", "b"):
        pairs = pairs.join(
            known.select(
                F.col("StockCode").alias(f"product_{side}"),
                F.col("description_mode").alias(f"description_{side}"),
                F.col("n").alias(f"n_{side}"),
            ),
            f"product_{side}",
        )
    return pairs.select(
        "product_a",
        "product_b",
        "description_a",
        "description_b",
        "baskets_both",
        (F.col("baskets_both") / F.lit(baskets)).alias("support"),
        (F.col("baskets_both") / F.col("n_a")).alias("confidence_a_b"),
        (F.col("baskets_both") / F.col("n_b")).alias("confidence_b_a"),
        (F.col("baskets_both") / F.col("n_a") / (F.col("n_b") / F.lit(baskets))).alias("lift"),
    )


# Reference SQL (DuckDB) over the line layers.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT InvoiceNo, StockCode FROM gold WHERE NOT IsReturn AND InvoiceNo IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS baskets FROM items),
single AS (SELECT StockCode, count(*) AS n FROM items GROUP BY StockCode),
pairs AS (SELECT a.StockCode AS product_a, b.StockCode AS product_b, count(*) AS both_n
          FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL)
SELECT product_a, product_b, la.description_mode AS description_a, lb.description_mode AS description_b,
       CAST(both_n AS BIGINT) AS baskets_both, both_n / baskets AS support, both_n / a.n AS confidence_a_b,
       both_n / b.n AS confidence_b_a, (both_n / a.n) / (b.n / baskets) AS lift
FROM pairs CROSS JOIN total JOIN single a ON a.StockCode = product_a JOIN single b ON b.StockCode = product_b
LEFT JOIN labels la ON la.StockCode = product_a LEFT JOIN labels lb ON lb.StockCode = product_b
WHERE both_n * 1000 >= baskets
"""
