"""The shared line measures, defined once for every grain.

Each measure is an aggregate Column over gold lines (``Quantity``, ``Sales``,
``COGS``, ``GrossProfit`` as decimals, ``IsReturn``, ``InvoiceNo``,
``CustomerID``). Sale and return measures are conditional aggregates, so a
table that needs sales, returns and net totals is one aggregation, not three
aggregations and two joins. Sums are exact decimals, skip nulls and are 0 when
no line qualifies. Distinct counts skip nulls.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct values are found in a task for every so many lines, so a task's memory does not grow with the table.
LINES_PER_TASK = 100_000


def _sale() -> Column:
    return ~F.col("IsReturn")


def _return() -> Column:
    return F.col("IsReturn")


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(1,0)"))


def net_sales() -> Column:
    return _zero_sum(F.col("Sales"))


def cogs_net() -> Column:
    return _zero_sum(F.col("COGS"))


def gp_net() -> Column:
    return _zero_sum(F.col("GrossProfit"))


def orders() -> Column:
    """Distinct sale invoices."""
    return F.count_distinct(F.when(_sale(), F.col("InvoiceNo")))


def customers() -> Column:
    """Distinct known customers with a sale."""
    return F.count_distinct(F.when(_sale(), F.col("CustomerID")))


def credit_notes() -> Column:
    """Distinct return invoices."""
    return F.count_distinct(F.when(_return(), F.col("InvoiceNo")))


def items_sold() -> Column:
    return _zero_sum(F.when(_sale(), F.col("Quantity")))


def gmv() -> Column:
    return _zero_sum(F.when(_sale(), F.col("Sales")))


def returns_value_netted() -> Column:
    """|sum of return Sales|: a return at a negative price offsets the others."""
    return F.abs(_zero_sum(F.when(_return(), F.col("Sales"))))


def returns_value_lines() -> Column:
    """sum of |Sales| over return lines."""
    return _zero_sum(F.when(_return(), F.abs(F.col("Sales"))))


def return_units_netted() -> Column:
    """|sum of return Quantity|."""
    return F.abs(_zero_sum(F.when(_return(), F.col("Quantity"))))


def return_units_lines() -> Column:
    """sum of |Quantity| over return lines."""
    return _zero_sum(F.when(_return(), F.abs(F.col("Quantity"))))


def returns_cogs() -> Column:
    """sum of |COGS| over return lines."""
    return _zero_sum(F.when(_return(), F.abs(F.col("COGS"))))


def with_distinct_counts(df: DataFrame, keys: list[str], lines: DataFrame, counted: dict[str, str]) -> DataFrame:
    """Join onto ``df`` how many distinct non-null values of some columns each key group of ``lines`` has.

    ``counted`` maps each new column to the counted one. Nearly every line brings a new pair of product and invoice,
    so finding distinct pairs before the shuffle would hold a task's whole input in memory and drop little. Here the
    pairs are dealt out first, and each task holds a bounded share of them, however large a product is and however many
    lines there are. The lines are counted for that, so they should be stored, or cheap to read.
    """
    tasks = max(1, math.ceil(lines.count() / LINES_PER_TASK))
    values = [F.struct(F.lit(i).alias("_column"), F.col(c).alias("_value")) for i, c in enumerate(counted.values())]
    pairs = lines.select(*keys, F.inline(F.array(*values))).filter(F.col("_value").isNotNull())
    distinct = pairs.repartition(tasks, *[F.col(c) for c in pairs.columns]).distinct()
    counts = distinct.groupBy(*[F.col(k).alias(f"_counted_{k}") for k in keys]).agg(
        *[F.count_if(F.col("_column") == i).alias(name) for i, name in enumerate(counted)]
    )
    joined = df.join(counts, [F.col(k).eqNullSafe(F.col(f"_counted_{k}")) for k in keys], "left")
    return joined.drop(*[f"_counted_{k}" for k in keys]).fillna(0, list(counted))


def with_mode(
    df: DataFrame, keys: list[str], value: str, alias: str, lines: DataFrame, n_lines: Column | None = None
) -> DataFrame:
    """Join the most frequent non-null ``value`` per key group of ``lines`` onto ``df``; ties to the smallest.

    Two plain aggregations instead of a per-group value map: count each
    (key, value) pair, then keep the value with the highest count (smallest
    value on ties) with ``min_by`` over ``(-count, value)``. Both run as
    partial and final hash aggregations, and a key holding many lines is
    spread over its values. Keys match null-safely, so a null key group gets
    its mode too. When ``lines`` is already aggregated, ``n_lines`` is the
    aggregate that gives the number of lines behind its rows.
    """
    n = F.count(F.lit(1)) if n_lines is None else n_lines
    counts = lines.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(n.alias("_n"))
    modes = counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias(alias)
    )
    renamed = modes.select(*[F.col(k).alias(f"_mode_{k}") for k in keys], alias)
    cond = [df[k].eqNullSafe(renamed[f"_mode_{k}"]) for k in keys]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_mode_{k}" for k in keys])


def with_smallest_text(df: DataFrame, key: str, columns: list[str], lines: DataFrame) -> DataFrame:
    """Join the smallest non-null value of each text column per ``key`` of ``lines`` onto ``df``.

    ``min`` over strings has no fixed-width buffer, so Spark would run the
    whole line aggregation sort-based. Here the lines are first reduced to
    their distinct (key, columns) tuples by a hash aggregation, and only those
    few tuples per key are aggregated with ``min``.
    """
    tuples = lines.select(key, *columns).distinct()
    smallest = tuples.groupBy(key).agg(*[F.min(c).alias(c) for c in columns])
    return df.join(smallest, key, "left")
