"""Numeric column helpers.

Money is carried as exact decimals through every sum, so results do not
depend on partitioning or summation order. Report columns are converted to
double only at the end, and rounded the way the KPI tables are specified:
scale, round half to even, unscale, and never show a negative zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed numbers: an optional sign, digits, and an optional decimal part.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
# \z and not $, which would also match before a final line break.
NUMBER_PATTERN = rf"^{NUMBER}\z"


def parse_number(text: Column | str, dtype: str = "double") -> Column:
    """Read landed number text; anything that is not a plain number is null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(dtype))


def to_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def report_round(c: Column | str, places: int) -> Column:
    """rint(x * 10^n) / 10^n on the double value; -0.0 becomes 0.0."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(num: Column | str, den: Column | str, fill: float | None = 0.0) -> Column:
    """num / den as doubles; ``fill`` when the denominator is zero or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    fill_col = F.lit(fill).cast("double")
    return F.when(d.isNull() | (d == 0), fill_col).otherwise(n.cast("double") / d.cast("double"))


def growth(current: Column, previous: Column, fill: float | None = 0.0) -> Column:
    """current / previous - 1, keeping the sign of the base; ``fill`` when undefined."""
    fill_col = F.lit(fill).cast("double")
    return F.when(previous.isNull() | (previous == 0), fill_col).otherwise(
        current.cast("double") / previous.cast("double") - F.lit(1.0)
    )
