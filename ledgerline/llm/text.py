"""Column expressions on raw text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text as an array; a null or blank text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _SPACE_RUN))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so other letters keep their exact bytes."""
    return F.translate(text, _UPPER, _UPPER.lower())


def lines_with_words(text: Column) -> Column:
    """The lines of a text that hold at least one word."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""
    )


def unit_hash(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns' values only, so reruns draw the same samples."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))
