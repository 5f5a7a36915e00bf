"""Date helpers for landed timestamps and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed invoice times are exactly 'yyyy-MM-dd HH:mm:ss'.
INVOICE_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# The same with a year and a time that exist, so that only the day is left to check.
_VALID_TS = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}$"


def parse_invoice_date(text: Column | str) -> Column:
    """Calendar date of a valid landed timestamp, else null (impossible dates too)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_VALID_TS), F.substring(c, 1, 10).try_cast("date"))


def month_label(d: Column | str) -> Column:
    """'yyyy-MM' of a date; null for a null date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "yyyy-MM")


def month_start(year_month: Column | str) -> Column:
    """First day of a 'yyyy-MM' month label."""
    ym = F.col(year_month) if isinstance(year_month, str) else year_month
    return F.to_date(F.concat(ym, F.lit("-01")))


def month_from_text(text: Column | str, slashes: bool = False) -> Column:
    """First seven characters plus '-01' read as a date; null when unreadable. ``slashes`` accepts 'yyyy/MM' too."""
    c = F.col(text) if isinstance(text, str) else text
    head = F.substring(c, 1, 7)
    if slashes:
        head = F.regexp_replace(head, "^([0-9]{4})/", "$1-")
    return F.when(head.rlike(MONTH_PATTERN), F.concat(head, F.lit("-01")).try_cast("date"))
