"""Column expressions shared by all operators: parsing, rounding, ratios, months."""

from ledgerline.functions.numbers import parse_number, report_round, ratio, to_double
from ledgerline.functions.text import strip_ws
from ledgerline.functions.dates import parse_invoice_date, month_label, month_start, month_from_text

__all__ = [
    "parse_number",
    "report_round",
    "ratio",
    "to_double",
    "strip_ws",
    "parse_invoice_date",
    "month_label",
    "month_start",
    "month_from_text",
]
