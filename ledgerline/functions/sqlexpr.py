"""Builders for the DuckDB reference SQL kept beside each query as its test.

They spell the same column rules as the Spark expressions: report rounding,
zero-safe ratios, growth, white-space stripping and landed-number parsing.
"""

from __future__ import annotations

from ledgerline.functions.dates import INVOICE_TS_PATTERN, MONTH_PATTERN
from ledgerline.functions.numbers import NUMBER
from ledgerline.functions.text import WHITESPACE_CODEPOINTS


def rnd(expr: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale} + 0.0)"


def div(num: str, den: str, fill: str = "0.0") -> str:
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN CAST({fill} AS DOUBLE) "
        f"ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"
    )


def growth(cur: str, prev: str, fill: str = "0.0") -> str:
    return (
        f"(CASE WHEN ({prev}) IS NULL OR ({prev}) = 0 THEN CAST({fill} AS DOUBLE) "
        f"ELSE CAST({cur} AS DOUBLE) / CAST({prev} AS DOUBLE) - 1.0 END)"
    )


_WHITESPACE_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS)


def strip(expr: str) -> str:
    return f"trim({expr}, {_WHITESPACE_SQL})"


def number(expr: str, dtype: str = "DOUBLE") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{NUMBER}') THEN TRY_CAST({expr} AS {dtype}) END)"


def invoice_date(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{INVOICE_TS_PATTERN[1:-1]}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d %H:%M:%S') AS DATE) END)"
    )


def month_from_text(expr: str, slashes: bool = False) -> str:
    head = f"substr({expr}, 1, 7)"
    if slashes:
        head = f"(CASE WHEN substr({head}, 5, 1) = '/' THEN substr({head}, 1, 4) || '-' || substr({head}, 6) ELSE {head} END)"
    return f"(CASE WHEN regexp_full_match({head}, '{MONTH_PATTERN[1:-1]}') THEN TRY_CAST({head} || '-01' AS DATE) END)"


def month_start(expr: str) -> str:
    return f"CAST({expr} || '-01' AS DATE)"


def zsum(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)"


def with_ctes(ctes: list[tuple[str, str]], sql: str) -> str:
    """Prefix common table expressions to a query that may have its own WITH clause."""
    head = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes)
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {head},\n{body[4:].lstrip()}"
    return f"WITH {head}\n{body}"
