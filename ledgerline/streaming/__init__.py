"""Streaming and incremental maintenance of the silver lines and the monthly KPI tables."""

from ledgerline.streaming.clean_lines import start_clean_lines, stream_clean_lines
from ledgerline.streaming.incremental import load_cutoffs, merge_landed_lines, upsert_country_monthly
from ledgerline.streaming.monthly import (
    stream_company_monthly,
    stream_country_monthly,
    stream_customer_monthly_base,
    stream_returns_monthly,
)

__all__ = [
    "start_clean_lines",
    "stream_clean_lines",
    "stream_company_monthly",
    "stream_country_monthly",
    "stream_customer_monthly_base",
    "stream_returns_monthly",
    "merge_landed_lines",
    "upsert_country_monthly",
    "load_cutoffs",
]
