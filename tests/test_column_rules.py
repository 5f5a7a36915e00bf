"""Column rules checked on many generated values in one Spark job each."""

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions.dates import parse_invoice_date
from ledgerline.functions.numbers import parse_number, report_round
from ledgerline.functions.text import strip_ws

SETTINGS = settings(max_examples=5, deadline=None)


@SETTINGS
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=400))
def test_report_rounding_matches_numpy(spark, thousandths):
    values = [t / 1000 for t in thousandths]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(report_round("x", 2)).collect()]
    want = [float(np.round(v, 2)) + 0.0 for v in values]
    assert got == want
    assert all(math.copysign(1.0, g) == 1.0 for g in got if g == 0)


NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
TEXT = st.one_of(
    st.from_regex(NUMBER, fullmatch=True),
    st.sampled_from(["", " ", "n/a", "1,25", "--2", "1O", "12.", ".5", "1e3", "+", "0x10", " 3", "3 "]),
    st.text(alphabet="0123456789.-+, e", max_size=6),
)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=300))
def test_number_parsing_accepts_only_plain_decimals(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    want = [float(t) if NUMBER.fullmatch(t) else None for t in texts]
    assert got == want


@SETTINGS
@given(st.lists(st.text(alphabet=" \t\n\r\x0b\x0c\x1c\xa0 　ab é", max_size=8), min_size=1, max_size=300))
def test_strip_matches_python_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip_ws("t")).collect()] == [t.strip() for t in texts]


def test_invoice_dates_need_a_year_a_day_and_a_time_that_exist(spark):
    good = ["2024-02-29 00:00:00", "0001-01-01 23:59:59"]
    bad = ["2023-02-29 00:00:00", "0000-01-01 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:60:00", "2024-01-01 00:00:00\n", "2024-01-01"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r[0] for r in df.select(parse_invoice_date("t").cast("string")).collect()]
    assert got == [t[:10] for t in good] + [None] * len(bad)
