"""Queries over the stored summaries give the rows of the same queries over the landed lines."""

import os

import pytest

from ledgerline.plans import batch, reports
from tests.helpers import _close, _key, _norm

NAMES = [name for name in vars(reports) if hasattr(batch, name) and callable(getattr(reports, name)) and not name.startswith("_")
         and getattr(reports, name).__module__ == reports.__name__]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    spark.conf.set("ledgerline.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    yield
    spark.conf.unset("ledgerline.warehouse.dir")


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("name", NAMES)
def test_summary_gives_the_rows_of_the_lines(spark, data_root, warehouse, name):
    folder = os.path.join(data_root, "odd")
    got, expected = _rows(getattr(reports, name)(spark, folder)), _rows(getattr(batch, name)(spark, folder))
    assert len(got) == len(expected)
    assert all(_close(a, b, 1e-9) for x, y in zip(got, expected) for a, b in zip(x, y))
