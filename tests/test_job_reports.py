"""Job reports (tables written and their rows) against the reference SQL of the same tables."""

import os

import pytest

from ledgerline.operators import silver
from ledgerline.plans import jobs
from tests.helpers import compare, duck

CASES = {
    "silver_rebuild": jobs.SILVER_REBUILD_SQL,
    "gold_rebuild": jobs.GOLD_REBUILD_SQL,
    "gold_table_summary": jobs.GOLD_TABLE_SUMMARY_SQL,
    "nonfinite_audit": jobs.NONFINITE_AUDIT_SQL,
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    spark.conf.set("ledgerline.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    yield
    spark.conf.unset("ledgerline.warehouse.dir")


@pytest.mark.parametrize("name", list(CASES))
def test_job_report_matches_sql(spark, data_root, warehouse, name):
    folder = os.path.join(data_root, "sf0.001")
    problems = compare(getattr(jobs, name)(spark, folder), duck(folder), silver.with_line_layers(CASES[name]))
    assert not problems, "\n".join(problems)
