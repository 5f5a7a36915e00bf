"""The daily job gives the tables of one full run, whatever its cut-offs, stops and repeats."""

import os

import pytest

from ledgerline.operators import bronze
from ledgerline.plans import batch, jobs, refresh
from ledgerline.sources import tables
from ledgerline.streaming import incremental
from tests.helpers import _key, _norm
from tests.lines import SHOP_LINES, landed


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def test_loads_stops_and_repeats_give_the_tables_of_one_run(spark, scratch, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    wh = refresh.LoadedWarehouse(spark, folder, os.path.join(scratch, "daily"))
    raw = tables.read_retail_lines(spark, tables.table_path(folder, "retail_lines"))
    early, late = incremental.load_cutoffs(raw, 2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "run_tasks", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh(wh, early)
    refresh.refresh(wh, late)
    refresh.refresh(wh, late)

    found = refresh.refreshed_tables(wh)
    assert len(found) == 19
    for name in ("bronze_enrich", "bronze_profile", "transactions_base", "rejected_lines", "country_kpis", "returns_monthly"):
        assert rows_of(found[name]) == rows_of(getattr(batch, name)(spark, folder)), name


def test_the_landed_text_is_read_once(spark, scratch, monkeypatch):
    """Silver lines come from the bronze lines of the same run, which hold the values read."""
    landed(spark, SHOP_LINES).write.parquet(f"{scratch}/retail_lines.parquet")
    wh = refresh.LoadedWarehouse(spark, scratch, f"{scratch}/daily")
    raw = tables.read_retail_lines(spark, tables.table_path(scratch, "retail_lines"))
    reads, read = [], bronze.typed_lines
    monkeypatch.setattr(bronze, "typed_lines", lambda *args: reads.append(args) or read(*args))
    monkeypatch.setattr(jobs, "run_tasks", lambda *_: None)
    refresh.refresh(wh, incremental.load_cutoffs(raw, 1)[-1])
    assert len(reads) == 1
    assert rows_of(wh.read("silver", "transactions_base")) == rows_of(batch.transactions_base(spark, scratch))
