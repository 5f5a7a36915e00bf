import os

import pytest

from ledgerline.llm import staging


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, scratch):
    calls, stopping = [], [True]

    def stage(name, factor):
        def apply(_, docs):
            calls.append(name)
            if name == "third" and stopping:
                raise RuntimeError("stopped")
            return docs.selectExpr(f"id * {factor} AS id")

        return name, apply

    stages = [stage("first", 2), stage("second", 3), stage("third", 5)]
    with pytest.raises(RuntimeError, match="stopped"):
        staging.run_stages(spark.range(3), stages, scratch)
    stopping.clear()
    assert sorted(r.id for r in staging.run_stages(spark.range(3), stages, scratch).collect()) == [0, 30, 60]
    assert calls == ["first", "second", "third", "third"]

    again = staging.run_stages(spark.range(4), stages, scratch)
    assert calls[4:] == ["first", "second", "third"] and again.count() == 4
    left = [folder for folder in os.listdir(f"{scratch}/1-first") if not folder.startswith("_")]
    assert left == [], "results that were made and read by one run are deleted"
