import zlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, sharding
from tests.llm.rows import ODD, documents, sentence


def test_targets_respect_weights_and_caps():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.target_sizes([10, 1000, 1000], [5, 2, 1]) == pytest.approx([30, 1320, 660])
    assert mixing.target_sizes([0, 10], [5, 2]) == pytest.approx([0, 10]) and mixing.target_sizes([], []) == []


def test_sources_come_near_their_targets(spark, monkeypatch):
    rows = [(i, sentence(i, 1 + i * 7 % 90), "en", ["a", "b", "é", None][i % 4]) for i in range(800)]
    runs = []
    for block in (mixing.BLOCK_ROWS, 40):
        monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
        mix = mixing.mix_sources(documents(spark, rows)).collect()
        taken = {}
        for r in mix:
            assert 0 <= r.copies <= 3
            source = r.doc_id % 4, r.target
            taken[source] = taken.get(source, 0) + r.copies * r.size
        assert len(mix) == 800 and all(abs(t - words) <= 0.01 * t for (_, t), words in taken.items())
        runs.append(sorted(mix))
    again = mixing.mix_sources(documents(spark, rows).repartition(5)).collect()
    assert sorted(again) == runs[1]


def test_mixed_documents_are_repeated(spark):
    rows = [(i, "a b c", "en", "a" if i < 2 else "b") for i in range(42)]
    counts = mixing.mixed_documents(documents(spark, rows)).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in counts} == {"a": 6, "b": 36}
    assert mixing.mix_sources(documents(spark, ODD)).count() == len(ODD)
    assert mixing.mixed_documents(documents(spark, [])).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "same text of a large group" if i % 3 else sentence(i, i % 200)) for i in range(3000)]
    got = sharding.assign_shards(documents(spark, rows), n_shards=8).collect()
    by_shard = {}
    texts = dict(rows)
    for r in got:
        assert r.size == len(texts[r.doc_id].encode()) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        by_shard.setdefault(r.shard, []).append(r)
    mean = sum(r.size for r in got) / 8
    assert len(got) == 3000 and sorted(by_shard) == list(range(8))
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size for r in members) - mean) < 0.02 * mean + 1600


def test_sharding_odd_rows(spark):
    assert sharding.assign_shards(documents(spark, ODD)).count() == len(ODD)
    assert sharding.assign_shards(documents(spark, [])).count() == 0
    rows = documents(spark, ODD).withColumn("shard", F.lit("old"))
    placed = sharding.with_shard(rows)
    assert placed.columns == rows.columns and placed.filter("shard BETWEEN 0 AND 39").count() == len(ODD)
    assert sharding.with_shard(documents(spark, [])).count() == 0
