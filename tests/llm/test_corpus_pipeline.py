from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, documents, sentence


def test_stages_take_effect(spark, scratch):
    """Good texts, one near copy, one leak and junk go in; all further columns come through."""
    good = [(i, ". ".join(sentence(10 * i + k, 12) for k in range(5)), "en", "ab"[i % 2]) for i in range(150)]
    junk = [(500 + i, " ".join(w + "###" for w in sentence(i).split()), "en", "a") for i in range(50)]
    copy = [(700, good[3][1] + " end", "en", "a")]
    leak = [(800, sentence(1, 12) + ". " + sentence(9999, 30) + ".", "en", "a")]
    odd = [(i and 900 + i, t, None, None) for i, t in ODD]
    documents(spark, good + junk + copy + leak + odd).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 500)) for i, *_ in good + junk]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, sentence(9999, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns + (["shard"] if k == 4 else [])
        assert not ids & {i for i, *_ in junk}
        assert (700 in ids) == (k < 1) and (k < 2 or 800 not in ids) and (k > 2 or {i for i, *_ in good} <= ids)
    assert docs.filter(F.col("shard").isNull()).count() == 0


def test_no_documents_give_no_rows(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
