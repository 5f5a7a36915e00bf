"""The corpus pipeline: from raw documents to shards for training.

Each stage takes (spark, docs, data_dir) and returns what it keeps. A stage's result is written before the next
one reads it, and a run that was stopped is continued after its last finished stage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, mixing, near_duplicates, quality_model, sharding
from ledgerline.llm.staging import run_stages
from ledgerline.sources.tables import table_path, table_state


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on ``labels``, accepts."""
    model = quality_model.train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_model.accepted_documents(docs, model)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard, 40 of nearly equal bytes."""
    return sharding.with_shard(docs, n_shards=40)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Their results are kept in Spark's warehouse folder, under a name for the input tables as they are now, so a run
    over changed tables starts from the beginning.
    """
    state = [table_state(spark, table_path(data_dir, name)) for name in ("documents", "labels", "benchmark")]
    tag = hashlib.sha1("|".join([data_dir.rstrip("/"), *state]).encode()).hexdigest()[:12]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus-pipeline/{tag}"
    return run_stages(docs, STAGES, root, data_dir)
