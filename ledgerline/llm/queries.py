"""The operators over whole tables, with production settings. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    language_id,
    lexical_search,
    licenses,
    mixing,
    near_duplicates,
    quality_model,
    quality_rules,
    repeated_lines,
    sharding,
    url_filter,
)

#: Site rules kept by hand: host, then path prefix.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of 50 or more words that occur earlier."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(documents)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; the held-out fifth shows how well the model generalises."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    model = quality_model.train_quality_model(documents, labels)
    return quality_model.score_documents(documents, model).select(
        "document.doc_id", is_held_out(F.col("document.doc_id")).alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), n_shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named in every document, and their strictest terms."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by fixed and adaptive quality rules."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents")).drop("lang", "source")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate component."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a held-out third shows how well the model generalises."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.learn_languages(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
