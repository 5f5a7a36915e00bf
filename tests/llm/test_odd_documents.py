"""Rows that filters seldom see: nulls, repeated and very long ones, ties, and tables without rows."""

from ledgerline.llm import licenses, quality_model, quality_rules, url_filter
from tests.llm.rows import ODD, documents, sentence


def test_quality_rules_without_text_language_or_source(spark):
    plain = [(i, sentence(i), "en", "a") for i in range(30)]
    nameless = [(100 + i, sentence(i), None, None) for i in range(30)]
    odd = [(200, None, None, "a"), (201, "", "en", None), (1, sentence(1), "en", "a")]
    got = quality_rules.apply_quality_rules(documents(spark, plain + nameless + odd)).collect()
    assert sorted(r.doc_id for r in got) == sorted(row[0] for row in plain + nameless + odd)
    assert {r.doc_id for r in got if not r.kept} == {200, 201}
    assert {r.doc_id for r in got if r.base_failed} == {200, 201}
    assert quality_rules.apply_quality_rules(documents(spark, ODD)).count() == len(ODD)
    assert quality_rules.apply_quality_rules(documents(spark, [])).count() == 0


def test_quality_model_scores_every_odd_document(spark):
    good = [(i, ". ".join(sentence(10 * i + k, 12) for k in range(4))) for i in range(60)]
    bad = [(100 + i, " ".join(w + "###" for w in sentence(i).split())) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad], "doc_id long, quality int")
    model = quality_model.train_quality_model(documents(spark, good + bad), labels)
    scored = quality_model.score_documents(documents(spark, ODD), model).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert quality_model.score_documents(documents(spark, []), model).count() == 0


def test_licenses_of_no_documents(spark):
    assert licenses.find_licenses(documents(spark, [])).count() == 0


def test_repeated_and_very_long_urls(spark):
    # Made-up addresses. Both rules fit the last one, and the longer wins.
    rules = {"com/": "allow", "example.com/en/": "block"}
    long = "http://example.org/" + "a/" * 50_000
    urls = [(1, long), (1, long), (2, "http://example.com/en/" + "b" * 100_000), (2, None), (3, "http://example.com/en/1")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    got = sorted((r.page_id, len(r.path), r.verdict) for r in url_filter.judge_urls(pages, rules).collect())
    assert got == [(1, 100_001, "allow"), (1, 100_001, "allow"), (2, 0, "allow"), (2, 100_004, "block"), (3, 5, "block")]
