import math
import re
from collections import Counter

import pytest

from ledgerline.llm import lexical_search
from tests.llm.rows import ODD, documents, sentence

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {u: u + 32 for u in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(UPPER))


def _plain_search(rows, items, k=20):
    """The same ranking, one document and word after the other."""
    counted = [(i, Counter(_terms(t))) for i, t in rows if _terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    having = Counter(term for _, c in counted for term in c)
    ranked = {}
    for item, text in items:
        scores = []
        for doc_id, counts in counted:
            m = 100 - 25 + (25 * sum(counts.values()) * n) // total
            score = 0
            for term in _terms(text):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * having[term] + 1)))
                score += weight * ((1000000000 * counts[term]) // (1000 * counts[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1):
            ranked[item, rank] = (doc_id, -score)
    return ranked


ROWS = [(i, f"{sentence(i % 50, 5 + i % 40)} common {'rare ' * (i % 7 == 0)} Été{i % 3}") for i in range(300)]
ITEMS = [(i, f"{sentence(i, 12)}, COMMON rare-été1 common") for i in range(90)] + [(100, None), (101, "..."), (102, "unseen")]


@pytest.mark.parametrize("sizes", [{}, {"TILE_WORDS": 7, "TILE_ITEMS": 5, "TILE_DOCUMENTS": 11}, {"SLICE_BYTES": 3000, "_MOST_WEIGHT": 1000}])
def test_ranking_equals_a_plain_search(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(lexical_search, name, size)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = lexical_search.search(documents(spark, ROWS).repartition(5), items).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == _plain_search(ROWS, ITEMS)


def test_odd_rows(spark):
    items = [(None, "word word"), (1, "line été \U0001f600"), (1, "line été \U0001f600"), (2, sentence(6, 9))]
    table = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    got = lexical_search.search(documents(spark, ODD), table).collect()
    assert sorted([(r.item_id, r["rank"], r.doc_id, r.score) for r in got], key=str) == sorted(
        [(i, rank, *found) for (i, rank), found in _plain_search(ODD, items).items()], key=str
    )
    assert lexical_search.search(documents(spark, []), table).count() == 0
    assert lexical_search.search(documents(spark, ODD), table.limit(0)).count() == 0
