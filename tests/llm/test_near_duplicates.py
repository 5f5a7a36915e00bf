import numpy as np

from ledgerline.llm import near_duplicates
from tests.llm.rows import ODD, documents, sentence


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    """The same components by comparing all pairs."""
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def _edited(seed, copy):
    """A text of which every copy has up to six words changed, so that some copies are only linked through others."""
    words = sentence(seed, 150).split()
    draw = np.random.default_rng(1000 * seed + copy)
    for place in draw.integers(0, 150, copy % 7):
        words[place] = f"x{copy}y{place}"
    return " ".join(words)


def test_components_equal_all_pairs(spark, monkeypatch):
    rows = [(100 * s + c, _edited(s, c)) for s in range(4) for c in range(45)]
    rows += [(900 + i, sentence(900 + i, i)) for i in range(9)] + [(990, "A b c"), (991, "a B  c"), (992, "a b c d")]
    expected = _components(rows)
    for block in (near_duplicates.BLOCK_SHINGLES, 2_000):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        got = near_duplicates.near_duplicates(documents(spark, rows)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(60, 50)], "high long, low long")
    got = dict(near_duplicates.union_find(links).collect())
    assert got == {i: 0 for i in range(1, 41)} | {60: 50}


def test_signature_estimates_similarity():
    draw = np.random.default_rng(3)
    shared, *own = (draw.integers(0, 2**63, n).astype(np.uint64) for n in (300, 50, 50))
    both = [np.concatenate((shared, x)) for x in own]
    a, b = near_duplicates.signatures(np.concatenate(both), np.array([0, 350, 700]))
    assert abs((a == b).mean() - 0.75) < 0.15


def test_odd_rows(spark):
    got = near_duplicates.near_duplicates(documents(spark, ODD)).collect()
    assert len(got) == len(ODD) and all(r.kept for r in got)
    assert {r.doc_id: r.n_shingles for r in got}[1] == 0
    kept = near_duplicates.without_near_duplicates(documents(spark, ODD))
    assert kept.count() == len(ODD) - 1 and "words" in kept.columns
    assert near_duplicates.without_near_duplicates(documents(spark, [])).count() == 0


def test_members_that_the_head_does_not_reach_are_linked_too(spark, monkeypatch):
    """Three families share one bucket; each member is linked exactly as when all pairs are compared."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_500)
    rows = [(100 * s + c, _edited(s, c)) for s in (7, 8, 9) for c in range(30)] + [(990 + i, sentence(990 + i, 150)) for i in range(4)]
    texts = documents(spark, rows).select("doc_id", "text")
    members = spark.createDataFrame([(1, i, len(_shingles(t)), 9) for i, t in rows], "bucket long, member long, n_shingles long, blocks int")
    roots = dict(near_duplicates.union_find(near_duplicates._links(texts, members)).collect())
    assert {i: roots.get(i, i) for i, _ in rows} == {i: root for i, (_, root) in _components(rows).items()}
