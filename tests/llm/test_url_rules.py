"""Mined url rules equal those of a search through all token combinations."""

import itertools
import random
from collections import defaultdict

from ledgerline.llm import url_filter

SUPPORT, CONFIDENCE, SITES = 0.05, 0.8, 3


def _plain_verdict(tokens, rows):
    """The verdict of the surest combination of ``tokens``; ``rows`` are (site, tokens, verdict)."""
    fitting = []
    for size in range(1, len(tokens) + 1):
        for combination in itertools.combinations(sorted(tokens), size):
            having = [r for r in rows if set(combination) <= set(r[1])]
            for verdict in ("allow", "block"):
                agreeing = sum(r[2] == verdict for r in having)
                votes = defaultdict(list)
                for site, _, found in having:
                    votes[site].append(found == verdict)
                if agreeing and agreeing / len(rows) >= SUPPORT and agreeing / len(having) >= CONFIDENCE and len(votes) >= SITES:
                    mean = sum(sum(v) / len(v) for v in votes.values()) / len(votes)
                    if mean >= CONFIDENCE - 1e-12:
                        fitting.append((round(mean, 9), size, verdict))
    return max(fitting)[2] if fitting else None


def test_mined_rules_equal_a_search_of_all_combinations(spark):
    draw = random.Random(2)
    rows = set()
    for _ in range(120):
        tokens = tuple(sorted(draw.sample("abcdefgh", draw.randrange(1, 5))))
        likely = "block" if "a" in tokens or {"b", "c"} <= set(tokens) else "allow"
        rows.add((f"s{draw.randrange(6)}", tokens, likely if draw.random() < 0.95 else "block"))
    labelled = spark.createDataFrame([(s, list(t), v) for s, t, v in rows for _ in range(2)], "site string, tokens array<string>, verdict string")
    rules = url_filter.mine_rules(labelled, SUPPORT, CONFIDENCE, SITES)
    wanted = [list(c) for n in (1, 2, 3, 4) for c in itertools.combinations("abcdefghx", n)]
    sets = spark.createDataFrame([(t,) for t in wanted], "tokens array<string>")
    got = {tuple(r.tokens): r.mined_verdict for r in url_filter.match_rules(sets, rules).collect()}
    expected = {tuple(t): _plain_verdict(t, rows) for t in wanted}
    assert {v for v in expected.values()} == {"allow", "block", None}
    assert got == {t: v for t, v in expected.items() if v}


def test_one_site_decides_nothing_elsewhere(spark):
    # Made-up addresses: one site with thousands of blocked pages, repeated rows and a very long url.
    urls = [f"http://shop{i % 9}.big.com/en/{i}" for i in range(2000)] + ["http://other.org/en/1"] * 3 + ["http://x.org/en/" + "a/" * 50_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, {"big.com/en/": "block"}).orderBy("page_id").collect()
    assert len(got) == len(urls) and [r.verdict for r in got[-4:]] == ["allow"] * 4 and got[0].verdict == "block"
