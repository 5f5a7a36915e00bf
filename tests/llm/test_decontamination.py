"""Leaks found through the index equal those of an exhaustive search, however the benchmark is cut into slices."""

import random
import re

import pytest

from ledgerline.llm import decontamination
from tests.llm.rows import documents, sentence

SHARED = sentence(77, 26)


def _grams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def _overlap(part, passage, n):
    grams = _grams(part, min(n, len(part)))
    return sum(g in set(_grams(passage, min(n, len(part)))) for g in grams) / len(grams) if part else 1


def _together(part, passage):
    width = min(len(part) + 1, len(passage))
    windows = [set(passage[i : i + width]) for i in range(len(passage) - width + 1)]
    return max(sum(w in window for w in part) for window in windows) / len(part)


def _plain_leaks(texts, items):
    """(document, item) of every item that enough of a passage holds, by comparing all of them."""
    found = set()
    for item, text in items:
        answer = re.search(r"(?<=[.!?])\s+([^.!?]*[.!?]*\s*)$", text)
        words, n_answer = text.lower().split(), len(answer[1].split()) if answer else 0
        cut = len(words) - max(n_answer, min(10, len(words) // 2))
        question, answer = words[:cut], words[cut:]
        for doc_id, document in texts:
            passages = document.lower().split()
            for start in range(0, len(passages), 64):
                passage = passages[start : start + 128]
                asked = _overlap(question, passage, 5)
                if asked < 0.75 and len(question) < 24:
                    asked = max(asked, _together(question, passage))
                if asked >= 0.75 and _overlap(answer, passage, 1) >= 0.75:
                    found.add((doc_id, item))
    return found


def _made_up():
    """Items that share most of their words, and documents with parts of them, whole, cut or changed."""
    items = [(i, f"{sentence(i, 14)} {SHARED}") for i in range(12)]
    items += [(20 + i, f"{sentence(100 + i, 8 + 3 * i)}. {sentence(200 + i, 4 + i)}.") for i in range(12)]
    draw, texts = random.Random(5), []
    for number, (_, text) in enumerate(items * 6):
        words = text.split()
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = "changed"
        part = words[draw.randrange(12) if number % 2 else 0 :]
        texts.append((number, f"{sentence(900 + number, draw.randrange(150))} {' '.join(part)} {sentence(500 + number, 20)}"))
    return items, texts


def test_leaks_equal_an_exhaustive_search(spark, monkeypatch):
    items, texts = _made_up()
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), documents(spark, texts)
    expected = _plain_leaks(texts, items)
    assert 40 < len(expected) < len(texts) * len(items) / 4
    whole = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(whole) == expected
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 1 + sum(len(t) for _, t in items) // 4)
    sliced = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(sliced) == expected
    assert all(sliced[k].score == pytest.approx(whole[k].score) for k in expected)


def test_an_item_is_found_without_its_rarest_words(spark):
    items = [(i, f"{sentence(i, 14)} {SHARED}") for i in range(12)]
    docs = documents(spark, [(1, " ".join(items[3][1].split()[6:]))])
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [r.item_id for r in found] == [3]
