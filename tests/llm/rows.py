"""Rows that the tests build. All texts, turns and urls are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, words int, size int, document string, lines int, score int"


def sentence(seed: int, n: int = 60) -> str:
    """``n`` invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3)) for _ in range(n))


def documents(spark, rows: list[tuple]):
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with further columns of clashing names."""
    full = [(*r, *("en", "a")[len(r) - 2 :], 1, 2, "x", 3, 4) if len(r) == 2 else (*r, 1, 2, "x", 3, 4) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


#: Null, empty and blank texts, one word, a very long text, repeated rows and a row without an id.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, sentence(5, 30_000)), (6, sentence(6)), (6, sentence(6)),
    (None, sentence(7)), (8, "line one\n\nline one\n"), (9, "Été \U0001f600 <|x|> \\ $&"),
]
