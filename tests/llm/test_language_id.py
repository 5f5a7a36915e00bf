import random

from ledgerline.llm import language_id
from tests.llm.rows import ODD, documents

#: Two invented languages with their own syllables, the second in two kinds of text.
SYLLABLES = {"xa": ["ba", "lo", "mi", "tu"], "xb": ["krz", "sti", "vlo", "ež"], "xb2": ["OUM", "EIT", "VLO", "ŠTI"]}


def _text(kind, seed, n=40):
    draw = random.Random(f"{kind}{seed}")
    return " ".join("".join(draw.choice(SYLLABLES[kind]) for _ in range(3)) for _ in range(n))


def _learned(spark, n=60):
    rows = [(i, _text(kind, i), kind[:2], "s") for i in range(n) for kind in SYLLABLES]
    odd = [(900, None, "xa", "s"), (901, _text("xa", 1), None, "s"), (902, "", "xb", "s"), *[(903, "ba ba", "xa", "s")] * 200]
    return documents(spark, rows + odd)


def test_unseen_texts_get_their_language(spark):
    model = language_id.learn_languages(_learned(spark))
    assert sorted(set(model.languages)) == ["xa", "xb"] and len(model.languages) > 2
    unseen = {i: kind for i, kind in enumerate(list(SYLLABLES) * 30)}
    got = language_id.identify_languages(documents(spark, [(i, _text(k, 1000 + i)) for i, k in unseen.items()]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: k[:2] for i, k in unseen.items()}
    assert all(0 < r.score <= 1 for r in got) and sum(r.rejected for r in got) < 20


def test_foreign_text_is_rejected(spark):
    model = language_id.learn_languages(_learned(spark))
    (foreign,) = language_id.identify_languages(documents(spark, [(1, "wqx jjq xwy qqp " * 20)]), model).collect()
    assert foreign.rejected and foreign.score < 0.2


def test_odd_rows(spark):
    model = language_id.learn_languages(_learned(spark))
    got = language_id.identify_languages(documents(spark, ODD), model).collect()
    assert len(got) == len(ODD)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3}
    assert all(r.score == 0 and r.rejected for r in got if r.lang_pred == "und")
    unlearned = language_id.learn_languages(documents(spark, []))
    assert {r.lang_pred for r in language_id.identify_languages(documents(spark, ODD), unlearned).collect()} == {"und"}
    assert language_id.identify_languages(documents(spark, []), model).count() == 0
