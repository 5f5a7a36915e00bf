import random

from ledgerline.llm.repeated_lines import remove_repeated_lines
from tests.llm.rows import ODD, documents, sentence


def _removed(rows, min_words):
    """All runs of lines, from the longest definition: a line goes if any earlier run of enough words holds it."""
    seen, removed = set(), {}
    for doc, text in sorted(rows):
        lines = [(i, line.strip(), len(line.split())) for i, line in enumerate(text.split("\n")) if line.strip()]
        gone = set()
        for b in range(len(lines)):
            runs = [lines[a : b + 1] for a in range(b + 1) if sum(x[2] for x in lines[a : b + 1]) >= min_words]
            keys = [tuple(x[1] for x in run) for run in runs]
            for run, key in zip(runs, keys):
                if key in seen:
                    gone.update(range(run[0][0], run[-1][0] + 1))
            seen.update(keys)
        removed[doc] = sorted(gone)
    return removed


def test_removes_what_all_runs_would(spark):
    draw = random.Random(4)
    lines = [sentence(i, 1 + i % 9) for i in range(12)] + [""]
    rows = [(d, "\n".join(draw.choice(lines) for _ in range(draw.randint(1, 30)))) for d in range(40)]
    rows += [(50, rows[3][1] + "\n" + rows[7][1]), (51, "\n".join([lines[5]] * 30))]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(documents(spark, rows), min_words=12).collect()}
    assert got == _removed(rows, 12)


def test_first_copy_and_short_repeats_stay(spark):
    passage = "\n".join(sentence(i, 20) for i in range(3))
    rows = [(1, "start\n" + passage), (2, passage + "\nend"), (3, sentence(1, 20) + "\nother")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "end", 3: rows[2][1]}


def test_odd_rows(spark):
    got = remove_repeated_lines(documents(spark, ODD)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((i or 0, t or "") for i, t in ODD)
    assert remove_repeated_lines(documents(spark, [])).count() == 0
