import heapq
import itertools
import re

from ledgerline.llm import conversation_repair
from tests.llm.rows import sentence

SCHEMA = "conv_id long, turn long, role string, text string, cost int, rows int, audit string"
LEGAL = re.compile("(s?(ua)+)?")


def _conversations(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)


def _cheapest(signature):
    """Least cost, then least audit, over all edit sequences in the order of their cost."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, place, roles = heapq.heappop(queue)
        if place == len(signature) and LEGAL.fullmatch(roles):
            return cost, audit
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        if len(roles) <= len(signature) + 2:
            for role in "ua":
                heapq.heappush(queue, (cost + 2, audit + "I", place, roles + role))
        if place < len(signature):
            row = signature[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, roles))
            if row != "x":
                stays = cost + row.isupper()
                heapq.heappush(queue, (stays, audit + "K", place + 1, roles + row.lower()))
                for role in "ua":
                    heapq.heappush(queue, (stays + 2, audit + "R", place + 1, roles + role))


def test_repairs_equal_a_search_of_all_edits():
    signatures = ["".join(s) for n in range(5) for s in itertools.product("xsuaoUA", repeat=n)][::7] + ["suaUxaauSo", "aauuxsA"]
    import pyarrow as pa

    endings = sorted(s[::-1] for s in signatures)
    batches = [pa.RecordBatch.from_pydict({"conv_id": range(len(part)), "ending": part}) for part in (endings[:50], endings[50:])]
    got = [row for batch in conversation_repair._cheapest(iter(batches)) for row in batch.to_pylist()]
    assert len(got) == len(endings) > 300
    for ending, row in zip(endings, got):
        assert (row["cost"], row["audit"]) == _cheapest(ending[::-1]), ending[::-1]


def test_repaired_turns(spark):
    # Made-up turns with one fault of each kind.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi"),
        (1, 5, "assistant", "\n"), (2, 0, "assistant", "Yes."), (3, 3, "user", "One."), (3, 1, "user", "Two."), (4, 0, "user", ""),
    ]
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(_conversations(spark, rows)).collect()}
    assert got[1].asDict(recursive=True) == {
        "conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 7, "audit": "KKDKD",
        "repaired": [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hello?"}, {"role": "assistant", "text": "Hi"}],
    }
    assert (got[2].audit, got[2].cost, got[2].repaired) == ("IK", 2, [("user", ""), ("assistant", "Yes.")])
    assert (got[3].gaps, got[3].audit, got[3].repaired) == (1, "KR", [("user", "Two."), ("assistant", "One.")])
    assert (got[4].blank, got[4].audit, got[4].repaired) == (1, "D", [])


def test_odd_rows(spark):
    long = sentence(1, 30_000) + "."
    rows = [
        (1, None, "user", "First."), (1, None, None, None), (1, 4, "assistant", long), (2, None, "tool", "Done."), (None, 1, "user", "Lost."),
        *[(3, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for t in range(3000)],
    ]
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(_conversations(spark, rows)).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].gaps, got[1].blank, got[1].audit, got[1].repaired) == (0, 1, "DKK", [("user", "First."), ("assistant", long)])
    assert (got[2].gaps, got[2].illegal, got[2].cost, got[2].audit) == (0, 0, 3, "D")
    assert (got[3].cost, got[3].audit) == (0, "K" * 3000)
    assert conversation_repair.repair_conversations(_conversations(spark, [])).count() == 0
