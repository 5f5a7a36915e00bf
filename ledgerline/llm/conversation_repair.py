"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation's signature has one letter per row: its role, or that it must go, and whether it is cut off. Many
conversations share how they end, so the cheapest repair is found from the end. Signatures are sorted by their
reversed text, and each task keeps the automaton path of the last one. A signature reuses the nodes of all
endings it shares with the one before; a node holds, for each state of the turn grammar, the cost to go and the
best next edit. Nodes with the same costs, up to a constant, are one node, so each is computed once.
Only signatures and text digests are needed for this; the texts are shuffled once, to write the repaired turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import SPACES

# States of the turn grammar ``(s?(ua)+)?``: nothing yet, or the role written last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after the next user or assistant turn.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Costs of the edits; a row that is cut off and stays costs one more.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
_NEVER = 1 << 40

# A node: the cost to go of each state above the cheapest, and each state's best edit.
_Node = tuple[tuple[int, ...], tuple[str, ...]]


def _with_inserts(options: list[tuple[int, str]]) -> tuple[int, _Node]:
    """Allow inserted turns before the best other edit of each state, and split off the cheapest cost."""
    for _ in range(3):
        options = [min(option, (options[_NEXT[state]][0] + INSERT, "I")) for state, option in enumerate(options)]
    least = min(cost for cost, _ in options)
    return least, (tuple(cost - least for cost, _ in options), tuple(edit for _, edit in options))


@cache
def _before(symbol: str, costs: tuple[int, ...]) -> tuple[int, _Node]:
    """The node of an ending with one more row in front, from the costs of the ending's node."""
    options = []
    for state in range(4):
        found = [(costs[state] + DELETE, "D")]
        if symbol != "x":
            stays = CUT_OFF if symbol.isupper() else 0
            found.append((costs[_NEXT[state]] + REROLE + stays, "R"))
            if symbol.lower() == "_ua"[_NEXT[state] - 1]:
                found.append((costs[_NEXT[state]] + stays, "K"))
            if symbol.lower() == "s" and state == _START:
                found.append((costs[_SYSTEM] + stays, "K"))
        options.append(min(found))
    return _with_inserts(options)


_END = _with_inserts([(0, ""), (_NEVER, ""), (_NEVER, ""), (0, "")])[1]


def _edits(signature: str, path: list[tuple[int, _Node]]) -> tuple[str, list[dict]]:
    """The audit and the repaired turns of the conversation whose reversed signature is ``signature``.

    A turn has the place of its row, or none if it is inserted, and the role that it gets, or none to keep its own.
    """
    audit, turns, state, left = [], [], _START, len(signature)
    while edit := path[left][1][1][state]:
        audit.append(edit)
        if edit != "D":
            named = edit == "K" and signature[left - 1].lower() == "s"
            state = _SYSTEM if named else _NEXT[state]
            row = None if edit == "I" else len(signature) - left
            turns.append({"row": row, "role": None if edit == "K" else _ROLE[state]})
        left -= edit != "I"
    return "".join(audit), turns


def _shared(a: str, b: str) -> int:
    """The length of the common beginning."""
    return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _cheapest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, audit and turns for rows of ``conv_id`` and ``ending`` (a reversed signature) in the order of endings."""
    last, path = "", [(0, _END)]
    answer = (0, *_edits(last, path))
    turn_type = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        answers = []
        for ending in batch.column("ending").to_pylist():
            if ending != last:
                del path[_shared(ending, last) + 1 :]
                for symbol in ending[len(path) - 1 :]:
                    cost, node = _before(symbol, path[-1][1][0])
                    path.append((path[-1][0] + cost, node))
                last = ending
                answer = (path[-1][0] + path[-1][1][0][_START], *_edits(ending, path))
            answers.append(answer)
        costs, audits, turns = zip(*answers) if answers else ((), (), ())
        columns = [batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(turns, turn_type)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "cost", "audit", "turns"])


def _count(values: Column | str, *wanted: str) -> Column:
    return F.size(F.filter(values, lambda value: value.isin(*wanted))).cast("long")


def _signed(rows: DataFrame) -> DataFrame:
    """Each conversation's signature, and how many rows have which fault."""
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    marked = rows.withColumn("repeated", F.row_number().over(seen) > 1)
    fault = F.when(F.col("end") == "", "blank").when(F.col("repeated"), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(symbol)).otherwise(symbol)
    row = F.struct("turn", "role", "digest", "repeated", "fault", initial.alias("initial"), symbol.alias("symbol"))
    grouped = marked.withColumn("fault", fault).groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    turns = F.filter("rows.turn", lambda t: t.isNotNull())
    following = F.slice("rows.initial", F.lit(2), F.size("rows"))
    pairs = F.zip_with(F.slice("rows.initial", F.lit(1), F.size("rows") - 1), following, lambda a, b: F.concat(a, b))
    return grouped.select(
        "conv_id",
        F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns)), F.lit(0)).cast("long").alias("gaps"),
        *[_count("rows.fault", fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        (F.size("rows") - 1 - _count(pairs, "su", "ua", "au")).alias("illegal"),
        F.reverse(F.array_join("rows.symbol", "")).alias("ending"),
    )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Columns: ``gaps`` (turn numbers missing
    between the first and last), ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no final
    ``.``, ``!`` or ``?``) rows by their first fault, ``illegal`` pairs of neighbouring roles, ``cost``, ``audit``
    and ``repaired``, an array of role and text.

    A repaired conversation is empty, or has an optional system turn and then user and assistant in turn. Edits are
    K(eep), R(erole to user or assistant, 2), D(elete, 3; a must for blank and duplicate rows) and I(nsert an empty
    user or assistant turn, 2). A truncated row that stays costs 1. Among the cheapest repairs, the one whose audit
    sorts first is taken.

    A null role or text counts as a single space. Rows without a turn number come first; rows with the same number
    are ordered by role and a digest of their text. A role is known by its first letter, and unknown ones must
    change. Rows without ``conv_id`` belong to no conversation and are left out. Further columns are ignored, and no
    rows give no rows. Texts may be long, but those of one conversation must fit in one row.
    """
    text = F.coalesce("text", F.lit(" "))
    end = F.substring(F.rtrim(text, F.lit(SPACES)), -1, 1)
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("digest"), end.alias("end")
    )
    signed = _signed(rows.drop("text").repartition("conv_id"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    cheapest = (
        signed.select("conv_id", "ending")
        .repartitionByRange("ending", "conv_id")
        .sortWithinPartitions("ending")
        .mapInArrow(_cheapest, f"conv_id {id_type}, cost long, audit string, turns array<struct<row:int,role:string>>")
    )
    texts = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "text"))).alias("rows"))

    def turn(edited: Column) -> Column:
        row = F.get("rows", edited["row"])
        return F.struct(F.coalesce(edited["role"], row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))

    return (
        texts.join(signed.drop("ending"), "conv_id")
        .join(cheapest, "conv_id")
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.transform("turns", turn).alias("repaired"))
    )
