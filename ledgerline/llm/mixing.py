"""Mixing sources to target weights by balanced (cube) sampling.

Each source gets a target number of words. A document is taken a whole number of times, plus once more with
the probability that is left over. The cube method decides these last draws: in its flight phase the
probabilities of three documents at a time move along the direction that keeps both their sum and their
word total, until one of them is 0 or 1. At most two documents of a block stay undecided. They meet those of
other blocks in the next level. The landing then decides the last few of a source at once, by the choice that
comes nearest to its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.text import unit_hash, words

#: Documents of one source that are decided together, and blocks whose remainders meet in the next level.
BLOCK_ROWS, BLOCKS_TOGETHER = 20_000, 5_000
#: Documents of a source that the landing decides at once, besides the two that the flight leaves.
LANDING = 12
_EPS = 1e-9


def target_sizes(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Split ``sum(sizes)`` by weight; what exceeds ``most`` times a source's own size goes to the others."""
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else share * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def _landed(chances: list[float], sizes: list[float]) -> tuple[int, ...]:
    """The choice of documents whose words come nearest to the expected number, then their count."""
    p, size = np.array(chances), np.array(sizes)
    choices = (np.arange(1 << len(p))[:, None] >> np.arange(len(p))) & 1
    words_off, count_off = np.abs((choices - p) @ size), np.abs((choices - p).sum(axis=1))
    return tuple(int(x) for x in choices[np.lexsort((count_off, words_off.round(6)))[0]])


def balance(chances: list[float], sizes: list[float], draws: list[float], land: bool) -> list[float]:
    """Decide chances to 0 or 1, keeping their sum and the expected size.

    Up to two stay undecided. With ``land``, these and ``LANDING`` documents held back, of evenly spread
    sizes if the rows are in order of size, are decided together, so that nothing stays open.
    """
    p, active = list(chances), []
    undecided = [k for k, c in enumerate(p) if _EPS < c < 1 - _EPS]
    held = set(undecided[:: max(1, -(-len(undecided) // LANDING))]) if land else set()
    for k in range(len(p)):
        if not _EPS < p[k] < 1 - _EPS:
            p[k] = round(p[k])
            continue
        if k in held:
            continue
        active.append(k)
        if len(active) < 3:
            continue
        a, b, c = active
        move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / v if v > 0 else -p[i] / v for i, v in zip(active, move) if v)
        down = min(p[i] / v if v > 0 else (p[i] - 1) / v for i, v in zip(active, move) if v)
        step = up if draws[k] * (up + down) < down else -down
        for i, v in zip(active, move):
            p[i] += step * v
        for i in active:
            if not _EPS < p[i] < 1 - _EPS:
                p[i] = round(p[i])
        active = [i for i in active if 0 < p[i] < 1]
    if land:
        last = sorted({*active, *held})
        for i, taken in zip(last, _landed([p[i] for i in last], [sizes[i] for i in last]) if last else ()):
            p[i] = taken
    return p


def _decided(land: bool):
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw", "doc_id"], ascending=False, ignore_index=True)
        rows["chance"] = balance(rows["chance"].tolist(), rows["size"].tolist(), rows["draw"].tolist(), land)
        return rows

    return decide


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """How often each document is taken: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes are words. Sources in code-point order, null last, get ``weights`` in turn and share the size of
    all documents; none exceeds ``most`` times its own size. Documents without words have size 0 and are
    taken like the others of their source. Repeated rows are decided one by one. Draws depend on doc_id
    only, so reruns agree. No rows give no rows; other columns are ignored. One row per source comes to the driver, so
    ``source`` must name collections, not single documents.
    """
    spark = documents.sparkSession
    sizes = staged(documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = target_sizes([r.size for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    plan = spark.createDataFrame(
        [
            (i, r.source, r.size, t, t / r.size if r.size else 0.0, -(-r.rows // BLOCK_ROWS))
            for i, (r, t) in enumerate(zip(totals, targets))
        ],
        "rank int, source string, source_size long, target double, times double, blocks long",
    )
    rows = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "doc_id",
        "size",
        "rank",
        "source_size",
        "target",
        F.floor("times").alias("whole"),
        (F.col("times") - F.floor("times")).alias("chance"),
        unit_hash(F.lit("mix"), "doc_id").alias("draw"),
        F.pmod(F.xxhash64(F.lit("block"), "doc_id"), "blocks").alias("block"),
    )
    done, most_blocks = None, max((-(-r.rows // BLOCK_ROWS) for r in totals), default=1)
    while True:
        last = most_blocks == 1
        level = rows.groupBy("rank", "block").applyInPandas(_decided(land=last), rows.schema)
        level = level if last else staged(level)
        settled = level if last else level.filter(F.col("chance").isin(0.0, 1.0))
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        rows = level.filter(~F.col("chance").isin(0.0, 1.0)).withColumn(
            "block", F.floor(F.col("block") / BLOCKS_TOGETHER)
        )
        most_blocks = -(-most_blocks // BLOCKS_TOGETHER)
    return done.select(
        "doc_id", "size", "source_size", "target", (F.col("whole") + F.round("chance").cast("long")).alias("copies")
    )


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it; rows that share a doc_id share the highest count."""
    copies = mix_sources(documents, weights, most).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    rows = documents.select(F.struct("*").alias("document"))
    taken = rows.join(copies.filter("_copies > 0"), rows["document.doc_id"].eqNullSafe(copies["doc_id"]))
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("document.*")
