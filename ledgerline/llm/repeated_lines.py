"""Removal of runs of lines that occur earlier in the corpus.

A text is a sequence of line identifiers, and each line starts a suffix. Prefix doubling names the first 1,
2, 4, ... 32 lines of every suffix: two suffixes share a name exactly if they share those lines. A run of
any length between is named by its first and last doubled blocks. Suffixes that share a run of at least
``min_words`` words form an interval of the suffix order with that common prefix. All occurrences but the
first are later copies, and together they cover every maximal repeated run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.text import SPACES, words


def _lines(documents: DataFrame) -> DataFrame:
    """Lines that hold words: ``doc``, ``line`` (from 0), ``name`` and ``n_words``."""
    line = F.btrim("content", F.lit(SPACES))
    return (
        documents.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .filter(line != "")
        .select("doc", "line", F.xxhash64(line).alias("name"), F.size(words(line)).cast("long").alias("n_words"))
    )


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest run of ``min_words`` words that starts, and the one that ends, at each line.

    Each line has a word, so no such run has more lines than ``min_words`` and the doubling ends there.
    """
    order = Window.partitionBy("doc").orderBy("line")
    levels = range(min_words.bit_length())
    named = lines.withColumn("end", F.sum("n_words").over(order)).withColumn("start", F.col("end") - F.col("n_words"))
    named = named.withColumnRenamed("name", "from_0")
    for k in levels[1:]:
        later = F.lead(f"from_{k - 1}", 1 << (k - 1)).over(order)
        named = named.withColumn(f"from_{k}", F.when(later.isNotNull(), F.xxhash64(f"from_{k - 1}", later)))
    named = named.withColumns({f"to_{k}": F.lag(f"from_{k}", (1 << k) - 1).over(order) for k in levels})
    ahead = Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_words, 0)

    def run(n_lines: Column, n_words: Column, first: Column, last: Column, names) -> Column:
        name = F.coalesce(*[F.when(n_lines >= (1 << k), F.xxhash64(n_lines, *names(k))) for k in reversed(levels)])
        return F.when(n_words >= min_words, F.struct(name.alias("run"), first.alias("first"), last.alias("last")))

    starting = run(
        F.count("*").over(ahead), F.sum("n_words").over(ahead), F.col("line"), F.last("line").over(ahead),
        lambda k: (F.col(f"from_{k}"), F.last(f"to_{k}").over(ahead)),
    )
    ending = run(
        F.count("*").over(behind), F.sum("n_words").over(behind), F.first("line").over(behind), F.col("line"),
        lambda k: (F.first(f"from_{k}").over(behind), F.col(f"to_{k}")),
    )
    both = named.select("doc", starting.alias("starting"), ending.alias("ending"))
    each = both.select("doc", F.explode(F.array_distinct(F.array("starting", "ending"))).alias("r"))
    return each.filter("r IS NOT NULL").select("doc", "r.*")


def later_copies(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Per document that holds later copies: ``doc`` and ``lines``, the line numbers that they cover.

    Documents are ordered by doc_id, lines by place.
    """
    runs = staged(_runs(_lines(documents), min_words))
    place = F.struct("doc", "first")
    kept = runs.groupBy("run").agg(F.min(place).alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    copies = runs.join(kept, "run").filter(place > F.col("kept"))
    covered = copies.select("doc", F.explode(F.sequence("first", "last")).alias("line"))
    return covered.groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Every document with its text after removal, and ``removed_lines``, the line numbers taken out (from 0).

    The first copy of each run stays. Null and empty texts are returned as they are. Fully repeated rows
    count as one document and are treated alike; no rows give no rows. All columns of the input are kept
    but one called ``removed_lines``, which is replaced.
    """
    copies = later_copies(documents, min_words)
    rows = documents.select(
        F.struct(*[documents[c] for c in documents.columns if c != "removed_lines"]).alias("document"),
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("own"),
    )
    text, lines = F.col("document.text"), F.split("document.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines"))
    shortened = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return rows.join(copies, rows["own"] == copies["doc"], "left").select(
        F.col("document").withField("text", F.when(F.col("lines").isNull(), text).otherwise(shortened)).alias("document"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"),
    ).select("document.*", "removed_lines")
