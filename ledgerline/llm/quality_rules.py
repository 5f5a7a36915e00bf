"""Heuristic quality rules whose thresholds adapt to each language and source.

Measures of every text are summarised in quantile sketches per language and source; merging the sketches
of a language gives the language's own. A document is rejected when a measure lies beyond the outer fence
(three interquartile ranges above the upper quartile) of both, so that a source of unusual but even texts
is kept and a small source is not judged by itself alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.text import lines_with_words, words

WINDOW = 8
#: Measures that adapt, and the least distance of a fence from the upper quartile. It keeps a group whose
#: quartiles are equal, as where most texts have no symbol at all, from rejecting the first text that has one.
#: For repeated words it must stay well below the share that the fixed rule rejects, or the fence has no effect.
MEASURES = {
    "symbols_per_char": 0.05,
    "repeated_lines_per_word": 0.02,
    "repeated_word_share": 0.2,
    "chars_per_word": 2.0,
}


def _repeat_words(documents: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: the words inside windows that occur twice or more in the text."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    starts = F.when(
        F.size("hashes") >= WINDOW, F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1))
    ).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )

    def twice(x: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get("placed", at - 1)["h"])
        return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(F.get("placed", at + 1)["h"] == x["h"], F.lit(False))

    repeated = F.sort_array(F.transform(F.filter("placed", twice), lambda x: x["i"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n")),
    )["n"]
    return (
        documents.withColumn("hashes", hashes)
        .drop("words")
        .withColumn("windows", windows)
        .drop("hashes")
        .withColumn("placed", placed)
        .drop("windows")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("placed")
    )


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts that the fixed rules use, over whole texts."""
    text = F.coalesce("text", F.lit(""))
    lines = lines_with_words(text)
    counted = documents.select(
        "doc_id",
        "lang",
        "source",
        words(text).alias("words"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    sized = counted.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        }
    )
    return _repeat_words(sized)


def fences(measured: DataFrame, accuracy: int = 800) -> DataFrame:
    """The upper fence of each measure for each language and source.

    Fences are rounded up to hundredths, so the sketch's own rounding does not move documents.
    """
    sketches = measured.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(m, accuracy).alias(m) for m in MEASURES]
    )
    languages = sketches.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(m).alias(f"_{m}") for m in MEASURES])

    def fence(sketch: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return F.ceil((high + F.greatest(3 * (high - low), F.lit(least))) * 100) / 100

    return sketches.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        *[F.greatest(fence(m, least), fence(f"_{m}", least)).alias(f"max_{m}") for m, least in MEASURES.items()],
    )


def apply_quality_rules(
    documents: DataFrame, min_words: int = 20, max_repeated_percent: int = 30
) -> DataFrame:
    """Counts of every document, ``base_failed`` (the two fixed rules) and ``kept``.

    A null or blank text has no words and fails. Null languages and sources are groups of their own;
    repeated rows are judged alike; no rows give no rows; further columns are ignored.
    """
    too_repeated = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    measured = staged(
        text_measures(documents).withColumn("base_failed", (F.col("n_words") < min_words) | too_repeated)
    )
    n_words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = {
        "symbols_per_char": F.col("n_symbols") / chars,
        "repeated_lines_per_word": F.col("n_dup_lines") / n_words,
        "repeated_word_share": F.col("n_repeat_words") / n_words,
        "chars_per_word": F.col("word_chars") / n_words,
    }
    measured = measured.withColumns(shares)
    limits = fences(measured.filter(~F.col("base_failed")))
    judged = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"max_{m}"))
    return judged.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
    )
