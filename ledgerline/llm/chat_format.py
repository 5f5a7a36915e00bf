"""Chat formatting with a grammar round trip.

A conversation is rendered as::

    <|im_start|>role
    text<|im_end|>

and must be readable by a deterministic parser: split at ``<|im_start|>``, the first line is the role, and
the text runs to the next ``<|``. Each turn is first rendered as it is and parsed again. Where the parser
does not give back the same role and text, the turn is rendered with its control strings escaped. Escaping
puts one more backslash between ``<`` and ``|``, and the parser takes one away, so it is reversible for any
text, also one that already looks escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role is one line: percent signs, line breaks and ``<`` are written as percent codes."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array<struct<role, text>>."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.char_length(role) + 2)
        return F.struct(
            unescape_role(role).alias("role"),
            unescape_text(F.substring_index(body, "<|", 1)).alias("text"),
        )

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def _recovers(rendered: Column, role: Column, text: Column) -> Column:
    turns = parse(rendered)
    return (F.size(turns) == 1) & (turns[0]["role"] == role) & (turns[0]["text"] == text)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``n_turns`` and ``loss_spans``.

    ``loss_spans`` holds the start (from 0) and length, in characters of ``formatted``, of each text said
    by ``trained_role``. Turns follow ``turn`` (null first), then role and text, so repeated turn numbers
    give a stable order. A null role or text is empty; repeated rows are separate turns; a null conv_id is
    a conversation of its own; no rows give no rows. Further columns are ignored. A conversation becomes
    one string, so it has to fit in one value.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    role, text = F.col("role"), F.col("text")
    safe_role = F.when(_recovers(_render(role, F.lit("")), role, F.lit("")), role).otherwise(escape_role(role))
    safe_text = F.when(_recovers(_render(F.lit(""), text), F.lit(""), text), text).otherwise(escape_text(text))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rendered = (
        plain.withColumn("head", F.concat(F.lit(START), safe_role, F.lit("\n")))
        .withColumn("body", safe_text)
        .withColumn("chars", F.char_length("head") + F.char_length("body") + len(END))
        .withColumn("end", F.sum(F.col("chars").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.col("chars"))
    )
    part = F.struct(
        "start",
        F.concat("head", "body", F.lit(END)).alias("text"),
        (F.col("start") + F.char_length("head")).alias("from"),
        F.char_length("body").alias("length"),
        (role == trained_role).alias("trained"),
    )
    whole = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return whole.select(
        "conv_id",
        F.array_join(F.col("parts")["text"], "").alias("formatted"),
        F.size("parts").cast("long").alias("n_turns"),
        F.transform(
            F.filter("parts", lambda p: p["trained"]),
            lambda p: F.struct(p["from"].alias("start"), p["length"].alias("length")),
        ).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all taken from ``formatted`` and its loss spans."""
    turns = F.array_join(
        F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    trained = F.array_join(
        F.transform(
            "loss_spans",
            lambda s: unescape_text(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"])),
        ),
        "",
    )
    return formatted.select(
        "conv_id",
        F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
