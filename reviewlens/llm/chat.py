"""Conversations as training text that can be read back without loss.

A turn reads ``<turn>role``, a new line, its text and ``</turn>``.  Text that
the parser would not give back as it was gets a backslash into its control
strings.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in every control string, also in escaped ones."""
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def render_turn(role: Column, body: Column) -> Column:
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"), body, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of formatted text: an array of ``role`` and ``text``.

    Control strings stand between turns only: every other piece between them
    is a turn, whose role ends at the first line break.
    """
    turns = F.filter(F.split(formatted, "</?turn>"), lambda _, i: i % 2 == 1)
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``:

    * ``formatted``: all turns by ``turn``, ties by role and text; repeated
      rows stay repeated.  Null roles and texts count as empty.
    * ``loss_spans``: where the assistant's texts lie in ``formatted``, as
      ``start`` and ``length`` in characters, and as ``first_byte`` and ``bytes`` in UTF-8
    * ``escaped_turns``: turns whose text needed escaping

    Each turn is rendered as it is, parsed again and compared with its source;
    where they differ, its text is escaped.  An escaped text holds no control
    string and always comes back.  A conversation is one string by nature, so
    a single one must fit in memory.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    back = parse_turns(render_turn(F.col("role"), F.col("text")))
    same = (~F.contains("text", F.lit("turn>"))) | back.eqNullSafe(F.array(F.struct("role", "text")))
    bodies = source.withColumn("same", same).withColumn("body", F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))))
    rendered = bodies.withColumn("rendered", render_turn(F.col("role"), F.col("body")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rendered.select(
        "conv_id", "rendered", "same", F.row_number().over(in_order).alias("number"),
        F.when(F.col("role") == "assistant", F.struct(
            (F.sum(F.length("rendered")).over(so_far) - F.length("body") - len(CLOSE)).alias("start"),
            F.length("body").cast("long").alias("length"),
            (F.sum(F.octet_length("rendered")).over(so_far) - F.octet_length("body") - len(CLOSE)).alias("first_byte"),
            F.octet_length("body").cast("long").alias("bytes"))).alias("span"))
    rows = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("number", "rendered", "span"))).alias("turns"),
        F.count_if(~F.col("same")).alias("escaped_turns"))
    return rows.select("conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
                       F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
                       "escaped_turns")


def masked_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, cut out of ``formatted``, unescaped and joined.

    They are cut by bytes, as finding a character means counting from the start.
    The outer ``transform`` makes the bytes once, not for each span.
    """
    return F.transform(F.array(formatted.cast("binary")), lambda data: F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(data, (s["first_byte"] + 1).cast("int"), s["bytes"].cast("int")).cast("string"))), ""))[0]


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the result:
    number and digest of the turns, length and digest of the text under the loss mask."""
    parsed = format_conversations(turns).withColumn("turns", parse_turns(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = parsed.withColumns({"whole": whole, "learned": masked_text(F.col("formatted"), F.col("loss_spans"))})
    return learned.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2("whole", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped_turns")
