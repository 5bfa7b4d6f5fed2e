"""Conversations as marked-up training text, with a mask of what the model is to learn.

Each turn is rendered as ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a
line break, and parsed again at once. Where the parser does not give back the same turn, as
when a text holds a control string, the text is escaped, and the turn then reads back the same.
All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = "struct<role:string,text:string>"


def escape(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Read formatted text back as an array of ``role`` and ``text``.

    A turn runs from one start mark to the next. It is null if its first end mark is not its last
    characters but for the line break.
    """
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part))
        text = F.substring_index(body, END, 1)
        return F.when(body == F.concat(text, F.lit(f"{END}\n")), F.struct(
            F.try_url_decode(role).alias("role"), unescape(text).alias("text")))

    marks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(marks, 2, F.greatest(F.size(marks) - 1, F.lit(0))), turn)


def render(role: Column, text: Column) -> Column:
    """One turn as text. Roles are URL-encoded, which leaves plain names as they are."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(f"{END}\n"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``formatted`` and ``loss_spans``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns stand in
    the order of ``turn`` (null first), then of role and text; repeated rows are repeated turns,
    null roles and texts are empty ones, and rows with a null ``conv_id`` form one conversation.
    ``loss_spans`` gives the start (from 0) and length, in characters of ``formatted``, of the text of
    every assistant turn, without marks.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = parse_turns(render(F.col("role"), F.col("text")))
    same = plain.eqNullSafe(F.array(F.struct("role", "text").cast(TURN)))
    body = F.when(same, F.col("text")).otherwise(escape(F.col("text")))
    shown = turns.withColumn("body", body).withColumn("shown", render(F.col("role"), F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = shown.withColumn("end", F.sum(F.length("shown")).over(order))
    size = F.length("body")
    span = F.struct((F.col("end") - len(END) - 1 - size).alias("start"), size.cast("long").alias("length"))
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "end", "shown", F.when(F.col("role") == "assistant", span).alias("span")))).alias("turns"))
    return grouped.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.shown", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under the mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations read back as: their turns and their masked text."""
    turns = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = conversations.withColumn("_turns", turns).withColumn("_loss", masked_text(F.col("formatted"), F.col("loss_spans")))
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(F.array_join("_turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
