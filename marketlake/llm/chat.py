"""Conversations as training text, with a template that can be read back exactly.

    <turn>user
    text of the turn</turn>

A turn's role ends at the line break. A text that holds a marker, or that a
parser would not recover from the result, is escaped, so markers stand only
where turns begin and end. Other texts go in as they are. The whole is then read
again and must give the source back. Everything is built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, BREAK = "<turn>", "</turn>\n", "\n"
TRAINED = "assistant"


def escaped(text: Column) -> Column:
    """Each backslash as \\b and each < as \\l, so no marker is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def restored(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit(BREAK), F.lit("\\n"))


def restored_role(role: Column) -> Column:
    return restored(F.replace(role, F.lit("\\n"), F.lit(BREAK)))


def rendered(role: Column, text: Column) -> Column:
    """A turn, whose role and text are ready for it, between its markers."""
    return F.concat(F.lit(OPEN), role, F.lit(BREAK), text, F.lit(CLOSE))


def raw_turns(formatted: Column) -> Column:
    """The turns between the markers, roles and texts still escaped."""
    parts = F.split(formatted, CLOSE)
    bodies = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.substring(p, F.lit(len(OPEN) + 1), F.length(p)))
    return F.transform(bodies, lambda p: F.struct(
        F.substring_index(p, BREAK, 1).alias("role"), F.substring(p, F.instr(p, BREAK) + 1, F.length(p)).alias("text")))


def parsed(formatted: Column) -> Column:
    """The turns that a formatted conversation holds."""
    return F.transform(raw_turns(formatted), lambda t: F.struct(restored_role(t["role"]).alias("role"), restored(t["text"]).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted and loss_spans.

    ``loss_spans`` is the loss mask: start, from 1, and length of each assistant
    text in the formatted conversation. Turns follow the column turn, nulls
    first; rows that share one follow role and text, and repeated rows stay.
    Null texts and roles are empty. Rows without a conv_id are one conversation.
    Fails if a conversation can't be read back exactly.
    """
    source = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = source.withColumn("safe_role", escaped_role(F.col("role")))
    # The text goes in as it is if it holds no marker and the parser then finds one turn with this text.
    back = raw_turns(rendered(F.col("safe_role"), F.col("text")))
    same = (F.size(back) == 1) & (restored(F.try_element_at(back, F.lit(1))["text"]) == F.col("text"))
    marked = F.contains("text", F.lit(OPEN)) | F.contains("text", F.lit(CLOSE.strip()))
    source = source.withColumn("safe_text", F.when(same & ~marked, F.col("text")).otherwise(escaped(F.col("text"))))
    source = source.withColumn("piece", rendered(F.col("safe_role"), F.col("safe_text")))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + len(OPEN) + F.length("safe_role") + len(BREAK) + 1
    turn = F.struct(start.cast("int").alias("start"), "role", "text", "piece", F.length("safe_text").alias("length"))
    whole = source.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.withColumn("formatted", F.array_join("turns.piece", ""))
    wanted = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    read = F.when(parsed(F.col("formatted")) == wanted, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation can't be read back")))
    trained = F.transform(F.filter("turns", lambda t: t["role"] == TRAINED), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return whole.select("conv_id", read.alias("formatted"), trained.alias("loss_spans"))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as the source has it."""
    return F.array_join(F.transform(spans, lambda s: restored(F.substring(formatted, s["start"], s["length"]))), "")
