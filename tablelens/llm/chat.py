"""Rebuild conversations from their event logs and format them for training.

A log holds what happened while people talked to an assistant: messages,
streamed pieces of them, edits and regenerated answers. Each conversation's
events are sorted and folded into its final messages, which are rendered
into one text with marked turns. Everything runs as DataFrame expressions.

A user's turn is `[INST]text[/INST]`, an assistant's `text</s>`, and any
other `[TURN]role[SAYS]text[/TURN]`. Where a text itself contains one of
these marks, a backslash after the mark's first character sets it apart; a
mark already set apart gets one more, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARKS = r"(/?s>|/?INST\]|/?TURN\]|SAYS\])"


def escape(text: Column) -> Column:
    """Set marks inside a text apart from those of the template."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARKS}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARKS}", "$1$2$3")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: `conv_id`, `position` from 0, `role` and `text`.

    Events have `conv_id`, `seq`, `kind`, `role`, `text` and `target`. Kind
    `message`, or null, opens a message; `delta` adds text to it; `edit` and
    `regenerate` replace its text, and later deltas add to the new one. The
    last three mean the latest message, or the one whose position `target`
    gives.

    Events of any other kind, such as a reaction, change no text and are ignored.
    Events are taken by `seq`, nulls last, ties by role and text; repeated
    events count each time. Null text is empty, a null role too. Events that
    come before any message, or name one that does not exist, are dropped.
    """
    events = events.where(F.col("kind").isNull() | F.col("kind").isin("message", "delta", "edit", "regenerate"))
    opens = F.coalesce("kind", F.lit("message")) == "message"
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("seq"), "role", "text")
    latest = F.sum(opens.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1
    placed = events.select("conv_id", opens.alias("opens"), (F.coalesce("kind", F.lit("message")) != "delta").alias("restarts"), "role", F.coalesce("text", F.lit("")).alias("text"), F.row_number().over(order).alias("at"), F.when(opens, latest).otherwise(F.coalesce("target", latest)).alias("position"))
    parts = F.array_sort(F.collect_list(F.struct("at", "restarts", "text")))
    folded = placed.groupBy("conv_id", "position").agg(parts.alias("parts"), F.max(F.when(F.col("restarts"), F.col("at"))).alias("since"), F.max(F.when(F.col("opens"), F.struct("at", "role"))).alias("opening"))
    text = F.array_join(F.transform(F.filter("parts", lambda p: p["at"] >= F.col("since")), lambda p: p["text"]), "")
    return folded.where("opening IS NOT NULL").select("conv_id", "position", F.coalesce("opening.role", F.lit("")).alias("role"), text.alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id` and `segments`, an array of `text` and `loss`.

    The segments joined together are the formatted conversation. Those with
    `loss` hold the assistant's words, on which a model is trained; the
    others are context.
    """
    text, role = escape(F.col("m.text")), F.col("m.role")
    context = F.when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]"))).otherwise(F.concat(F.lit("[TURN]"), escape(role), F.lit("[SAYS]"), text, F.lit("[/TURN]")))
    answer = F.array(_segment(text, True), _segment(F.lit("</s>"), False))
    rendered = messages.alias("m").select("conv_id", "position", F.when(role == "assistant", answer).otherwise(F.array(_segment(context, False))).alias("segments"))
    turns = F.array_sort(F.collect_list(F.struct("position", "segments")))
    return rendered.groupBy("conv_id").agg(F.flatten(F.transform(turns, lambda t: t["segments"])).alias("segments"))


def _segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs."""
    pieces = F.filter(F.split(formatted, r"(?<=</s>|\[/INST\]|\[/TURN\])"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        inner = F.regexp_replace(piece, r"^\[(?:INST|TURN)\]|(?:</s>|\[/INST\]|\[/TURN\])$", "")
        other = piece.startswith("[TURN]")
        role = F.when(piece.endswith("</s>"), "assistant").when(other, unescape(F.substring_index(inner, "[SAYS]", 1))).otherwise("user")
        text = F.when(other, F.substring_index(inner, "[SAYS]", -1)).otherwise(inner)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format whole conversations and report, read back from the result, what each holds.

    `turns` has `conv_id`, `turn`, `role` and `text`; every row is a message.
    Returns the number of turns, a digest of their roles and texts, length
    and digest of the trained text, and the length of the formatted one.
    """
    events = turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text", F.lit(None).cast("long").alias("target"))
    formatted = format_conversations(fold_messages(events)).select("conv_id", formatted_text().alias("formatted"), F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])).alias("trained"))
    read = formatted.select("conv_id", "formatted", F.array_join("trained", "").alias("trained"), read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
