"""Rebuild chats from event logs and render them for training.

A log holds what happened to each message: it was written, streamed in deltas,
edited or generated again. Folding the events in order gives the final messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|``, so that no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: a backslash becomes ``\\s``, a line feed ``\\n``; then as any text."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, seq, message, kind, role, text) into (conv_id, place, role, text).

    ``message`` names the message an event belongs to. A ``message``, ``edit`` or
    ``regenerate`` event sets its text; ``delta`` events append to it. The role is
    the last one given. Messages keep the order of their first events. Null texts
    and roles are empty; of events with one seq, deltas come last."""
    event = F.struct("seq", (F.col("kind") == "delta").alias("appends"), F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("events"))
    resets = F.transform("events", lambda e, i: F.when(e["appends"], 0).otherwise(i))
    folded = folded.withColumn("since", F.array_max(resets))
    current = F.slice("events", F.col("since") + 1, F.size("events"))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return folded.select(
        "conv_id",
        F.struct(F.col("events")[0]["seq"], "message").alias("place"),
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss): each chat as one text, and the spans to learn from.

    A turn is ``<|im_start|>role``, a line feed, the escaped text, ``<|im_end|>`` and a
    line feed; line feeds in roles are escaped. ``loss`` lists start and end (behind
    the last character) of every assistant text in ``formatted``, in order."""
    messages = final_messages(events)
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    parts = messages.select("conv_id", "place", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turn = F.concat("head", "body", F.lit(END + "\n"))
    earlier = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.length("head")
    placed = parts.withColumn("turn", turn).withColumn("start", begin)
    span = F.struct("start", (F.col("start") + F.length("body")).alias("end"))
    item = F.struct("place", "turn", F.when(F.col("role") == "assistant", span).alias("span"))
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(item)).alias("turns"))
    return chats.select(
        "conv_id",
        F.array_join("turns.turn", "").alias("formatted"),
        F.array_compact(F.col("turns.span")).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = piece.substr(F.length(role) + 2, F.length(piece) - F.length(role) - 2 - len(END))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(formatted.substr(s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format a table of finished turns (conv_id, turn, role, text) and read the output back.

    Returns conv_id, n_turns, turns_sha256 (of each role and text, a line feed after
    both), loss_chars, loss_sha256 (of the text under the loss mask) and
    formatted_chars. Each row is a turn of its own, also if its number repeats."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = rows.select("conv_id", "turn", "role", "text").withColumn("seq", F.row_number().over(order))
    chats = format_chats(turns.select("conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("kind"), "role", "text"))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
