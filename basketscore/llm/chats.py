"""Logged chats collapsed to their longest versions and rendered as training text.

A chat service logs the whole conversation so far with every answer, so most logged
conversations are the beginning of a longer one. A hash that rolls over the turns names
every beginning. A conversation whose own hash is that of a longer one's beginning is
left out, and what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketscore.llm.tables import stored

_ORDER = ["untimed", "turn", "first", "second"]


def render_turn(turn: Column) -> Column:
    """One turn as text: its role in a marker, then what was said.

    A marker that was part of the text is broken up, so that no text can pose as a turn.
    """
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), text, F.lit("\n"))


def _turns(chats: DataFrame) -> DataFrame:
    """The turns with two hashes of role and text, which also order turns of one number."""
    said = [F.col(c).isNull() for c in ("role", "text")] + [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    return chats.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("untimed"),
        "turn",
        F.xxhash64(F.lit(1), *said).alias("first"),
        F.xxhash64(F.lit(2), *reversed(said)).alias("second"),
        "role",
        "text",
    )


def longest_chats(chats: DataFrame, render=render_turn) -> DataFrame:
    """The conversations that are not the beginning of a longer one, as text.

    ``chats`` has a row per turn: ``conv_id``, ``turn`` (its number), ``role`` and ``text``. Returns
    ``conv_id``, ``turns``, ``copies`` (conversations logged with exactly these turns, of which the
    smallest id stays) and ``text``.

    Repeated rows count once. Different turns with the same number all stay, in a fixed order, and
    turns without a number come last. A missing text is an empty one and a missing role is
    written ``unknown``. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turns = _turns(chats)
    in_order = Window.partitionBy("conv_id").orderBy(*_ORDER)
    numbered = turns.select("conv_id", *_ORDER).distinct().withColumn("length", F.row_number().over(in_order))
    rolling = [F.bit_xor(F.xxhash64("length", h)).over(in_order).alias(h) for h in ("first", "second")]
    total = F.count("*").over(Window.partitionBy("conv_id"))
    beginnings = stored(numbered.select("conv_id", "length", *rolling, total.alias("turns")), "chat-beginnings")

    same = ["length", "first", "second"]
    whole = beginnings.where("length = turns").groupBy(same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    begun = beginnings.where("length < turns").select(same).distinct()
    longest = whole.join(begun, same, "left_anti").select("conv_id", "copies")

    spoken = F.array_sort(F.collect_set(F.struct(*_ORDER, "role", "text")))
    return (
        turns.join(longest, "conv_id")
        .groupBy("conv_id", "copies")
        .agg(spoken.alias("said"))
        .select("conv_id", F.size("said").alias("turns"), "copies", F.array_join(F.transform("said", render), "").alias("text"))
    )
