"""Logged conversations reduced to the longest ones and rendered as training text.

A chat service logs a conversation anew after each turn, so most logs are a beginning of
a longer one. A rolling hash of each conversation's turns identifies every beginning; an
anti-join then drops the conversations that are a beginning of another, and of equal
ones all but the smallest id. What remains is rendered turn by turn.

Turns are ordered by number, then role and text; turns that repeat one exactly count
once. A null role is rendered as ``unknown`` and a null text as nothing. Rows without a
conversation id are left out. Markers of the template inside a text or role are broken up and
line breaks in a role become spaces, so that neither can pose as a turn. Only the four named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def numbered_turns(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Distinct turns with ``place`` (from 1) and two rolling hashes of all turns up to there.

    A turn's hash includes its place, so the exclusive-or of all hashes so far tells
    sequences apart; two of them with different seeds give 128 bits.
    """
    named = conversations.select(
        F.col(conv).alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("unknown")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = named.where("conv is not null").distinct().withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rolling(seed: str) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(so_far)

    return placed.withColumns({"hash": rolling("first"), "check": rolling("second")})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv``, ``n_turns`` and ``n_copies`` (equal logs) of each conversation that begins no longer one."""
    length = Window.partitionBy("conv")
    known = turns.select("conv", "place", "hash", "check", F.max("place").over(length).alias("n_turns"))
    same = ["place", "hash", "check"]
    whole = known.where("place = n_turns").groupBy(*same).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_copies"))
    beginnings = known.where("place < n_turns").select(*same).distinct()
    return whole.join(beginnings, same, "left_anti").select("conv", F.col("place").alias("n_turns"), "n_copies")


def render(turns: DataFrame) -> DataFrame:
    """``conv`` and its turns as one ``chat`` text."""

    def safe(part: str) -> Column:
        return F.replace(F.replace(part, F.lit(TURN_START), F.lit("<im_start>")), F.lit(TURN_END), F.lit("<im_end>"))

    role = F.regexp_replace(safe("role"), r"[\r\n]+", " ")
    line = F.concat(F.lit(TURN_START), role, F.lit("\n"), safe("text"), F.lit(TURN_END + "\n"))
    in_order = F.sort_array(F.collect_list(F.struct("place", line.alias("line"))))
    return turns.groupBy("conv").agg(F.array_join(F.transform(in_order, lambda t: t["line"]), "").alias("chat"))


def format_conversations(conversations: DataFrame, **columns: str) -> DataFrame:
    """``conv``, ``n_turns``, ``n_copies`` and ``chat`` of each maximal conversation."""
    turns = numbered_turns(conversations, **columns)
    kept = maximal_conversations(turns)
    texts = render(turns.join(kept.select("conv"), "conv", "left_semi"))
    return kept.join(texts, "conv").select("conv", "n_turns", "n_copies", "chat")
