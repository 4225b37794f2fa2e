"""Rendering logged conversations as training text.

A chat service logs a conversation anew after every turn, so most logged conversations only begin
a longer one. A rolling hash over the turns gives every beginning of every conversation a hash. A
conversation whose hash is that of another's beginning is left out before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.rows import stored

ROLE_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _numbered(turns: DataFrame) -> DataFrame:
    """The turns of each conversation, numbered in order; a turn logged twice counts once."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "content")
    content = F.xxhash64(F.lit(1), "role", F.col("role").isNull(), "text", F.col("text").isNull())
    same = F.struct("turn", "role", "content").eqNullSafe(F.lag(F.struct("turn", "role", "content")).over(order))
    return (
        turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text", content.alias("content"))
        .withColumn("is_repeat", same).where("NOT is_repeat")
        .withColumn("position", F.row_number().over(order))
    )


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, position, high, low, is_last``: a 128-bit hash of each conversation's beginning up
    to each of its turns. Each turn adds the hash of its position, role and text by exclusive or,
    so the hash rolls along a sorted conversation of any length."""
    order = Window.partitionBy("conv_id").orderBy("position")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = ["position", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    return _numbered(turns).select(
        "conv_id", "position",
        F.bit_xor(F.xxhash64(F.lit("high"), *turn)).over(so_far).alias("high"),
        F.bit_xor(F.xxhash64(F.lit("low"), *turn)).over(so_far).alias("low"),
        F.lead("position").over(order).isNull().alias("is_last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that begin no longer one; of equal ones the smallest id."""
    hashes = stored(prefix_hashes(turns), "prefix-hashes")
    key = ["position", "high", "low"]
    whole = hashes.where("is_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    begun = hashes.where("NOT is_last").select(*key).distinct()
    return whole.join(begun, key, "left_anti").select("conv_id")


def rendered_turn(role: Column, text: Column) -> Column:
    return F.concat(
        F.lit(ROLE_START), F.coalesce(role, F.lit("unknown")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit(TURN_END + "\n")
    )


def chat_texts(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text`` of every maximal conversation in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``. Turns follow their number, those without one last,
    equal numbers by role. A missing role is ``unknown`` and a missing text is empty. Turns without
    a conversation id belong to no conversation and are left out.
    """
    parts = _numbered(turns.join(maximal_conversations(turns), "conv_id", "left_semi"))
    listed = F.array_sort(F.collect_list(F.struct("position", rendered_turn(F.col("role"), F.col("text")).alias("text"))))
    return parts.groupBy("conv_id").agg(F.count("*").alias("n_turns"), listed.alias("parts")).select(
        "conv_id", "n_turns", F.array_join("parts.text", "").alias("text")
    )
