"""Preference pairs for chat models: one shared prompt and two masked completions.

The turns that the chosen and the rejected conversation have in common from the start are rendered
once, as the prompt; what follows in each is its completion. Only the assistant's own words and the
mark that ends them are to be learned, so each completion comes with their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn; the same marks inside a text are spaced out, so that no text can pose as a turn.
START, END = "<|im_start|>", "<|im_end|>"
TURN = "array<struct<turn: bigint, role: string, text: string>>"


def _safe(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    turn = F.struct(F.col("turn").cast("long").alias("turn"), _safe(F.col("role")).alias("role"), _safe(F.col("text")).alias("text"))
    return conversations.where("pair_id IS NOT NULL AND turn IS NOT NULL").select("pair_id", F.lit(side).alias("side"), turn.alias("turn"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END + "\n"))), "")


def _learned(turns: Column) -> Column:
    """Start and end (exclusive), in code points, of what the assistant's turns have to teach."""
    spans = F.array().cast("array<struct<start: int, end: int>>")

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + len(END)
        found = F.concat(so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + 1).alias("at"), F.when(turn["role"] == "assistant", found).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), spans.alias("spans")), add, lambda so_far: so_far["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations, given as tables of pair_id, turn, role and text.

    Returns one row per pair_id found on both sides: prompt, prompt_turns, chosen and rejected (the
    completions), chosen_learned and rejected_learned (spans to compute the loss on). Turns are common
    while both role and text are equal; null roles and texts count as empty. Repeated rows count once, and rows without
    pair_id or turn are left out. Conversations that don't differ have two empty completions.
    """
    turns = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"))
    sides = [F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).cast(TURN).alias(f"_{side}") for side in ("chosen", "rejected")]
    pairs = turns.groupBy("pair_id").agg(*sides).where("size(_chosen) > 0 AND size(_rejected) > 0")
    same = F.zip_with("_chosen", "_rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, False).cast("int")
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("_chosen")))
    prompt = F.slice("_chosen", F.lit(1), F.col("prompt_turns"))
    rest = {side: F.slice(f"_{side}", F.col("prompt_turns") + 1, F.size(f"_{side}")) for side in ("chosen", "rejected")}
    return pairs.select(
        "pair_id", _rendered(prompt).alias("prompt"), "prompt_turns",
        *[_rendered(turns).alias(side) for side, turns in rest.items()],
        *[_learned(turns).alias(f"{side}_learned") for side, turns in rest.items()],
    )
