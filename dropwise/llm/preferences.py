"""Training examples from pairs of conversations of which one was preferred.

The turns that both conversations share at their start become the prompt, rendered once. What
follows becomes two completions, each cut into segments that are trained on or masked out.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _segments(turns: Column) -> Column:
    """Text segments of turns with ``train``, true for what the trained role says and its end mark."""
    def render(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("train")),
                       F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), (turn["role"] == TRAINED_ROLE).alias("train")))
    return F.flatten(F.transform(turns, render))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_preferences(turns: DataFrame) -> DataFrame:
    """One example for each pair in ``turns`` (pair_id, preferred, turn, role, text).

    ``preferred`` tells the chosen from the rejected conversation. Returns pair_id, prompt,
    shared_turns, and chosen and rejected, each an array of segments (text, train) that joined
    together continue the prompt. Turns are ordered by ``turn``; of turns repeated under one
    number the least (role, text) counts. Null roles read as "user" and null texts as empty. If
    one conversation begins with the whole other one, or is missing, the shorter completion is
    empty. Each example is one row, so a conversation has to fit into a task."""
    turn = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    single = turns.groupBy("pair_id", "preferred", "turn").agg(F.min(turn).alias("said"))
    side = lambda preferred: F.transform(
        F.array_sort(F.collect_list(F.when(F.col("preferred") == preferred, F.struct("turn", "said")))), lambda t: t["said"])
    pairs = single.groupBy("pair_id").agg(side(True).alias("_chosen"), side(False).alias("_rejected"))
    same = F.zip_with("_chosen", "_rejected", lambda a, b: F.coalesce(a == b, F.lit(False)))
    shared = F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")
    rest = lambda column: F.slice(column, F.col("shared_turns") + 1, F.size(column))
    return (pairs.withColumn("shared_turns", shared)
            .select("pair_id", _text(_segments(F.slice("_chosen", 1, F.col("shared_turns")))).alias("prompt"), "shared_turns",
                    _segments(rest("_chosen")).alias("chosen"), _segments(rest("_rejected")).alias("rejected")))
