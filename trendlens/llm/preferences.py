"""Format pairs of a preferred and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once as the prompt. What follows
is rendered for each side, in segments that say whether a model should learn from them:
only what the assistant says counts, not role headers or other speakers' turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order; a turn that is repeated exactly counts once."""
    turn = F.struct("turn", "role", "text")
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias(name)))


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("")), F.lit("\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))


def _segments(turns: Column) -> Column:
    """(text, train) for each header and body; bodies include the mark that ends a turn."""
    def parts(turn):
        header = F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))
        body = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))
        return F.array(F.struct(header.alias("text"), F.lit(False).alias("train")),
                       F.struct(body.alias("text"), F.coalesce(turn["role"] == "assistant", F.lit(False)).alias("train")))
    return F.flatten(F.transform(turns, parts))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations (conv_id, turn, role, text) that have the same conv_id on both sides.

    Returns conv_id, shared_turns, prompt, and ``chosen`` and ``rejected`` as arrays of
    (text, train). Joining the texts of prompt and segments gives the whole conversation. Turns are
    the same when role and text are, nulls included; null text is rendered as empty. Equal
    conversations have empty completions, and so has one that the other continues.
    Conversations without a partner or a conv_id have no row. Other columns are ignored.
    """
    pairs = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id")
    same = F.zip_with("good", "bad", lambda a, b: a.isNotNull() & b.isNotNull()
                      & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first_other = F.array_position(same, F.lit(False))
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size("good")).cast("int")
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    return pairs.withColumn("shared_turns", shared).select(
        "conv_id", "shared_turns",
        F.array_join(F.transform(F.slice("good", F.lit(1), F.col("shared_turns")), _render), "").alias("prompt"),
        _segments(rest("good")).alias("chosen"), _segments(rest("bad")).alias("rejected"))
