"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both share at the start are rendered once, as the prompt; what follows is each
side's completion, with the character spans that training may learn from. Everything is
built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _safe(text: Column) -> Column:
    """Turn text in which the template's own marks are broken up, so that no turn can fake another."""
    text = F.coalesce(text, F.lit(""))
    for mark in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "< |")))
    return text


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _safe(t["text"]), F.lit(TURN_END + "\n"))), "")


def _learned(turns: Column) -> Column:
    """Spans [start, end) of the assistant's words and their end mark in the rendered turns; the rest is masked."""
    spans = F.aggregate(
        turns, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(_head(t)) + F.length(_safe(t["text"])) + len(TURN_END) + 1).alias("at"),
            F.when(t["role"] == LEARNED_ROLE, F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(_head(t))).alias("start"),
                (acc["at"] + F.length(_head(t)) + F.length(_safe(t["text"])) + len(TURN_END)).alias("end")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return spans


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``(pair_id, n_shared, prompt, chosen, rejected, chosen_learned, rejected_learned)`` per pair.

    ``pairs`` has pair_id and the arrays chosen and rejected of ``struct<role, text>``. Turns are
    shared while role and text are equal, nulls included. If one side ends within the other, its
    completion is empty; equal conversations give two empty completions and no preference. A
    null conversation counts as empty, a null text as an empty turn, a null role as the user's.
    Other columns are ignored; every row gives one row.
    """
    turns = lambda c: F.coalesce(c, F.array().cast("array<struct<role:string,text:string>>"))
    df = pairs.select("pair_id", turns(F.col("chosen")).alias("a"), turns(F.col("rejected")).alias("b"))
    both = F.least(F.size("a"), F.size("b"))
    equal = F.transform(F.arrays_zip(F.slice("a", 1, both).alias("a"), F.slice("b", 1, both).alias("b")), lambda t: t["a"].eqNullSafe(t["b"]))
    first_difference = F.array_position(equal, F.lit(False)).cast("int")
    df = df.withColumn("n_shared", F.when(first_difference > 0, first_difference - 1).otherwise(both))
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.size(c))
    df = df.select("pair_id", "n_shared", F.slice("a", 1, F.col("n_shared")).alias("shared"), rest("a").alias("a"), rest("b").alias("b"))
    return df.select("pair_id", "n_shared", _rendered(F.col("shared")).alias("prompt"), _rendered(F.col("a")).alias("chosen"),
                     _rendered(F.col("b")).alias("rejected"), _learned(F.col("a")).alias("chosen_learned"), _learned(F.col("b")).alias("rejected_learned"))
