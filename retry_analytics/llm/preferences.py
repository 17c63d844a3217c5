"""Turns pairs of preferred and rejected conversations into training rows with one shared prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    """One row per pair and turn number with all that was said in that turn, in a fixed order."""
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        conversations.select("pair_id", F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"), said.alias("said"))
        .distinct().groupBy("pair_id", "turn").agg(F.sort_array(F.collect_list("said")).alias(side))
    )


def _head(said: Column) -> Column:
    return F.concat(F.lit(OPEN), said["role"], F.lit("\n"))


def _body(said: Column) -> Column:
    """The text and its end mark; marks inside the text are broken, so that they cannot end a turn."""
    return F.concat(F.replace(said["text"], F.lit("<|im_"), F.lit("<| im_")), F.lit(CLOSE))


def preference_rows(chosen: DataFrame, rejected: DataFrame, turns_per_row: int = 256) -> DataFrame:
    """Render the turns both conversations start with as a prompt, and what follows as two masked completions.

    Both tables have ``pair_id``, ``turn``, ``role`` and ``text``. Returns
    ``pair_id``, ``part``, ``prompt``, ``chosen``, ``rejected`` and the masks
    ``chosen_loss`` and ``rejected_loss``: the character spans [start, end) of
    the completion that a model is to learn, which are the assistant's texts
    with their end marks.

    Turns are compared by number, role and text; the prompt ends before the
    first turn that differs or that one side lacks. A pair has one row for each
    ``turns_per_row`` turn numbers, so nearly always one; the parts of a longer
    one, put together in order, are the whole, and no task has to hold it.

    Null roles and texts count as empty, and turns without a number come last.
    A repeated row counts once. Two equal conversations give empty completions,
    and a pair that only one table has gives an empty prompt.
    """
    both = _turns(chosen, "chosen").join(_turns(rejected, "rejected"), ["pair_id", "turn"], "full")
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    parting = both.where(differs).groupBy("pair_id").agg(F.min("turn").alias("parting"))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    marked = both.join(parting, "pair_id", "left").select(
        "pair_id", F.floor(F.col("turn") / turns_per_row).alias("part"), "turn",
        F.when(shared, F.col("chosen")).alias("prompt"),
        *(F.when(~shared, F.col(side)).alias(side) for side in ("chosen", "rejected")),
    )
    sides = ("prompt", "chosen", "rejected")

    def in_order(side: str) -> Column:
        turns = F.sort_array(F.collect_list(F.when(F.col(side).isNotNull(), F.struct("turn", F.col(side).alias("said")))))
        return F.flatten(F.transform(turns, lambda turn: turn["said"])).alias(side)

    gathered = marked.groupBy("pair_id", "part").agg(*map(in_order, sides))

    def text(side: str) -> Column:
        return F.array_join(F.transform(side, lambda x: F.concat(_head(x), _body(x), F.lit("\n"))), "")

    def spans(side: str) -> Column:
        """Walk over the turns with the length so far and add a span for each of the assistant's."""
        none = F.array().cast("array<struct<start:int,end:int>>")

        def step(state: Column, said: Column) -> Column:
            start = state["at"] + F.length(_head(said))
            end = start + F.length(_body(said))
            span = F.array(F.struct(start.alias("start"), end.alias("end")))
            grown = F.when(said["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
            return F.struct((end + 1).alias("at"), grown.alias("spans"))

        return F.aggregate(side, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    return gathered.select(
        "pair_id", "part", *(text(s).alias(s) for s in sides), *(spans(s).alias(f"{s}_loss") for s in sides[1:])
    )
