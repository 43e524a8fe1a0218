"""Training examples from pairs of conversations, one preferred to the other.

The turns that both conversations begin with become the prompt, rendered once.  What follows in each
becomes a completion, cut into pieces that say whether a model should learn them: what the assistant
said, and not the headers or the user's turns.  Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
LEARNT_ROLE = "assistant"


def preference_examples(turns: DataFrame) -> DataFrame:
    """One training example per pair.

    ``turns`` has a row for each turn: pair_id, preferred (whether it is of the chosen conversation),
    turn (its place), role, text.  Equal rows count once, and a null role or text as empty.  Where
    turns share a place, role and text decide.  Marks like ``<|end|>`` inside a text lose their
    meaning by a space after ``<``.  If a conversation is missing, or is the beginning of the other,
    its completion is empty.  Rows without a pair_id or preferred belong to no pair.

    Returns pair_id, shared_turns, prompt, and chosen and rejected: arrays of (text, learnt) whose
    texts, joined, are the completion.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = turns.where("pair_id is not null and preferred is not null").groupBy("pair_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("preferred"), turn))).alias("chosen"),
        F.array_sort(F.collect_set(F.when(~F.col("preferred"), turn))).alias("rejected"),
    )
    equal = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)
    ))
    first_other = F.array_position(equal, F.lit(False))
    shared = F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")).cast("int")
    split = sides.withColumn("shared_turns", shared)
    return split.select(
        "pair_id",
        "shared_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), _rendered), "").alias("prompt"),
        *(_completion(side).alias(side) for side in ("chosen", "rejected")),
    )


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit(END))


def _rendered(turn: Column) -> Column:
    return F.concat(_header(turn), _body(turn))


def _completion(side: str) -> Column:
    """The turns of a conversation after the shared ones, as pieces of text."""

    def pieces(turn: Column) -> Column:
        return F.array(
            F.struct(_header(turn).alias("text"), F.lit(False).alias("learnt")),
            F.struct(_body(turn).alias("text"), (turn["role"] == LEARNT_ROLE).alias("learnt")),
        )

    rest = F.slice(side, F.col("shared_turns") + 1, F.size(side))
    return F.flatten(F.transform(rest, pieces))
