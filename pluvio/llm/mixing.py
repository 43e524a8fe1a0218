"""Mixing sources to target weights, by a temperature on their shares.

Each source's share of all tokens is raised to an exponent between 1 (as it comes) and 0 (all
sources alike).  The exponent is found by bisection, from a target entropy or from how often a text
may be repeated.  Every source then gets its weight's part of the token budget: whole passes over its
documents, each in a new random order, and the beginning of one more.  The passes are dealt out
evenly over blocks, so that every block holds the sources at their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.rows import row_key, stored

SECTIONS = 16  # parts that a round of bisection cuts the exponent's range into
ROUNDS = 6
SLOT_BITS = 12  # of a rank, by which the order of a source's documents is cut into parts
RANK_BITS = 63
TOKEN = r"[^ \t-\r]+"


def mix_sources(
    docs: DataFrame,
    max_epochs: float = 4.0,
    entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """``docs`` as a training mixture: each row as often as its source's weight asks for.

    Tokens are runs of characters between ASCII white space; ``budget`` is how many to take, by
    default as many as there are.  With ``entropy``, the weights' entropy is that share of the
    highest possible, or as near as an exponent from 0 to 1 comes.  Without, the sources are made as
    alike as they can be with no text taken more than ``max_epochs`` times; a ``budget`` that needs more
    is an error.  The last pass over a
    source stops before the document that would exceed its budget.  A null source is a source like
    others; a text without tokens is never taken; equal rows are taken together.

    Adds epoch (the pass, from 0), block and place: read the blocks in order, and the rows of a
    block by place.  Columns of ``docs`` with these names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("epoch", "block", "place")]
    sizes = stored(
        docs.select("source", _rank().alias("rank"), F.regexp_count("text", F.lit(TOKEN)).alias("tokens"))
        .where("tokens > 0"),
        "mix-sizes",
    )
    sources = stored(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    present = sources.agg(F.sum("tokens")).first()[0]
    total = present or 1
    most = total * max_epochs if entropy is None else math.inf
    if budget is None:
        budget = int(min(total, most))
    elif present and budget > most:
        raise ValueError(f"{budget} tokens are more than {max_epochs} times the {total} that there are")
    plan = stored(_plan(sizes, _weighted(sources, total, budget, max_epochs, entropy)), "mix-plan")

    rows = docs.where(F.col("text").rlike(TOKEN)).select(
        F.struct(*(docs[c] for c in columns)).alias("row"), F.col("source").alias("of"), _rank().alias("rank")
    )
    times = F.col("whole") + (F.col("rank") <= F.col("last_rank")).cast("int")
    taken = rows.join(plan, F.col("of").eqNullSafe(F.col("source"))).where(times > 0)
    taken = taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
    fresh = F.shiftrightunsigned(F.xxhash64("rank", "epoch"), 1) / 2.0**RANK_BITS
    last = F.col("rank") / (F.col("last_rank") + 1.0) * (F.col("epochs") - F.col("whole"))
    progress = (F.col("epoch") + F.when(F.col("epoch") < F.col("whole"), fresh).otherwise(last)) / F.col("epochs")
    blocks = math.ceil(budget / block_tokens)
    return taken.select(
        "row.*",
        "epoch",
        F.least(F.floor(progress * blocks), F.lit(blocks - 1)).alias("block"),
        F.xxhash64("epoch", "rank").alias("place"),
    )


def _rank() -> Column:
    """The place of a document in the random order of its source."""
    return F.shiftrightunsigned(row_key(), 64 - RANK_BITS)


def _weighted(
    sources: DataFrame, total: int, budget: int, max_epochs: float, entropy: float | None
) -> DataFrame:
    """``sources`` with ``epochs``, how often each is read at the exponent that meets the target."""
    share = F.col("tokens") / total

    def measures(exponent: float) -> Column:
        power = F.pow(share, F.lit(exponent))
        return F.struct(
            F.sum(power).alias("sum"),
            F.sum(power * F.log(share)).alias("logs"),
            F.max(power / share).alias("most"),
            F.count("*").alias("n"),
        )

    def is_enough(exponent: float, m) -> bool:
        if not m["n"]:
            return True
        if entropy is not None:
            return math.log(m["sum"]) - exponent * m["logs"] / m["sum"] <= entropy * math.log(m["n"]) + 1e-12
        return m["most"] / m["sum"] * budget / total <= max_epochs

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        found = sources.agg(*(measures(x).alias(f"m{i}") for i, x in enumerate(tried))).first()
        first = next((i for i, x in enumerate(tried) if is_enough(x, found[i])), SECTIONS)
        low, high = tried[max(0, first - 1)], tried[first]
    scale = sources.agg(measures(high)).first()[0]["sum"] or 1.0
    return sources.withColumn("epochs", F.pow(share, F.lit(high)) / scale * budget / F.col("tokens"))


def _plan(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source: epochs, ``whole`` ones, and the last rank that the unfinished one takes.

    Tokens are first summed over parts of the order, so that only the part in which the budget ends
    is gone through document by document.
    """
    shift = RANK_BITS - SLOT_BITS
    slot = F.shiftright("rank", shift)
    sums = sizes.groupBy("source", slot.alias("slot")).agg(F.sum("tokens").alias("here"))
    so_far = F.sum("here").over(Window.partitionBy("source").orderBy("slot"))
    whole = F.floor("epochs").cast("int")
    budgets = sources.select(
        F.col("source").alias("of"), "epochs", whole.alias("whole"), ((F.col("epochs") - whole) * F.col("tokens")).alias("rest")
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    border = (
        sums.select("source", "slot", (so_far - F.col("here")).alias("before"), so_far.alias("after"))
        .join(budgets, same_source)
        .where("before <= rest and rest < after")
        .drop("source")
    )
    inside = sizes.withColumn("slot_of", slot).join(border, same_source & (F.col("slot_of") == F.col("slot")))
    in_order = Window.partitionBy("of").orderBy("rank")  # equal ranks are summed together
    fits = F.col("before") + F.sum("tokens").over(in_order) <= F.col("rest")
    return inside.withColumn("fits", fits).groupBy(F.col("of").alias("source"), "epochs", "whole").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("rank"))), F.shiftleft(F.first("slot"), shift) - 1).alias("last_rank")
    )
