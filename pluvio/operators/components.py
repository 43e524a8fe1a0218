"""Connected components of a link table, in a number of passes that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (src, dst, of one type that sorts).

    Each pass hangs the neighbours of a node on the smallest of them: first those larger than the
    node, then those smaller.  Links thus turn into stars around the smallest node of a component,
    and long chains halve in every pass.  Links with a null end and links of a node to itself are
    ignored.  The table is checkpointed after each pass, so a lost executor costs one pass.

    Returns node, component (the smallest node that can be reached).
    """
    checkpoint_root(links.sparkSession)
    src, dst = F.col("src"), F.col("dst")
    down = links.where(src != dst).select(F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst"))
    down = down.distinct().checkpoint()
    before = None
    while (state := _state(down)) != before:
        before = state
        down = _hang_smaller(_hang_larger(down)).checkpoint()
    return down.select(src.alias("node"), dst.alias("component")).union(down.select("dst", "dst").distinct())


def _state(down: DataFrame) -> tuple:
    """A fingerprint of the links, equal when a pass changed nothing."""
    return tuple(down.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _hang_larger(down: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour, or on the node itself."""
    joined = down.join(_least(down), F.col("dst") == F.col("node"), "left")
    return joined.select("src", F.coalesce("least", "dst").alias("dst")).distinct()


def _hang_smaller(down: DataFrame) -> DataFrame:
    """Hang every smaller neighbour of a node, and the node, on the smallest one."""
    least = _least(down)
    joined = down.join(least, F.col("src") == F.col("node")).where(F.col("dst") != F.col("least"))
    return joined.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(least).distinct()


def _least(down: DataFrame) -> DataFrame:
    return down.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
