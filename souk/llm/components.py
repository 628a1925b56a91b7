"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _hang_below_least(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node of its neighbourhood.

    The least neighbour comes from a partial aggregate, so a node with very
    many neighbours is never gathered in one task.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    moved = pairs.join(least, "u")
    moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")) if only_larger else moved.select(F.col("v").alias("u"), F.col("low").alias("v")).union(least)
    return moved.filter("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node named in ``links`` (long columns ``a``, ``b``).

    Returns ``id`` and ``component``, the least id that can be reached. Links
    of a node with itself, repeated links and links with a null are allowed
    and add nothing; an empty input gives an empty result.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = saved(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_below_least(both, only_larger=True)
        edges = saved(_hang_below_least(large, only_larger=False))
