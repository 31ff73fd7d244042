"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component's name is its
    smallest node.

    Alternates two contractions until the edges no longer change. The first hangs every
    node's larger neighbours on its smallest neighbour, the second hangs its smaller ones
    there. Long chains shorten geometrically, so the number of rounds grows with the
    logarithm of their length. Each round aggregates minima before it shuffles and is
    checkpointed, so a lost executor costs one round at most. Nodes whose only edge is a
    loop, and NULL nodes, are left out.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = smaller.union(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == seen:
            break
        seen = size
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(now.select(F.col("b"), F.col("b")).distinct())
