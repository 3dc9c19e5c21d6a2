"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `links(a, b)`; a component is named by its smallest node.

    Large-star and small-star steps alternate until nothing moves: each step hangs a node's
    neighbours on the smallest of them, so even long chains shrink to stars in a few passes.
    Loops, repeated and reversed links change nothing; no links give no rows.
    """
    edges = written(_ordered(links.select("a", "b")), "links")
    state = None
    while True:
        edges = written(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, larger node first, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.union(least))
