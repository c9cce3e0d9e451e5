"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrec.sources.store import checkpointed


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the least of them (``upward``: only those above the node)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upward else edges.where("b <= a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = near.join(least, "a")
    linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if upward else (
        joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    )
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of all nodes of the edges ``a``, ``b`` (long); a loop is no edge.

    Alternating large and small stars: the edges of a component end as one star
    around its least node, after a number of steps that grows with the logarithm
    of its size.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        edges = checkpointed(_star(_star(edges, upward=True), upward=False))
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
