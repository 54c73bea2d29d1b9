"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b`` long).

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Components become stars around their smallest node after a number of
    rounds that grows with the logarithm of the node count. Each round is
    stored, so a lost executor repeats one round at most. Self-loops and
    repeated edges are allowed; a node that has only self-loops is not returned.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-edges")
    state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = _smallest_neighbour(large)
        small = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct())
        edges = stored(small, "component-edges")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
