"""Connected components of a graph given by its edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.sinks import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node that it sees."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    return (down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", "low")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b: ids of one type) but the roots; a root is its component's smallest node.

    Each round is a table of its own, of at most as many rows as there are edges. It ends when a round changes nothing,
    after a number of rounds that grows with the logarithm of the longest path.
    """
    edges, state = staged(edges, "edges"), None
    while True:
        edges = staged(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
