"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.sources.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges`` (``a``, ``b``): the smallest id it can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours. Each round is written to the shared
    folder. Minima are found by aggregation and joined back, so a node with very many
    neighbours never has them gathered in one task. The number of rounds grows with the
    logarithm of the longest path.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = staged(edges, "components"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Each node's larger neighbours move to the smallest node around it.
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(smallest, "a").select("b", "low")
        larger = staged(larger.toDF("a", "b").distinct(), "components")
        # Each node's smaller neighbours, and the node itself, move to the smallest of them.
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        edges = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        edges = staged(edges.where("a <> b").distinct(), "components")
        before, state = state, edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.toDF("id", "component").union(roots)
