"""Connected components of a graph given as a table of edges, without gathering the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in an edge ``(a, b)`` between two different nodes;
    ``component`` is the smallest node that the edges connect it with.

    Alternating star contraction: each round ties a node's higher neighbours to its smallest
    neighbour, then a node's lower neighbours to the smallest of them, until every component is
    a star around its smallest node. The rounds grow with the logarithm of the graph's size. Each
    is written to the shared folder. Edges with a null end are ignored.
    """
    work = materialize(edges.where(F.col("a") != F.col("b"))
                       .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                       .distinct())
    moved = not work.isEmpty()
    while moved:
        ends = work.select(F.col("low").alias("node"), F.col("high").alias("other")).union(
            work.select("high", "low"))
        nearest = ends.groupBy("node").agg(F.min("other").alias("other")).select(
            F.col("node").alias("low"), F.least("node", "other").alias("first"))
        large = (work.select("high", "low").join(nearest, "low")
                 .groupBy("high", F.col("first").alias("low"))
                 .agg(F.max(F.col("first") != F.col("low")).alias("moved")))
        first = large.groupBy("high").agg(F.min("low").alias("first"))
        small = large.join(first, "high").select(
            "first", F.explode(F.array("high", "low")).alias("node"),
            (F.col("moved") | (F.col("low") != F.col("first"))).alias("moved"))
        work = materialize(small.where(F.col("node") != F.col("first"))
                           .groupBy(F.col("node").alias("high"), F.col("first").alias("low"))
                           .agg(F.max("moved").alias("moved")))
        moved = not work.where("moved").isEmpty()
    return work.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        work.select("low", "low").distinct())
