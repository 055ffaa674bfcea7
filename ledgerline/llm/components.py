"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node it reaches.

    Returns one row (node, root) per node with at least one edge to another
    node.  Alternates two contractions: *large star* links each larger
    neighbour of a node to the smallest neighbour, *small star* links a node's
    smaller neighbours to the smallest one.  Edges end as stars around the
    component's smallest node after a number of rounds that grows with the
    logarithm of the graph.  Only minima per node are aggregated, with partial
    aggregation first, so a hub is never gathered in one task.  Each round is
    checkpointed, which keeps plans short and survives lost executors.
    """
    edges = edges.select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).filter("u != v").distinct().checkpoint()
    for _ in range(max_rounds):
        if _are_stars(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        edges = _small_star(_large_star(edges)).checkpoint()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.filter("smaller + larger > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return larger.join(low, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()
