"""Connected components of a graph given as edges, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from contrail.session import stored


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller; loops are dropped."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node, and the node, to the smallest of them.

    Seen both ways only larger neighbours move, else only smaller ones: in turns, these two steps
    keep the components and shorten all paths until every node links to its component's smallest.
    """
    seen = edges.union(edges.select("b", "a")) if both_ways else edges
    smallest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = seen.join(smallest, "a").where("b > a" if both_ways else "b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(moved if both_ways else moved.union(smallest))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``edges`` (columns ``a``, ``b``).

    Nodes with loops only, and nodes without edges, are left out. Each turn is written to the shared
    folder; their number grows with the logarithm of the longest path.
    """
    edges, before = stored(_directed(edges), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = stored(_to_smallest(_to_smallest(edges, both_ways=True), both_ways=False), "edges")
