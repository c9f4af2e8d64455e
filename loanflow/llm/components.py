"""Connected components of a graph given as links, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable.

    Every round points each node at the smallest neighbour of its neighbourhood
    and links those instead (large-star, small-star), which halves long chains, so
    rounds grow with the logarithm of the longest one.  The links of each round are
    checkpointed in the shared folder.  Nodes may be of any orderable type; self
    links and repeated links are allowed, links with a null end are ignored.
    """
    shared_dir(links.sparkSession)
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b"))
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "a")
        large = large.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lows, "a")
        edges = (
            small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows).distinct()
        ).checkpoint()
        # The links are stable once each node has one and all point at roots.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.distinct().join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
