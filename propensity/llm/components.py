"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans import store


def _lowest(edges: DataFrame) -> DataFrame:
    """For each node its least neighbour or itself, joined to its edges."""
    return edges.join(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "a")


def connected_components(edges: DataFrame, scratch: str) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component
    is its smallest node.

    Alternates two steps until nothing changes: a node's larger neighbours are
    linked to its least one, then its smaller ones are.  Every round is joins
    and aggregates over the edges, stored below ``scratch``, so neither a long
    chain nor a node with very many links gathers in one place.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    current = store.materialize(edges.select("a", "b").where("a <> b").distinct(), "edges0", scratch)
    state, step = None, 0
    while True:
        step += 1
        large = _lowest(both(current)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Each edge leads from its larger to its smaller node.
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _lowest(down)
        linked = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            small.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        current = store.materialize(linked, f"edges{step}", scratch)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
