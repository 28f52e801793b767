"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.storage import stored


def joined_to_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``m``, the least of a and its neighbours b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least.select("a", F.least("a", "m").alias("m")), "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b): root is the least node it can reach.

    Alternating stars: each round links a node's larger neighbours, then its
    smaller ones, to the least node around it, until every node hangs on its
    root. A round only aggregates minima and joins them back, so a node with
    very many neighbours is never gathered in one place. Nodes without edges are
    not in the result; an edge from a node to itself counts for nothing.
    """
    links = stored(edges.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = joined_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        small = joined_to_least(down)
        small = small.select("a", F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = stored(small.where("a != b").distinct(), "links")
        # The sum of hashes tells whether the round changed any link.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
