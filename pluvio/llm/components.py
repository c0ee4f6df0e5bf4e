"""Connected groups of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import computed_once


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of the undirected links (a, b); root is the smallest node of its group.

    Two steps alternate until nothing changes. The first links every larger
    neighbour of a node to the node's smallest neighbour, the second every
    smaller one. Both shorten all paths at once, so the number of rounds grows
    with the logarithm of the longest path. Each round is computed once.
    """
    # Links point from the larger to the smaller node.
    links = computed_once(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest_neighbour(larger)
        smaller = larger.join(low, "a")
        links = computed_once(
            smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b")))
            .distinct()
        )
