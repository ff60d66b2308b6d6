"""Connected components of a graph kept in DataFrames.

Alternating large-star and small-star steps: every node hangs its neighbours on the smallest node it
knows, so paths shrink quickly.  Each step is written to the shared working folder, which cuts the
lineage.  Nothing but one flag for each round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.batches import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node ``a``; a hub is summed up before the shuffle."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    low = _smallest(edges)
    joined = edges.join(low, "a")
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        low.select("a", F.col("low").alias("b"))).where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """For each node that has a link: ``node`` and ``component``, the smallest node it can reach.

    ``links`` holds pairs ``a``, ``b`` of ids, in any order and number; a link of a node to itself counts
    for nothing, nor does a null.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "components")
    while True:
        stars = stored(_small_star(_large_star(edges)).distinct(), "components")
        # Done when every node has one neighbour, and that one has no smaller neighbour itself.
        several = stars.groupBy("a").count().where("count > 1").select("a")
        chained = stars.select("b").join(stars.select(F.col("a").alias("b")), "b", "left_semi").select(F.col("b").alias("a"))
        edges = stars
        if several.unionByName(chained).isEmpty():
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
