"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """The edges of each node a, with the smallest node among a and its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(lowest, "a")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of some edges (a, b) can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node around it. Trees so
    become stars in a logarithmic number of rounds, and no round has more edges
    than the one before. Nodes are longs; edges from a node to itself count for
    nothing, and nodes without another edge are not returned.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _smallest(larger.where("a > b"))
        star = smaller.select("b", "low").union(smaller.select("a", "low")).toDF("a", "b").where("a > b").distinct()
        edges = stored(star, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
