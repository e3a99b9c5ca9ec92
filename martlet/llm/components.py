"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """For each node that has smaller neighbours, the smallest: the star its neighbours move to."""
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges(a, b)``: ``node`` and ``root``, its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller ones too, so every
    component shrinks to a star around its smallest node within few rounds.
    Each round reads the stored result of the last. The minimum per node is
    pre-aggregated before its shuffle, and the join that follows is an ordinary
    inner join, whose hot keys adaptive execution splits.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("other").alias("root"))
        seen = state
        both = edges.union(edges.select("other", "node"))
        outward = (both.join(_smallest_neighbour(both), "node").filter("other > node")
                   .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        least = _smallest_neighbour(outward)
        inward = outward.join(least, "node").filter("other <> least").select(F.col("other").alias("node"), "least")
        edges = stored(inward.union(least).distinct().toDF("node", "other"))
