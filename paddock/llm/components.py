"""Connected components of a graph given as rows of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.frames import saved


def _hung(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """Each neighbour ``v`` of ``u``, tied to the least node that ``u`` knows."""
    return pairs.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: each node ties its larger neighbours
    to its least one, then its smaller ones.  The number of passes grows with the
    logarithm of the graph, the rows never exceed the edges, and a node with very
    many edges is only ever the key of a join against one row.
    """
    stars = saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "edges")
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = _hung(both.where("v > u"), least)
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        least = down.groupBy("u").agg(F.min("v").alias("least"))
        small = _hung(down, least).union(least.select("u", "least"))
        stars = saved(small.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
