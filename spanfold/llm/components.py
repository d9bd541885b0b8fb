"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanfold.llm.texts import checkpointed


def _is_starred(edges: DataFrame) -> bool:
    """Whether every node has one edge to a root, and roots have none of their own."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where(
        "below + above > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of edges (a, b).

    Each round points every neighbour of a node at the smallest of them, first the larger neighbours, then
    the smaller ones, until every node points at its root. Rounds grow with the logarithm of the graph.
    No neighbour list is ever gathered, so a node may have any number of edges.
    """
    held = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b").distinct())
    while not _is_starred(held):
        both = held.unionAll(held.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = larger.unionAll(least.where("root < a").select("a", F.col("root").alias("b"))).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(down, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        held = checkpointed(small.unionAll(down.select("a", F.col("root").alias("b"))).where("a != b").distinct())
    return held.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        held.select("b", "b").distinct().toDF("node", "root"))
