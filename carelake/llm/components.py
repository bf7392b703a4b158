"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources import workspace


def connected_components(links: DataFrame) -> DataFrame:
    """node and root for every node of ``links`` (a, b); root is the smallest
    node that can be reached.

    Alternates the large-star and small-star steps: every node links its larger
    neighbours, then its smaller ones, to the least node it knows. The number of
    rounds grows with the logarithm of the graph, and no step gathers the
    neighbours of a node in one place. Each round is checkpointed, so a lost
    executor costs one round at most. Self-links, repeated links and nulls are
    ignored.
    """
    workspace.ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (state := _signature(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = edges.distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b")))
