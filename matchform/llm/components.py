"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.plans.workspace import checkpoint_root


#: A hub has more edges than one in so many of all; there are at most twice as many hubs.
MOST_HUBS = 1_000
LEAST_HUB = 500
#: Edges for which a task of their own pays; every task leaves files behind in each round.
TASK_EDGES = 10_000


def with_root(edges: DataFrame, least: DataFrame, most: int) -> DataFrame:
    """``edges`` with the ``root`` that ``least`` gives for ``a``; only nodes with at most ``most`` edges are shuffled."""
    hubs = F.broadcast(least.where(F.col("edges") > most))
    others = edges.join(hubs, "a", "left_anti").join(least.where(F.col("edges") <= most), "a")
    return edges.join(hubs, "a").unionByName(others)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node of ``edges`` (``a``, ``b``: long).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, over to the smallest neighbour.  That takes a number of rounds that grows with
    the logarithm of the longest chain.  Minima are taken before each shuffle, edges of a hub stay
    where they are, and each round ends in a checkpoint, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    at = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := tuple(at.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = at.union(at.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"), F.count("*").alias("edges"))
        larger = with_root(both.where("b > a"), least, max(now[0] // MOST_HUBS, LEAST_HUB)).select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        at = smaller.distinct().coalesce(now[0] // TASK_EDGES + 1).checkpoint()
    return at.select(F.col("a").alias("node"), F.col("b").alias("root")).union(at.select("b", "b").distinct())
