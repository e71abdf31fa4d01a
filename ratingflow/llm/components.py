"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (long columns ``a``, ``b``) the least node that
    it reaches, as (``node``, ``component``).

    Every round links each node's larger neighbours to its least neighbour, and
    then its smaller ones (alternating large and small stars), until only stars
    around the least nodes are left. Rounds grow with the logarithm of the
    longest path. Each round is written to shared storage.
    """
    edges = stage(_ordered(links), "links")
    seen = None
    while (now := _signature(edges)) != seen:
        seen = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _ordered(large).select(F.col("b").alias("a"), F.col("a").alias("b"))  # a: the larger end
        small = _to_least(large)
        edges = stage(_ordered(
            small.select("a", F.col("least").alias("b")).union(small.select("b", "least"))
        ), "links")
    members = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(edges.select("a", "a").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller end first; links of a node to itself go."""
    return links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).where(F.col("a") < F.col("b")).distinct()


def _to_least(links: DataFrame) -> DataFrame:
    """``links`` with the least of ``a`` and all its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())
