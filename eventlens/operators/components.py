"""Connected components of a graph whose nodes are any comparable values."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def ordered_links(links: DataFrame) -> DataFrame:
    """Links (a, b) once each, the smaller node as ``b``, without links of a node to itself."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    In every turn each node is linked to the smallest node within two steps, and the nodes below it to that
    one too, until nothing changes.  Chains shorten by half a turn.  Links never outnumber those given plus
    one per node, also around a node with very many links.  Each turn is checkpointed.
    """
    links, seen = ordered_links(links).checkpoint(), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = now
        nearest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        closer = links.join(nearest, F.col("b") == F.col("node"), "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        nearest = closer.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        others = closer.join(nearest, F.col("a") == F.col("node")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = others.union(nearest.select("node", "low")).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
