"""Groups of similar things from hash buckets: distributed union-find over verified links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nodes of one bucket that are compared pair by pair; larger buckets are cut into blocks of about this many.
BLOCK = 200


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) once each, the smaller node as ``b``, without pairs of one node."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric matrix of links is connected to, itself included."""
    linked = linked | np.eye(len(linked), dtype=bool)
    label = np.arange(len(linked))
    while ((low := np.where(linked, label, len(linked)).min(axis=1)) != label).any():
        label = low
    return label


def components(pairs: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node (columns ``node`` and ``component``).

    Every link is kept from the larger to the smaller node.  In turns, a node is linked to the smallest
    neighbour of its neighbour, and all smaller neighbours of a node to the smallest of them, until nothing
    changes.  The number of turns grows with the logarithm of the longest chain, and each is checkpointed.
    """
    links, seen = ordered_pairs(pairs).checkpoint(), None
    while (now := tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != seen:
        seen = now
        lowest = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        hopped = links.join(lowest, F.col("b") == F.col("of"), "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        lowest = hopped.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        below = hopped.join(lowest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = below.where("a != b").union(lowest.select("of", "low")).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows whose ``bucket`` holds several nodes, with the smallest of them as ``first``."""
    shared = (buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first != last").select("bucket", "first").checkpoint())
    return buckets.join(shared, "bucket").checkpoint()


def verified_components(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                        verify_blocks: Callable[[DataFrame], DataFrame] | None = None, part: int | None = None) -> DataFrame:
    """Components of the nodes that share a bucket and pass ``verify`` (see ``components``).

    ``members`` comes from ``shared_buckets``; ``verify`` takes pairs (a, b) and returns those that are linked.
    Every node is first compared with the smallest node of each of its buckets, which joins groups of copies
    by as many links as they have members.  Only nodes of one bucket that are still apart are then compared
    with each other, so no link between groups is lost.  Buckets of over ``BLOCK`` such nodes go to
    ``verify_blocks`` where given: it takes blocks of bounded size (``block``, ``node`` and its ``component`` so
    far) that cover all pairs, and returns links that connect what is linked within each.  A block has two parts of
    about ``part`` nodes (``BLOCK`` if not given); larger parts mean fewer copies of each node.
    """
    tried = ordered_pairs(members.select(F.col("node").alias("a"), F.col("first").alias("b"))).checkpoint()
    links = verify(tried).checkpoint()
    found = components(links).checkpoint()
    apart = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    split = (apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
             .where("low != high").select("bucket", "size").checkpoint())
    apart = apart.join(split, "bucket").checkpoint()
    few = apart if verify_blocks is None else apart.where(F.col("size") <= BLOCK)
    one, other = (few.select("bucket", F.col("node").alias(n), F.col("component").alias(f"{n}_in")) for n in "ab")
    rest = ordered_pairs(one.join(other, "bucket").where("a > b AND a_in != b_in")).join(tried, ["a", "b"], "left_anti").checkpoint()
    more = [] if rest.isEmpty() else [verify(rest)]
    if verify_blocks is not None and not (many := apart.where(F.col("size") > BLOCK)).isEmpty():
        parts = F.ceil(F.col("size") / (part or BLOCK))
        mine = F.pmod(F.xxhash64("node"), parts)
        paired = many.select("bucket", "node", "component", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("other"))
        more.append(verify_blocks(paired.select(
            F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"), "node", "component")))
    if not more:
        return found
    for linked in more:
        links = links.union(linked.select("a", "b"))
    return components(links)
