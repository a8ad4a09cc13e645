"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links ``(a, b)`` with the smallest node it can reach.

    Returns ``node`` and ``root``, one row per linked node.  Links are rewired
    toward ever smaller neighbours (alternating large-star and small-star
    steps) until every component is a star around its smallest node, which
    takes a number of steps that grows with the logarithm of the longest path.
    Neighbour minima are combined before the shuffle, so a node with very many
    links does not burden one task, and each step is checkpointed to the shared
    checkpoint folder.  Loops and null ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = _upward(links.select("a", "b").where("a <> b")).distinct().checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select("b", "b").distinct()
    )


def _upward(edges: DataFrame) -> DataFrame:
    """Each link with its larger end in ``a``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.join(least, "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(least.select("a", F.col("low").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: two numbers, whatever the size."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
