"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.llm.stored import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For each node ``u`` of ``links(u, v)`` the least of itself and its neighbours."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's least neighbour."""
    both = links.union(links.select("v", "u"))
    return both.join(_least_neighbour(both), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _least_neighbour(down)
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(u, v)`` with the least node that it can reach.

    Returns ``node, label``, one row per node.  Both steps are joins on the
    node, so a node with very many links is split like any skewed join; the
    number of steps grows with the logarithm of the longest path.
    """
    links = stored(links.where("u != v").select("u", "v").distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("label")).union(roots.select("node", F.col("node").alias("label")))
