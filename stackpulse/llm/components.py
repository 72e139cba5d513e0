"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    lower = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lower.unionByName(least.select("u", F.col("m").alias("v"))).where("u > v")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two bigint columns, ``u`` and ``v``; direction, repeats and
    self-links don't matter, and links with a null end are ignored. Returns
    ``node, component`` for all nodes but each component's smallest, which is its
    own label. Minima are combined before each shuffle and every round's links are
    checkpointed, so neither a hub nor a lost executor holds up the job. The number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = (
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), (F.col("u") != F.col("v")).alias("ok"))
        .where("ok")
        .select("u", "v")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        signed = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(signed) == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = tuple(signed)
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
