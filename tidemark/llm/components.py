"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    ``component`` is the smallest node that can be reached. Each round points every
    node's neighbours at its smallest neighbour, first the larger ones, then the
    smaller ones, until each component is a star around its smallest node. Rounds grow
    with the logarithm of a component's size. The links are checkpointed after each, so
    a lost executor repeats one round at most, and nothing is collected but a digest.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, digest = _settled(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        pointed = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        stars, now = _settled(pointed.where("a <> b").distinct())
        if now == digest:
            own = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)
        digest = now


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written to the shared checkpoint folder, and a digest that tells sets of links apart."""
    kept = links.checkpoint()
    return kept, tuple(kept.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
