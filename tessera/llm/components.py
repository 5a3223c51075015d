"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest one around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(least, "high")
            .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
                    F.col("least").alias("low"))
            .distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has a link; component is its smallest node.

    Each round is two grouped minima with map-side combining and ends in a
    reliable checkpoint; only a count and a checksum of the links reach the
    driver. Rounds grow with the logarithm of the longest chain of links. Null
    ends and links of a node to itself are ignored.
    """
    links = materialize(links.where(F.col(left) != F.col(right))
                        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = materialize(_small_star(_large_star(links)))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
