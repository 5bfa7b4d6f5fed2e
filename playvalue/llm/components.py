"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (``a``, ``b``) its ``root``, the smallest node that it is connected to.

    Alternates two steps until nothing changes: every node ties its larger neighbours to the
    smallest of its neighbourhood, then its smaller ones. This takes about as many rounds as the
    logarithm of the number of nodes. A node that is its own root is listed, too; isolated nodes are not.
    """
    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        table = cut_lineage(pairs.distinct(), "component_edges")
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    stars, seen = written(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while seen[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars, now = written(smaller.union(lowest.select("u", F.col("low").alias("v"))))
        if now == seen:
            break
        seen = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
