"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (u, v): root is the smallest node it can reach.

    Every round links the neighbours of each node to the smallest of them, first its larger
    neighbours, then the others, until all nodes hang on their root. The number of rounds
    grows with the logarithm of the longest path. The smallest neighbours are written out
    before they are joined, so that Spark can split the rows of a node with many links.
    """
    ordered = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges, before = staged(ordered.distinct(), "links"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "links")
        larger = staged(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        least = staged(larger.groupBy("u").agg(F.min("v").alias("m")), "links")
        others = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(others.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = now
