"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``u``."""
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for a table of links (a, b).

    Every pass ties the larger neighbours of each node, then the smaller ones, to the
    smallest node around; passes repeat until the graph is a set of stars. Their number
    grows with the logarithm of the longest path. No node's neighbours are gathered.
    """
    links = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .where("u > v").distinct())
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_nearest(both), "u").where("v > u")
                     .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = large.join(_nearest(large), "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("link"))
        links = saved(small.select("link.*").where("u > v").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                 .unionByName(roots.withColumn("component", F.col("node"))))
