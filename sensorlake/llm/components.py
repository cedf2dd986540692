"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that has a smaller one.

    ``links`` has two columns of node numbers.  Each step links a node's larger neighbours, and
    then its smaller ones, to the smallest; links then form stars around the roots after few steps.
    Only minima cross the shuffle for a node with many links, so hubs don't burden one task.
    """
    a, b = links.columns
    up = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct(), "links")
    while True:
        both = up.union(up.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.distinct()
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        new = stage(smaller.union(low.select("node", F.col("low").alias("root"))).distinct(), "links")
        # Links form stars, and nothing changes any more, once every node has one root that has none.
        size = new.agg(F.count(F.lit(1)), F.countDistinct("node")).first()
        if size[0] == size[1] and new.join(new.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
            return new
        up = new
