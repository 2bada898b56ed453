"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    ``links`` has the columns a and b.  Rounds of two steps: every node
    passes the smallest node next to it on to its larger neighbours, then to its
    smaller ones.  Long chains shrink by a constant factor per round and stars stay
    as they are, which ends the loop.  Each step is an aggregation with
    partial results and an equi-join on one row per node, so a node with very
    many links can be split over tasks.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                        .where("node != low").distinct(), "links")
    mark = None
    while True:
        around = _both_ways(links)
        least = around.groupBy("node").agg(F.min("low").alias("least"))
        larger = around.join(least, "node").where("low > node") \
            .select(F.col("low").alias("node"), F.least("least", "node").alias("low")).distinct()
        down = larger.groupBy("node").agg(F.min("low").alias("least"))
        links = materialize(
            larger.join(down, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(down).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select("node", F.col("low").alias("component"))
        mark = now
