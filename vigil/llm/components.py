"""Connected components of a graph given as links, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones, are linked to
    its smallest neighbour instead. The number of rounds grows with the logarithm of the longest path; every round
    holds at most as many links as the one before and is written out, so a lost executor repeats one round at most.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("a"), F.least("least", "node").alias("b")).where("a <> b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                   .union(least.select("a", "least")).distinct())
        edges = materialize(smaller, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
