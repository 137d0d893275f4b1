"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuresynth.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (columns ``a`` and ``b``) with its component's smallest node.

    Returns ``node`` and ``component``. Each round hangs a node's larger neighbours, then its
    smaller ones, on the smallest node around it. Both steps keep the components, and the rounds
    needed grow with the logarithm of the longest chain, until every component is a star.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = F.least("a", F.min("b").over(Window.partitionBy("a")))
        large = (both.withColumn("low", lowest).filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lower = F.min("b").over(Window.partitionBy("a"))
        small = large.withColumn("low", lower)
        edges = materialize(small.select("a", F.col("low").alias("b"))
                            .union(small.select(F.col("b"), F.col("low")))
                            .filter(F.col("a") != F.col("b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
