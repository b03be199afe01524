"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.storage import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node in its component, for every node with a link.

    ``links`` has columns ``a`` and ``b``.  Each round every node points to the
    smallest neighbour of itself and of its current parent; rounds repeat until
    all links are stars around their smallest node.  Minima are combined before
    the shuffle, so a node with very many links is no task of its own.
    """
    edges = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    while True:
        # Large star: link every greater neighbour to the smallest one.  Small star: link a node's smaller neighbours likewise.
        both = edges.select("v", "u").union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = stored(spark, both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("least")), "least-neighbours")
        large = (both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("least").alias("u")).distinct())
        large = stored(spark, large, "large-star")
        least = stored(spark, large.groupBy("v").agg(F.min("u").alias("least")), "least-neighbours")
        joined = large.join(least, "v")
        small = joined.where("u > least").select(F.col("u").alias("v"), F.col("least").alias("u")).union(least.select("v", F.col("least").alias("u")))
        after = stored(spark, small.distinct(), "small-star")
        # Stars only: no node is both a centre and a point of another star.
        chained = after.select("v").join(after.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count()
        doubled = after.groupBy("v").count().where("count > 1").limit(1).count()
        if not chained and not doubled:
            return after.select(F.col("v").alias("node"), F.col("u").alias("label")).union(
                after.select(F.col("u").alias("node"), F.col("u").alias("label")).distinct())
        edges = after
