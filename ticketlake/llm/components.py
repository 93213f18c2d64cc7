"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    Only the minimum of a neighbourhood is ever aggregated, never its members,
    so a node with millions of links costs one row per task.
    """
    nearest = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(nearest, "a")
    if larger_only:
        found = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(nearest.select("a", "least"))
    return found.filter("a <> b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long).

    ``component`` is the smallest node reachable. Nulls and links of a node to
    itself are ignored; an empty input gives an empty result. Each contraction
    is written below the shared checkpoint folder, so lineage stays short, and
    the number of contractions grows with the logarithm of the longest chain.
    """
    stars = materialize(spark, links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True)
        stars = materialize(spark, _to_smallest(large, larger_only=False), "links")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
