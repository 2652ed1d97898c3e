"""Connected components of a table of links, as a fixed number of joins a round and a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronovec.session import materialize, new_work_dir


def _to_least(links: DataFrame) -> DataFrame:
    """Hang the far ends of each node's links under the node's least neighbour, or itself if that is less."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b``; a component is named by its least node.

    Each round first hangs every node's greater neighbours, then its lesser ones, under the least of them, until all
    links lead straight to a component's least node (alternating large-star and small-star steps). A node with very
    many links is summed up by partial minima and met again in a join that Spark can split.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = materialize(edges, new_work_dir(spark, "links"))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = tuple(state)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lesser = _to_least(greater)
        edges = (
            lesser.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(lesser.select("a", F.col("least").alias("b")))
            .where("a != b")
            .distinct()
        )
