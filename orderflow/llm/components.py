"""Connected components by alternating large-star and small-star steps.

Both steps are joins and aggregates over the edge table, so neither a large
component nor a node with very many edges has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import new_work_dir, remove_work_dir, written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a < b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of these neighbours."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b")).where("a < b")
    return moved.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: integers) to the smallest node it can reach.

    Returns (node, component) for the nodes that have an edge to another node;
    edges with a null end and loops count for nothing.  The edges are written
    to the shared folder after each round, and those of the round before deleted.  Rounds grow with the logarithm of
    a component's diameter; the loop ends when a round changes nothing.
    """
    spark = edges.sparkSession
    tidy = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    path = new_work_dir(spark, "edges")
    now, before = written(tidy, path), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        before, old = mark, path
        path = new_work_dir(spark, "edges")
        now = written(_small_star(_large_star(now)), path)
        remove_work_dir(spark, old)
