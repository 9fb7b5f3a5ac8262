"""Connected components of a graph given as an edge table, by alternating star operations.

Each step replaces edges by edges to smaller neighbours until every node points to the smallest node of its
component.  Steps are joins and minimum aggregations, so neither a component nor a node's neighbourhood is ever
gathered in one place; the edges of each step are written to the shared work folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaflow.session import new_work_dir


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with the least of u and its v as ``m``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    found = _linked_to_least(edges)
    moved = found.select(F.col("v").alias("u"), F.col("m").alias("v")).union(found.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge between different nodes; ``component`` is its smallest node.

    ``edges`` may repeat edges in either direction; edges with a NULL end and loops count for nothing.
    """
    spark = edges.sparkSession
    path = new_work_dir(spark, "components")
    current = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    state, step = None, 0
    while True:
        current.write.parquet(f"{path}/{step}")
        current = spark.read.parquet(f"{path}/{step}")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        state, step = now, step + 1
        current = _small_star(_large_star(current))
