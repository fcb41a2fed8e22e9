"""Connected components of a graph given as pairs of numbers, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir


def _nearest(links: DataFrame) -> DataFrame:
    """Every node with the smallest node that it links to, itself included."""
    return links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = both.join(_nearest(both), "node").where("other > node")
    return larger.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links point to the smaller node."""
    least = _nearest(links)
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.withColumnRenamed("least", "other")).where("node > other").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: (node, component).

    ``links`` has the whole-number columns ``node`` and ``other``, in any direction
    and with any repeats. Nodes that are their own component's smallest are left out.
    Each step is written to the shared scratch folder, so a lost executor costs one
    step at most; the number of steps grows with the logarithm of the longest chain.
    """

    def saved(table: DataFrame) -> tuple[DataFrame, tuple]:
        folder = new_work_dir(spark, "components")
        table.write.parquet(folder)
        table = spark.read.schema("node long, other long").parquet(folder)
        mark = table.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        return table, tuple(mark)

    ordered = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    stars, mark = saved(ordered.where("node > other").distinct())
    while mark[0]:
        stars, now = saved(_small_star(_large_star(stars)))
        if now == mark:
            break
        mark = now
    return stars.withColumnRenamed("other", "component")
