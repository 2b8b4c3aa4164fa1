"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.llm.rows import saved


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node passes the smallest
    id around it to its larger neighbours, then to its smaller ones. The number
    of steps grows with the logarithm of the longest path. Edges stay in tables.
    """

    def directed(table: DataFrame) -> DataFrame:
        return table.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    stars, before = saved(directed(edges), "components"), None
    while True:
        around = stars.union(stars.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = directed(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = saved(directed(smaller.union(least.select("a", F.col("least").alias("b")))), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
