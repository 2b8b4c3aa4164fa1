"""Count files: text files with lines ``name,count``, one name for each region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.functions import comma_fields, field, is_blank, strict_int


def read_counts(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Split each line into ``region`` and ``amount``; ``good`` tells whether it counts.

    A good line has two fields, the ``name`` of one of the ``regions`` and a
    plain integer. Names are compared exactly, and blank ones match nothing.
    """
    names = regions.filter(~is_blank("name")).select(F.col("name").alias("region"), F.lit(True).alias("known")).distinct()
    fields = lines.withColumn("_fields", comma_fields("value"))
    parts = fields.select("*", field("_fields", 0).alias("region"), strict_int(field("_fields", 1)).alias("amount"))
    good = F.coalesce((F.size("_fields") == 2) & F.col("known") & F.col("amount").isNotNull(), F.lit(False))
    return parts.join(names, "region", "left").withColumn("good", good).drop("_fields", "known")


def region_totals(counts: DataFrame) -> DataFrame:
    """Files, lines and the summed amount of each region, from good lines."""
    return counts.groupBy("region").agg(
        F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("lines"), F.sum(F.col("amount").cast("bigint")).alias("total")
    )
