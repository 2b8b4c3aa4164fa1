"""Keyed lines and block-list filtering.

A line ``id,name,info`` is keyed by its second comma field (trailing empty
fields dropped first, so ``'8,'`` has no name). Matching is exact: case,
spaces and Unicode form as stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import comma_fields, default_flag, field


def key_by_field(lines: DataFrame, text: str = "value", index: int = 1) -> DataFrame:
    """Add ``name``, the line's comma field ``index`` (NULL when missing)."""
    return lines.withColumn("name", field(comma_fields(text), index))


def flag_table(names: DataFrame, column: str = "name") -> DataFrame:
    """Distinct names flagged true: the keyed form of a block list."""
    return names.select(F.col(column).alias("name")).distinct().withColumn("flag", F.lit(True))


def inline_flag_table(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """The keyed form of a literal list of names."""
    return flag_table(spark.createDataFrame([(n,) for n in names], "name string"))


def flag_blocked(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Left join keyed lines to the distinct block list; ``blocked`` is never NULL.

    Duplicate list entries are removed before the join, so no line is doubled.
    """
    flags = flag_table(blocked).withColumnRenamed("flag", "blocked")
    return keyed.join(flags, "name", "left").withColumn("blocked", default_flag("blocked"))


def drop_blocked(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Lines whose name is not on the list, unchanged and with their duplicates."""
    names = blocked.select("name").distinct()
    return keyed.join(names, "name", "left_anti")
