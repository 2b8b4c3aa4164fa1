"""IP range and region jobs over a folder holding ``ip_ranges`` and ``region_sheet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import default_flag, default_label
from clickwave.operators.blacklist import flag_blocked, key_by_field
from clickwave.operators.geo import label_ranges, locate, prepare_lookup, range_index, region_dim, typed_ranges
from clickwave.operators.weblog import accepted, parse_access_log, weblog_records
from clickwave.sources.tables import read_table, spread


def src_ip_ranges_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Every range line with numeric bounds and whether it is usable."""
    return typed_ranges(read_table(spark, tables, "ip_ranges"))


def src_region_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Region code to name, the last sheet row winning among duplicate codes."""
    return region_dim(read_table(spark, tables, "region_sheet"))


def ip_range_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Every range line with the region name of its code (NULL when unknown)."""
    return label_ranges(read_table(spark, tables, "ip_ranges"), src_region_dim(spark, tables))


def ip_range_index(spark: SparkSession, tables: str) -> DataFrame:
    """Disjoint address runs, each labelled by the widest range covering it."""
    return range_index(read_table(spark, tables, "ip_ranges"), read_table(spark, tables, "region_sheet"))


def geo_range_join(spark: SparkSession, tables: str) -> DataFrame:
    """The region of every distinct client address of the accepted log lines."""
    parsed = accepted(parse_access_log(spread(weblog_records(read_table(spark, tables, "log_messages")))))
    ips = parsed.select("ip").distinct()
    return locate(ips, "ip", prepare_lookup(ip_range_index(spark, tables)))


def null_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Defaults for missing values, as ``kind, id, value`` rows:
    ``blocked`` flags of keyed lines (missing means not blocked) and range
    ``label``s (missing or blank means '未知')."""
    keyed = key_by_field(read_table(spark, tables, "name_lines")).filter(F.col("name").isNotNull())
    flags = flag_blocked(keyed, read_table(spark, tables, "blocked_names"))
    flag_rows = flags.select(
        F.lit("blocked").alias("kind"), F.col("line_id").alias("id"),
        default_flag("blocked").cast("string").alias("value"),
    )
    labels = ip_range_regions(spark, tables).select(
        F.lit("label").alias("kind"), F.col("seq").alias("id"), default_label("region").alias("value")
    )
    return flag_rows.unionByName(labels)
