"""Landed-file jobs over ``landed_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwave.operators.decoding import decode_files, file_lines
from clickwave.operators.region_files import read_counts, region_totals
from clickwave.sources.tables import read_table
from clickwave.streaming.runner import run_folder


def src_mixed_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """One row per text line of each landed file, decoded by its leading bytes."""
    return file_lines(decode_files(read_table(spark, tables, "landed_files")))


def region_file_totals(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Files, lines and total count of each region over all landed count files.

    The files are decoded once, into the table ``lines`` under ``folder``. Its
    partition ``good=false`` sets bad lines aside, each with its path and line
    number.
    """
    lines = f"{run_folder(spark, 'region_files', folder)}/lines"
    counts = read_counts(src_mixed_encoding(spark, tables), read_table(spark, tables, "region_sheet"))
    counts.write.partitionBy("good").parquet(lines)
    return region_totals(spark.read.schema(counts.schema).parquet(lines).filter("good"))
