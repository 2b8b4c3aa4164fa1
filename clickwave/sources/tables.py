"""Reading named tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's file streams skip files much older than the newest one, unless told how old they may be.
ANY_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``; fails if unreadable."""
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    """Schema from the Parquet footer (no data is read)."""
    return read_table(spark, folder, name).schema


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of table ``name`` landing in ``folder``.

    The table is the file or folder ``<name>.parquet``, with any
    ``<name>-*.parquet`` beside it for later arrivals. Its files are picked up
    in arrival order, each exactly once across restarts of a query with the
    same checkpoint. Files already present when the query first starts are
    read too, and so are files that land late with an old date. A micro-batch
    takes at most the given number of files, or of bytes; Spark's file streams
    have no room for both limits at once.
    """
    if max_files_per_trigger and max_bytes_per_trigger:
        raise ValueError("limit a micro-batch by files or by bytes, not by both")
    reader = spark.readStream.schema(table_schema(spark, folder, name)).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name},{name}-*}}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow input at least one partition per core before CPU-heavy work.

    A small table stored as one Parquet row group is read by a single task,
    which leaves the other cores idle while its lines are parsed. When the
    input has fewer partitions than the cluster's default parallelism, rows
    are spread round-robin (a cheap shuffle of a small input); a large
    input already has many partitions and is left as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
