"""A Parquet table written one micro-batch at a time, idempotently.

Each batch goes to its own ``batch_id=<n>`` partition with dynamic partition
overwrite: replaying a batch after a failure replaces exactly that batch's
rows, so a stream that restarts from its checkpoint never counts twice.
Readers combine the partitions (for counters, by summing).

Batch ids restart with a new checkpoint, so one table belongs to one
checkpoint. A :class:`~clickwave.sinks.counters.CounterTable` can fold old ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


class BatchTable:
    """The table at ``path``. With ``by`` it has one partition for each value of
    that column, and batches are parts of these."""

    def __init__(self, path: str, schema: StructType | str, by: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.columns = self.schema.names
        self.partitions = [by, BATCH_COLUMN] if by else [BATCH_COLUMN]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace batch ``batch_id`` of the table with ``df``."""
        self.write_batches(df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint")))

    def write_batches(self, df: DataFrame) -> None:
        """Replace every batch that ``df`` names in its ``batch_id`` column."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        """All batches so far (empty with the table's schema before the first write)."""
        reader = spark.read.option("basePath", self.path)
        if len(self.partitions) > 1:
            # the type of the partition column is not told by its folders' names
            reader = reader.schema(StructType([*self.schema, StructField(BATCH_COLUMN, LongType())]))
        try:
            df = reader.parquet("/".join([self.path, *(f"{column}=*" for column in self.partitions)]))
        except AnalysisException as error:  # no batch written yet
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            empty = spark.createDataFrame([], self.schema)
            return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("bigint")) if with_batch else empty
        return df if with_batch else df.drop(BATCH_COLUMN)
