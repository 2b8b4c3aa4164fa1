"""Landing a stream's rows in a Parquet table, exactly once.

Spark's file sink records every committed batch in the table's metadata log,
so a restarted query neither loses nor duplicates rows, and readers see only
committed files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickwave.streaming.runner import LINE_TRIGGER, start


def start_landing(rows: DataFrame, *, path: str, checkpoint: str, trigger: dict = LINE_TRIGGER) -> StreamingQuery:
    return start(rows.writeStream.format("parquet").option("path", path), checkpoint, trigger)


def landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows landed so far (empty before the first commit)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:  # nothing committed yet
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
