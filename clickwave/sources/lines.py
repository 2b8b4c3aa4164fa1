"""Line sources: a TCP line socket, a folder of text files, landed event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.sources.tables import ANY_AGE


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream newline-delimited text from ``host:port``.

    Columns ``value`` and ``arrived_at`` (the time Spark received the line).
    A micro-batch runs only when lines have arrived.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
        .select("value", F.col("timestamp").alias("arrived_at"))
    )


def text_file_lines(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Stream the lines of text files as they land in ``folder``.

    Output ``file_name, line_no, arrived_at, value``; every file is read once,
    including files present at the first start, and ``arrived_at`` is the
    file's modification time. Lines end at LF, CR or CRLF.

    With ``numbered`` each file is read whole and split into numbered lines,
    which suits the many small files of a landing folder. Without it the
    files are read by Spark's line reader, which splits large files across
    tasks; ``line_no`` is then NULL, as the reader keeps no positions.
    """
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if numbered:
        reader = reader.option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )
    if not numbered:
        return files.select("file_name", F.lit(None).cast("int").alias("line_no"), "arrived_at", "value")
    body = F.regexp_replace("value", r"(?:\r\n|\r|\n)\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r\n|\r|\n", -1)
    )
    return files.select("file_name", "arrived_at", F.posexplode(lines).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "arrived_at", F.col("line").alias("value")
    )


def landed_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Whole files as ``path, modificationTime, length, content`` (binary-file listing)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)
