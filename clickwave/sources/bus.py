"""Message-bus (Kafka) records.

Records have the Kafka source shape: ``key, value`` BINARY plus ``topic,
partition, offset, timestamp, timestampType``. Live reading uses Spark's
Kafka source; landed records (the same shape stored as Parquet) stream
through the file source, so every operator downstream is identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import utf8_text
from clickwave.sources.tables import stream_table

BUS_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def topic_list(topics: str | Sequence[str]) -> list[str]:
    """Topics from a comma-separated text or a sequence."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in items if t and t.strip()]


def kafka_options(
    brokers: str,
    topics: str | Sequence[str],
    *,
    starting_offsets: str = "earliest",
    group: str | None = None,
    readers_per_topic: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source.

    Without ``group`` the reader tracks offsets only in the query checkpoint
    (direct reading). With ``group`` it reads as that consumer group: Kafka
    sees the group id, and progress resumes from the checkpoint after a
    restart. ``readers_per_topic`` asks for that many Spark partitions per
    topic (``minPartitions``), the counterpart of receiver threads.
    """
    names = topic_list(topics)
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(names),
        "startingOffsets": starting_offsets,
    }
    if group:
        opts["kafka.group.id"] = group
    if readers_per_topic:
        opts["minPartitions"] = str(readers_per_topic * len(names))
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_bus(spark: SparkSession, brokers: str, topics: str | Sequence[str], **kwargs) -> DataFrame:
    """Stream records straight from the brokers (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(brokers, topics, **kwargs)).load()


def read_landed_bus(
    spark: SparkSession,
    folder: str,
    name: str,
    topics: str | Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed bus records of table ``name``, limited to ``topics`` if given."""
    df = stream_table(spark, folder, name, max_files_per_trigger, max_bytes_per_trigger)
    if topics is not None:
        df = df.filter(F.col("topic").isin(topic_list(topics)))
    return df


def decoded_records(records: DataFrame) -> DataFrame:
    """Position, key and value of each record with key and value as UTF-8 text."""
    return records.select(
        "topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value")
    )


def message_values(records: DataFrame) -> DataFrame:
    """Each record's value as text; the key is dropped."""
    return records.select("topic", "partition", "offset", utf8_text("value").alias("value"))
