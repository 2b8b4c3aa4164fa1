"""Word-count and text-source jobs over a folder holding ``text_lines``,
``log_messages`` and ``flume_events``.

Batch jobs return their result directly. Stream jobs replay the landed table
through Structured Streaming (draining what is available), exactly as the
live source would deliver it, and return the table the stream leaves behind.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.functions import utf8_text
from clickwave.operators.decoding import event_lines
from clickwave.operators.words import tokenize as tokens_of
from clickwave.operators.words import trending_words as trending
from clickwave.operators.words import word_count as count_words
from clickwave.operators.words import words
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.jdbc import append_jdbc
from clickwave.sources.bus import decoded_records, read_bus, read_landed_bus
from clickwave.sources.tables import read_table, stream_table
from clickwave.streaming.landing import landed, start_landing
from clickwave.streaming.runner import BATCH_BYTES, DRAIN, LINE_TRIGGER, finish, run_folder, run_to_end
from clickwave.streaming.words import (
    RECORD_COUNT_SCHEMA,
    RUNNING_SCHEMA,
    SQL_COUNT_SCHEMA,
    STATE_SCHEMA,
    WORD_COUNT_SCHEMA,
    current_states,
    interval_totals,
    latest_totals,
    record_totals,
    start_custom_state,
    start_interval_word_count,
    start_record_count,
    start_running_word_count,
    start_sql_word_count,
)
from clickwave.workspace import work_root

# Replays of landed tables run on the streams' 5-second trigger and end once
# everything available is processed.
REPLAY_TRIGGER = LINE_TRIGGER

# Rows of each batch's counts printed to the console.
PREVIEW_ROWS = 10

# New files that one micro-batch of a watched folder takes.
FILES_PER_BATCH = 1000

NOTES_TOPICS = "notes"
ALL_BUS_TOPICS = "weblog.main,weblog.mobile,notes"


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Every space-separated token of every line, with its position."""
    return tokens_of(read_table(spark, tables, "text_lines"), keep=("line_id",))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every word over the whole text table."""
    return count_words(words(read_table(spark, tables, "text_lines")))


def trending_words(spark: SparkSession, tables: str, days_before: int = 7, top: int = 20) -> DataFrame:
    """Words used far more on a day than in the week before."""
    lines = read_table(spark, tables, "text_lines")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    return trending(words(lines.select(day.alias("day"), "value"), keep=("day",)), days_before, top)


def event_bodies(spark: SparkSession, tables: str) -> DataFrame:
    """Every event body decoded and trimmed of control characters and spaces."""
    return event_lines(read_table(spark, tables, "flume_events")).select("event_id", "line")


def _text_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "text_lines", max_bytes_per_trigger=BATCH_BYTES)


def _interval_counts(
    spark: SparkSession, lines: DataFrame, time_col: str, job: str, folder: str | None = None
) -> DataFrame:
    run = run_folder(spark, job, folder)
    sink = BatchTable(f"{run}/counts", WORD_COUNT_SCHEMA)
    q = start_interval_word_count(
        lines, time_col=time_col, sink=sink, checkpoint=f"{run}/checkpoint", trigger=REPLAY_TRIGGER,
        preview_rows=PREVIEW_ROWS,
    )
    finish(q, REPLAY_TRIGGER)
    return interval_totals(spark, sink)


def network_word_count(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-5-second word counts of a line stream (the landed socket lines)."""
    return _interval_counts(spark, _text_stream(spark, tables), "arrived_at", "network_word_count", folder)


def file_word_count(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-5-second word counts of files landing in a folder, each file read once."""
    lines = _text_stream(spark, tables).select("file_name", "line_no", "arrived_at", "value")
    return _interval_counts(spark, lines, "arrived_at", "file_word_count", folder)


def _bus_records(spark: SparkSession, tables: str, topics: str, brokers: str | None = None, **options) -> DataFrame:
    """Records of ``topics``: live from the ``brokers`` if given, else the landed ones."""
    if brokers:
        return read_bus(spark, brokers, topics, **options)
    return read_landed_bus(spark, tables, "log_messages", topics, max_bytes_per_trigger=BATCH_BYTES)


def _notes(spark: SparkSession, tables: str, topics: str, brokers: str | None = None, **options) -> DataFrame:
    records = _bus_records(spark, tables, topics, brokers, **options)
    return records.select("timestamp", utf8_text("value").alias("value"))


def _group_folder(spark: SparkSession, job: str, group: str, source: str, topics: str) -> str:
    """Where ``job`` keeps the place of a consumer group in a source and set of topics."""
    place = hashlib.sha256(f"{source}\n{topics}".encode()).hexdigest()[:16]
    return f"{work_root(spark)}/clickwave/groups/{group}/{job}-{place}"


def kafka_direct_word_count(
    spark: SparkSession, tables: str, topics: str = NOTES_TOPICS, folder: str | None = None
) -> DataFrame:
    """Per-5-second word counts of the text records of bus topics (default ``notes``)."""
    return _interval_counts(spark, _notes(spark, tables, topics), "timestamp", "kafka_direct_word_count", folder)


def kafka_receiver_word_count(
    spark: SparkSession,
    tables: str,
    topics: str = NOTES_TOPICS,
    folder: str | None = None,
    group: str = "clickwave",
    readers_per_topic: int = 1,
    brokers: str | None = None,
) -> DataFrame:
    """The same counts over all that consumer group ``group`` has read so far.

    A group keeps its place and its counts for each source and set of topics:
    calling again reads only what has arrived since. With ``brokers`` the
    topics are read live, with ``readers_per_topic`` partitions each; without,
    the landed records are.
    """
    lines = _notes(spark, tables, topics, brokers, group=group, readers_per_topic=readers_per_topic)
    own = folder or _group_folder(spark, "word-count", group, brokers or tables, topics)
    return _interval_counts(spark, lines, "timestamp", "kafka_receiver_word_count", own)


def kafka_message_count(
    spark: SparkSession, tables: str, topics: str | None = None, folder: str | None = None
) -> DataFrame:
    """Records per 5-second interval of bus time, over the given topics (default all)."""
    run = run_folder(spark, "kafka_message_count", folder)
    sink = BatchTable(f"{run}/counts", RECORD_COUNT_SCHEMA)
    records = read_landed_bus(spark, tables, "log_messages", topics, max_bytes_per_trigger=BATCH_BYTES)
    q = start_record_count(
        records, time_col="timestamp", sink=sink, checkpoint=f"{run}/checkpoint", trigger=REPLAY_TRIGGER
    )
    finish(q, REPLAY_TRIGGER)
    return record_totals(spark, sink)


def _event_lines_stream(spark: SparkSession, tables: str) -> DataFrame:
    events = stream_table(spark, tables, "flume_events", max_bytes_per_trigger=BATCH_BYTES)
    return event_lines(events).filter(F.col("line").isNotNull()).select("received_at", F.col("line").alias("value"))


def flume_push_word_count(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-5-second word counts of event bodies pushed by collection agents."""
    return _interval_counts(
        spark, _event_lines_stream(spark, tables), "received_at", "flume_push_word_count", folder
    )


def flume_pull_word_count(
    spark: SparkSession, tables: str, drains: int = 2, folder: str | None = None
) -> DataFrame:
    """The same counts, draining buffered events on demand.

    Each drain runs the stream until nothing is left and stops; the
    checkpoint remembers what was drained, so draining again yields only new
    events and every event is counted once in total.
    """
    run = run_folder(spark, "flume_pull_word_count", folder)
    sink = BatchTable(f"{run}/counts", WORD_COUNT_SCHEMA)
    for _ in range(drains):
        q = start_interval_word_count(
            _event_lines_stream(spark, tables),
            time_col="received_at",
            sink=sink,
            checkpoint=f"{run}/checkpoint",
            trigger=DRAIN,
            preview_rows=PREVIEW_ROWS,
        )
        run_to_end(q)
    return interval_totals(spark, sink)


def sql_word_count_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-5-second word counts computed in SQL over each batch's ``words`` view."""
    run = run_folder(spark, "sql_word_count", folder)
    sink = BatchTable(f"{run}/counts", SQL_COUNT_SCHEMA)
    q = start_sql_word_count(
        _text_stream(spark, tables), time_col="arrived_at", sink=sink, checkpoint=f"{run}/checkpoint",
        trigger=REPLAY_TRIGGER, preview_rows=PREVIEW_ROWS,
    )
    finish(q, REPLAY_TRIGGER)
    return interval_totals(spark, sink, value="total")


def word_count_to_db(
    spark: SparkSession,
    tables: str,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Append each batch's word counts to the table ``wordcount(word, wordcount)``.

    With ``jdbc_url`` the rows go to that database through Spark's JDBC
    writer (one connection per partition, values bound as parameters).
    Without it they go to a Parquet table of the same shape under the run
    folder, replaced per batch id so that a replayed batch is not doubled.
    """
    run = run_folder(spark, "word_count_to_db", folder)
    sink = BatchTable(f"{run}/counts", WORD_COUNT_SCHEMA)
    target = BatchTable(f"{run}/wordcount", "batch_start TIMESTAMP, word STRING, wordcount BIGINT")

    def to_table(counts: DataFrame, batch_id: int) -> None:
        rows = counts.select("batch_start", "word", F.col("count").alias("wordcount"))
        if jdbc_url:
            append_jdbc(rows.drop("batch_start"), jdbc_url, "wordcount", jdbc_properties)
        else:
            target.write(rows, batch_id)

    q = start_interval_word_count(
        _text_stream(spark, tables),
        time_col="arrived_at",
        sink=sink,
        checkpoint=f"{run}/checkpoint",
        trigger=REPLAY_TRIGGER,
        extra_sink=to_table,
    )
    finish(q, REPLAY_TRIGGER)
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, "wordcount", properties=jdbc_properties or {})
    # lines of one interval may come in several micro-batches
    counts = target.read(spark).groupBy("batch_start", "word").agg(F.sum("wordcount").alias("wordcount"))
    return counts.select("word", "wordcount")


def stateful_word_count(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """All-time word counts kept in streaming state; pass the same ``folder``
    again to resume from its checkpoint."""
    run = run_folder(spark, "stateful_word_count", folder)
    sink = BatchTable(f"{run}/totals", RUNNING_SCHEMA)
    q = start_running_word_count(
        _text_stream(spark, tables), sink=sink, checkpoint=f"{run}/checkpoint", trigger=REPLAY_TRIGGER
    )
    finish(q, REPLAY_TRIGGER)
    return latest_totals(spark, sink)


def stream_custom_state(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-word state folded by a user function (here the running total)."""
    run = run_folder(spark, "custom_state", folder)
    sink = BatchTable(f"{run}/states", STATE_SCHEMA)
    q = start_custom_state(
        _text_stream(spark, tables), sink=sink, checkpoint=f"{run}/checkpoint", trigger=REPLAY_TRIGGER, combine="sum"
    )
    finish(q, REPLAY_TRIGGER)
    return current_states(spark, sink)


def _land(spark: SparkSession, rows: DataFrame, job: str, schema: str, folder: str | None = None) -> DataFrame:
    run = run_folder(spark, job, folder)
    q = start_landing(rows, path=f"{run}/rows", checkpoint=f"{run}/checkpoint", trigger=REPLAY_TRIGGER)
    finish(q, REPLAY_TRIGGER)
    return landed(spark, f"{run}/rows", schema)


def src_socket(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The lines a line socket delivers (replayed from the landed lines)."""
    rows = _text_stream(spark, tables).filter(F.col("value").isNotNull()).select("value")
    return _land(spark, rows, "src_socket", "value STRING", folder)


def src_file_stream(
    spark: SparkSession, tables: str, folder: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Lines of the files landing in a folder, each file read once, at most ``files_per_batch`` new ones at a time."""
    lines = stream_table(spark, tables, "text_lines", max_files_per_trigger=files_per_batch)
    rows = lines.filter(F.col("value").isNotNull()).select("file_name", "line_no", "value")
    return _land(spark, rows, "src_file_stream", "file_name STRING, line_no INT, value STRING", folder)


BUS_ROW_SCHEMA = "topic STRING, partition INT, offset BIGINT, key STRING, value STRING"


def src_kafka_direct(
    spark: SparkSession,
    tables: str,
    topics: str = ALL_BUS_TOPICS,
    folder: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Records of the listed topics, from the earliest available, key and value as text.

    With ``brokers`` they are read straight from there; without, the landed records are.
    """
    rows = decoded_records(_bus_records(spark, tables, topics, brokers))
    return _land(spark, rows, "src_kafka_direct", BUS_ROW_SCHEMA, folder)


def src_kafka_group(
    spark: SparkSession,
    tables: str,
    topics: str = ALL_BUS_TOPICS,
    group: str = "clickwave",
    readers_per_topic: int = 1,
    folder: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """All records that consumer group ``group`` has read so far.

    A group keeps its place for each source and set of topics: calling again
    reads only what has arrived since. With ``brokers`` the topics are read
    live, with ``readers_per_topic`` partitions each; without, the landed
    records are.
    """
    records = _bus_records(spark, tables, topics, brokers, group=group, readers_per_topic=readers_per_topic)
    own = folder or _group_folder(spark, "records", group, brokers or tables, topics)
    return _land(spark, decoded_records(records), "src_kafka_group", BUS_ROW_SCHEMA, own)
