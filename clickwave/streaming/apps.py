"""Live streaming applications: a source, a job and its sinks, wired together.

Each function starts one long-running stream on its live trigger (10 s for
click statistics, 5 s for the others) and returns the ``StreamingQuery``.
State, checkpoints and result tables live under ``folder`` (by default a new
folder under the session's ``spark.checkpoint.dir``); starting again with the
same folder resumes where the stream stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwave.functions import utf8_text
from clickwave.operators.browsers import load_rules
from clickwave.operators.decoding import event_lines
from clickwave.operators.geo import prepare_lookup, range_index
from clickwave.operators.weblog import WEBLOG_TOPICS
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.console import PREVIEW_ROWS
from clickwave.sinks.counters import CounterTable
from clickwave.sinks.jdbc import append_jdbc
from clickwave.sources.bus import read_bus
from clickwave.sources.lines import socket_lines, text_file_lines
from clickwave.sources.tables import read_table
from clickwave.streaming.blacklist import PASSED_SCHEMA, start_blacklist
from clickwave.streaming.clicks import QUARANTINE_SCHEMA, start_click_stats
from clickwave.sources.tables import ANY_AGE
from clickwave.streaming.runner import CLICK_TRIGGER, DRAIN, LINE_TRIGGER, run_folder
from clickwave.streaming.words import (
    RECORD_COUNT_SCHEMA,
    RUNNING_SCHEMA,
    SQL_COUNT_SCHEMA,
    WORD_COUNT_SCHEMA,
    start_interval_word_count,
    start_record_count,
    start_running_word_count,
    start_sql_word_count,
)

EVENT_SCHEMA = "agent_host STRING, received_at TIMESTAMP, body BINARY"


def _interval_app(
    spark: SparkSession, lines: DataFrame, time_col: str, job: str, folder: str | None, trigger: dict
) -> StreamingQuery:
    run = run_folder(spark, job, folder)
    return start_interval_word_count(
        lines,
        time_col=time_col,
        sink=BatchTable(f"{run}/counts", WORD_COUNT_SCHEMA),
        checkpoint=f"{run}/checkpoint",
        trigger=trigger,
        preview_rows=PREVIEW_ROWS,
    )


def network_word_count(
    spark: SparkSession, host: str, port: int, folder: str | None = None, trigger: dict = LINE_TRIGGER
) -> StreamingQuery:
    """Word counts of each 5-second batch of a line socket, printed and stored."""
    return _interval_app(spark, socket_lines(spark, host, port), "arrived_at", "network_word_count", folder, trigger)


def file_word_count(
    spark: SparkSession,
    watched: str,
    folder: str | None = None,
    files_per_batch: int = 100,
    trigger: dict = LINE_TRIGGER,
) -> StreamingQuery:
    """Word counts of the text files landing in ``watched``; files present at
    the first start are counted too, and each file once. Large files are
    split across tasks (no line numbers are needed to count words)."""
    lines = text_file_lines(spark, watched, files_per_batch, numbered=False)
    return _interval_app(spark, lines, "arrived_at", "file_word_count", folder, trigger)


def _bus_text(records: DataFrame) -> DataFrame:
    return records.select("timestamp", utf8_text("value").alias("value"))


def kafka_direct_word_count(
    spark: SparkSession,
    brokers: str,
    topics: str | Sequence[str],
    folder: str | None = None,
    trigger: dict = LINE_TRIGGER,
) -> StreamingQuery:
    """Word counts of bus records read straight from the brokers."""
    records = read_bus(spark, brokers, topics)
    return _interval_app(spark, _bus_text(records), "timestamp", "kafka_direct_word_count", folder, trigger)


def kafka_receiver_word_count(
    spark: SparkSession,
    brokers: str,
    topics: str | Sequence[str],
    group: str,
    readers_per_topic: int = 1,
    folder: str | None = None,
    trigger: dict = LINE_TRIGGER,
) -> StreamingQuery:
    """Word counts of bus records read as consumer group ``group``."""
    records = read_bus(spark, brokers, topics, group=group, readers_per_topic=readers_per_topic)
    return _interval_app(spark, _bus_text(records), "timestamp", "kafka_receiver_word_count", folder, trigger)


def kafka_message_count(
    spark: SparkSession,
    brokers: str,
    topics: str | Sequence[str],
    group: str | None = None,
    folder: str | None = None,
    trigger: dict = LINE_TRIGGER,
) -> StreamingQuery:
    """Records per 5-second interval on the bus."""
    run = run_folder(spark, "kafka_message_count", folder)
    return start_record_count(
        read_bus(spark, brokers, topics, group=group),
        time_col="timestamp",
        sink=BatchTable(f"{run}/counts", RECORD_COUNT_SCHEMA),
        checkpoint=f"{run}/checkpoint",
        trigger=trigger,
        preview_rows=PREVIEW_ROWS,
    )


def _landed_events(spark: SparkSession, landing: str, events_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", ANY_AGE)
    if events_per_batch:
        reader = reader.option("maxFilesPerTrigger", events_per_batch)
    events = reader.parquet(landing)
    return event_lines(events).filter(F.col("line").isNotNull()).select(
        "received_at", F.col("line").alias("value")
    )


def flume_push_word_count(
    spark: SparkSession, landing: str, folder: str | None = None, trigger: dict = LINE_TRIGGER
) -> StreamingQuery:
    """Word counts of event files that collection agents land in ``landing``
    (Parquet with ``agent_host, received_at, body``)."""
    return _interval_app(
        spark, _landed_events(spark, landing, 100), "received_at", "flume_push_word_count", folder, trigger
    )


def flume_pull_word_count(spark: SparkSession, landing: str, folder: str) -> StreamingQuery:
    """Drain the events buffered in ``landing`` once; call again (same
    ``folder``) to drain what arrived since."""
    return _interval_app(spark, _landed_events(spark, landing, 100), "received_at", "flume_pull_word_count", folder, DRAIN)


def word_count_to_db(
    spark: SparkSession,
    host: str,
    port: int,
    jdbc_url: str,
    properties: dict[str, str] | None = None,
    folder: str | None = None,
    trigger: dict = LINE_TRIGGER,
) -> StreamingQuery:
    """Append each batch's word counts from a line socket to ``wordcount(word, wordcount)``."""
    run = run_folder(spark, "word_count_to_db", folder)

    def to_db(counts: DataFrame, batch_id: int) -> None:
        append_jdbc(counts.select("word", F.col("count").alias("wordcount")), jdbc_url, "wordcount", properties)

    return start_interval_word_count(
        socket_lines(spark, host, port),
        time_col="arrived_at",
        sink=BatchTable(f"{run}/counts", WORD_COUNT_SCHEMA),
        checkpoint=f"{run}/checkpoint",
        trigger=trigger,
        extra_sink=to_db,
    )


def sql_network_word_count(
    spark: SparkSession, host: str, port: int, folder: str | None = None, trigger: dict = LINE_TRIGGER
) -> StreamingQuery:
    """A SQL word count over each batch of a line socket, shown with its batch time."""
    run = run_folder(spark, "sql_word_count", folder)
    return start_sql_word_count(
        socket_lines(spark, host, port),
        time_col="arrived_at",
        sink=BatchTable(f"{run}/counts", SQL_COUNT_SCHEMA),
        checkpoint=f"{run}/checkpoint",
        trigger=trigger,
    )


def stateful_word_count(
    spark: SparkSession, host: str, port: int, folder: str | None = None, trigger: dict = LINE_TRIGGER
) -> StreamingQuery:
    """All-time word counts of a line socket, resumable from ``folder``."""
    run = run_folder(spark, "stateful_word_count", folder)
    return start_running_word_count(
        socket_lines(spark, host, port),
        sink=BatchTable(f"{run}/totals", RUNNING_SCHEMA),
        checkpoint=f"{run}/checkpoint",
        trigger=trigger,
        preview_rows=PREVIEW_ROWS,
    )


def blacklist_filter(
    spark: SparkSession,
    host: str,
    port: int,
    blocked: DataFrame,
    folder: str | None = None,
    trigger: dict = LINE_TRIGGER,
) -> StreamingQuery:
    """Pass the ``id,name,info`` lines of a socket whose name is not blocked."""
    run = run_folder(spark, "blacklist", folder)
    lines = socket_lines(spark, host, port).select(F.lit(None).cast("bigint").alias("line_id"), "value")
    return start_blacklist(
        lines,
        blocked,
        passed=BatchTable(f"{run}/passed", PASSED_SCHEMA),
        quarantine=BatchTable(f"{run}/quarantine", PASSED_SCHEMA),
        checkpoint=f"{run}/checkpoint",
        trigger=trigger,
        preview_rows=PREVIEW_ROWS,
    )


def click_stats(
    spark: SparkSession,
    brokers: str,
    tables: str,
    group: str,
    topics: str | Sequence[str] = WEBLOG_TOPICS,
    readers_per_topic: int = 1,
    folder: str | None = None,
    trigger: dict = CLICK_TRIGGER,
) -> StreamingQuery:
    """The click-statistics stream from the bus; the range file, region sheet
    and agent rules are read from ``tables`` once, before the stream starts.
    Counters are ``CounterTable(<folder>/counters)``."""
    run = run_folder(spark, "click_stats", folder)
    return start_click_stats(
        read_bus(spark, brokers, topics, group=group, readers_per_topic=readers_per_topic),
        lookup=prepare_lookup(range_index(read_table(spark, tables, "ip_ranges"), read_table(spark, tables, "region_sheet"))),
        rules=load_rules(read_table(spark, tables, "agent_rules")),
        counters=CounterTable(f"{run}/counters"),
        quarantine=BatchTable(f"{run}/quarantine", QUARANTINE_SCHEMA),
        checkpoint=f"{run}/checkpoint",
        trigger=trigger,
        preview_rows=PREVIEW_ROWS,
    )
