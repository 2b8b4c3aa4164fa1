"""Click-statistics jobs over a folder of tables.

Each job takes ``(spark, tables)`` where ``tables`` is the folder holding
``log_messages``, ``ip_ranges``, ``region_sheet`` and ``agent_rules`` as
Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.operators import metrics
from clickwave.operators.browsers import load_rules
from clickwave.operators.geo import RangeLookup, prepare_lookup, range_index
from clickwave.operators.weblog import WEBLOG_TOPICS, log_outcomes as outcomes_of
from clickwave.operators.weblog import parse_access_log as parse
from clickwave.operators.weblog import weblog_records
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.counters import COUNTER_SCHEMA, KEEP_BATCHES, CounterTable
from clickwave.sinks.partition_writer import JsonFileStore
from clickwave.sources.bus import read_landed_bus
from clickwave.sources.tables import read_table, spread
from clickwave.streaming.clicks import QUARANTINE_SCHEMA, Store, clean_clicks, start_click_stats
from clickwave.streaming.runner import BATCH_BYTES, CLICK_TRIGGER, finish, run_folder


def lookup_index(spark: SparkSession, tables: str) -> RangeLookup:
    """The range index, materialised and ready to join (see ``prepare_lookup``)."""
    index = range_index(read_table(spark, tables, "ip_ranges"), read_table(spark, tables, "region_sheet"))
    return prepare_lookup(index)


def browser_rules(spark: SparkSession, tables: str) -> list[tuple[str, str]]:
    """The agent rules, compiled in priority order."""
    return load_rules(read_table(spark, tables, "agent_rules"))


def parse_access_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every access-log record split into fields, or flagged with a reject reason."""
    return parse(spread(weblog_records(read_table(spark, tables, "log_messages"))))


def clean_click_log(spark: SparkSession, tables: str) -> DataFrame:
    """Tracked page views, classified by page, device and browser and located by region."""
    return clean_clicks(parse_access_log(spark, tables), lookup_index(spark, tables), browser_rules(spark, tables))


def click_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    """All five click counters as ``metric, field, clicks`` in one aggregation."""
    return metrics.dashboard(clean_click_log(spark, tables))


def total_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """The number of tracked page views (0 when there are none)."""
    return metrics.total_clicks(clean_click_log(spark, tables))


def clicks_by_terminal(spark: SparkSession, tables: str) -> DataFrame:
    """Tracked page views per device class, '0' desktop and '1' mobile."""
    return metrics.clicks_by(clean_click_log(spark, tables), "terminal_type", as_text=True)


def clicks_by_browser(spark: SparkSession, tables: str) -> DataFrame:
    """Tracked page views per browser family."""
    return metrics.clicks_by(clean_click_log(spark, tables), "browser")


def clicks_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Tracked page views per region of the client address (unknown included)."""
    return metrics.clicks_by(clean_click_log(spark, tables), "region")


def clicks_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Tracked page views per day written in the log line."""
    return metrics.clicks_by(clean_click_log(spark, tables), "day")


def quarantined_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The rejected access-log records with their reject reason: what the
    click-statistics stream sets aside instead of counting."""
    parsed = parse_access_log(spark, tables)
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "line", "reject_reason"
    )


def log_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """How many records were kept, untracked, or rejected for each reason."""
    return outcomes_of(parse_access_log(spark, tables))


def _run_click_stats(
    spark: SparkSession, tables: str, run: str, trigger: dict, store: Store | None = None
) -> CounterTable:
    counters = CounterTable(f"{run}/counters")
    query = start_click_stats(
        read_landed_bus(spark, tables, "log_messages", WEBLOG_TOPICS, max_bytes_per_trigger=BATCH_BYTES),
        lookup=lookup_index(spark, tables),
        rules=browser_rules(spark, tables),
        counters=counters,
        quarantine=BatchTable(f"{run}/quarantine", QUARANTINE_SCHEMA),
        checkpoint=f"{run}/checkpoint",
        trigger=trigger,
        store=store,
    )
    finish(query, trigger)
    return counters


def click_stats_stream(
    spark: SparkSession, tables: str, trigger: dict = CLICK_TRIGGER, folder: str | None = None
) -> DataFrame:
    """Run the click-statistics stream over the landed bus records and return
    the counter table it leaves: one row per ``(metric, field)``.

    ``folder`` holds the checkpoint, counters and quarantine; running again
    with the same folder resumes after the last committed batch. The replay
    runs every 10 seconds and ends once everything available is done."""
    return _run_click_stats(spark, tables, run_folder(spark, "click_stats", folder), trigger).totals(spark)


def click_counters_to_store(
    spark: SparkSession, tables: str, trigger: dict = CLICK_TRIGGER, folder: str | None = None
) -> DataFrame:
    """Run the click statistics with the counters kept in an outside key-value
    store, and return what the store holds.

    The store here is a folder of files, in which the last value written for a
    counter counts; a live job passes connections to its own store instead."""
    run = run_folder(spark, "click_store", folder)
    _run_click_stats(spark, tables, run, trigger, lambda batch_id: JsonFileStore(f"{run}/store", f"batch-{batch_id:012d}"))
    written = JsonFileStore(f"{run}/store").read(spark, f"{COUNTER_SCHEMA}, batch_id BIGINT")
    return written.groupBy("metric", "field").agg(F.max_by("clicks", "batch_id").alias("clicks"))


def counter_compaction(
    spark: SparkSession, tables: str, keep_batches: int = KEEP_BATCHES, folder: str | None = None
) -> DataFrame:
    """Fold the log of counter increments: one snapshot row per counter, and the newest batches as they are."""
    counters = CounterTable(run_folder(spark, "counter_compaction", folder))
    counters.load(read_table(spark, tables, "counter_increments"), keep_batches)
    return counters.increments(spark)
