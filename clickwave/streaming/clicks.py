"""The click-statistics stream.

Access-log records arrive from the bus; each micro-batch is parsed once,
its rejected lines are quarantined with their reason, and the kept clicks
are classified, located and added to the five all-time counters of a
:class:`CounterTable`. The range index and browser rules are built once,
before the stream starts. There is no watermark: a late line simply adds to
its own day. Counters are written per batch id, so a restart from the
checkpoint, or a replayed batch, leaves the same totals as one run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwave.operators.geo import RangeLookup, locate
from clickwave.operators.metrics import dashboard
from clickwave.operators.browsers import browser_of
from clickwave.operators.weblog import classify_clicks, parse_access_log
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.console import computed_once, show_batch
from clickwave.sinks.counters import CounterTable
from clickwave.sinks.partition_writer import PartitionClient, write_partitions
from clickwave.sources.tables import spread
from clickwave.streaming.runner import CLICK_TRIGGER, start

# Batches after which old counter increments are folded into a snapshot.
FOLD_EVERY = 100

# For a batch id, the factory of connections to an outside store.
Store = Callable[[int], Callable[[], PartitionClient]]

QUARANTINE_SCHEMA = "topic STRING, partition INT, offset BIGINT, line STRING, reject_reason STRING"


def located_clicks(parsed: DataFrame, lookup: RangeLookup, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Tracked page views with their page type, device, browser and region, and all parsed columns."""
    return locate(classify_clicks(parsed, browser_of("user_agent", rules)), "ip", lookup)


def clean_clicks(parsed: DataFrame, lookup: RangeLookup, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Tracked, classified and located click rows from parsed log rows."""
    return located_clicks(parsed, lookup, rules).select(
        "topic",
        "partition",
        "offset",
        "ip",
        "day",
        "article_id",
        "status_code",
        "url_type",
        "user_agent",
        "terminal_type",
        "browser",
        "region",
    )


def process_click_batch(
    batch: DataFrame,
    batch_id: int,
    *,
    lookup: RangeLookup,
    rules: Sequence[tuple[str, str]],
    counters: CounterTable,
    quarantine: BatchTable,
    preview_rows: int = 0,
    store: Store | None = None,
) -> None:
    parsed = parse_access_log(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
            "topic", "partition", "offset", "line", "reject_reason"
        )
        quarantine.write(rejected, batch_id)
        with computed_once(dashboard(clean_clicks(parsed, lookup, rules)), preview_rows) as increments:
            counters.add(increments, batch_id)
            show_batch(increments, batch_id, preview_rows, "click increments")
        if store is not None:
            # absolute values, so that writing them again changes nothing
            changed = counters.changed_totals(batch.sparkSession, batch_id)
            write_partitions(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), store(batch_id))
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            counters.fold(batch.sparkSession)
    finally:
        parsed.unpersist()


def start_click_stats(
    records: DataFrame,
    *,
    lookup: RangeLookup,
    rules: Sequence[tuple[str, str]],
    counters: CounterTable,
    quarantine: BatchTable,
    checkpoint: str,
    trigger: dict = CLICK_TRIGGER,
    preview_rows: int = 0,
    store: Store | None = None,
) -> StreamingQuery:
    """Start the stream over bus ``records`` of the access-log topics.

    With ``store``, the new value of every changed counter also goes to an
    outside key-value store, through one connection per partition. Rows are
    ``metric, field, clicks, batch_id``; the store keeps the last one written.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_click_batch(
            batch,
            batch_id,
            lookup=lookup,
            rules=rules,
            counters=counters,
            quarantine=quarantine,
            preview_rows=preview_rows,
            store=store,
        )

    return start(records.writeStream.foreachBatch(on_batch), checkpoint, trigger)
