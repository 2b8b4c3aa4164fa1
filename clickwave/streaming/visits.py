"""Streams that keep page views and visitors: a click history and visitor profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwave.operators.geo import RangeLookup
from clickwave.operators.profiles import PART_SCHEMA, merge_parts, profile_parts
from clickwave.operators.visitors import page_views
from clickwave.operators.weblog import parse_access_log
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.counters import IncrementTable
from clickwave.sources.tables import spread
from clickwave.streaming.clicks import FOLD_EVERY, located_clicks
from clickwave.streaming.runner import CLICK_TRIGGER, start

HISTORY_SCHEMA = (
    "day STRING, clicked_at TIMESTAMP, topic STRING, ip STRING, url STRING, url_type INT, article_id INT, "
    "status_code INT, user_agent STRING, terminal_type INT, browser STRING, region STRING"
)


def history_table(path: str) -> BatchTable:
    """A table of page views with one partition per day."""
    return BatchTable(path, HISTORY_SCHEMA, by="day")


def profile_table(path: str) -> IncrementTable:
    """Profiles as parts that every batch adds to; older parts are merged from time to time."""
    return IncrementTable(path, PART_SCHEMA, merge_parts)


def message_id() -> Column:
    """128 bits that stand for a record's topic, key and value; its place on the bus doesn't count."""
    sizes = F.concat_ws(" ", "topic", F.coalesce(F.length("key"), F.lit(-1)))
    nothing = F.lit(b"")
    return F.unhex(F.md5(F.concat(sizes.cast("binary"), F.coalesce("key", nothing), F.coalesce("value", nothing))))


def start_click_history(
    records: DataFrame,
    *,
    lookup: RangeLookup,
    rules: Sequence[tuple[str, str]],
    history: BatchTable,
    checkpoint: str,
    trigger: dict = CLICK_TRIGGER,
) -> StreamingQuery:
    """Add every page view of bus ``records`` to ``history``, once.

    Producers send a record again, and the bus stores some twice. The stream
    remembers the ids of all page views in its state, 16 bytes each, so a copy
    is left out however late it comes, and a batch costs what it brings, not
    what the history holds. For a long history use the RocksDB state store.
    """
    parsed = parse_access_log(records.withColumn("message", message_id()), with_time=True, keep=("message",))
    new = page_views(parsed).dropDuplicates(["message"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        clicks = located_clicks(batch, lookup, rules).withColumn("clicked_at", F.col("logged_at"))
        # few files a day
        history.write(clicks.select(*history.columns).hint("rebalance", "day"), batch_id)

    return start(new.writeStream.foreachBatch(on_batch), checkpoint, trigger)


def start_visitor_profiles(
    records: DataFrame,
    *,
    lookup: RangeLookup,
    rules: Sequence[tuple[str, str]],
    profiles: IncrementTable,
    checkpoint: str,
    trigger: dict = CLICK_TRIGGER,
) -> StreamingQuery:
    """Bring ``profiles`` up to date with every batch of bus ``records``.

    A batch adds one part for each visitor, day and article that it holds. A
    replayed batch replaces its own parts.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        profiles.add(profile_parts(located_clicks(parse_access_log(spread(batch), with_time=True), lookup, rules)), batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            profiles.fold(batch.sparkSession)

    return start(records.writeStream.foreachBatch(on_batch), checkpoint, trigger)
