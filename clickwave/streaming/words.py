"""Word- and record-count streams.

Three kinds of count:

* per interval: each batch's lines are counted alone; ``batch_start`` is the
  line's arrival time floored to the interval (5 s), so counts never carry
  over. Increments go to a :class:`BatchTable` per micro-batch id and are
  summed per ``(batch_start, word)`` when read, which also merges an
  interval that two micro-batches happened to share.
* running: a streaming aggregation whose totals live in the state store
  and survive restarts through the checkpoint; each batch emits only the
  words it updated.
* custom state: a user fold over each word's new values, run with
  ``applyInPandasWithState``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from clickwave.functions import interval_start
from clickwave.operators.words import word_count, words
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.console import computed_once, show_batch
from clickwave.streaming.runner import LINE_TRIGGER, start

INTERVAL_SECONDS = 5

WORD_COUNT_SCHEMA = "batch_start TIMESTAMP, word STRING, count BIGINT"
SQL_COUNT_SCHEMA = "batch_start TIMESTAMP, word STRING, total BIGINT"
RECORD_COUNT_SCHEMA = "batch_start TIMESTAMP, records BIGINT"
RUNNING_SCHEMA = "word STRING, count BIGINT"
STATE_SCHEMA = "word STRING, state BIGINT, removed BOOLEAN"

# The SQL run over each batch's view ``words(batch_start, word)``.
BATCH_WORD_COUNT_SQL = (
    "SELECT batch_start, word, count(*) AS total FROM words GROUP BY batch_start, word"
)


def interval_words(lines: DataFrame, time_col: str, text: str = "value", seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """``batch_start, word`` for every token of every non-null line."""
    stamped = lines.select(interval_start(time_col, seconds).alias("batch_start"), text)
    return words(stamped, text, keep=("batch_start",))


def start_interval_word_count(
    lines: DataFrame,
    *,
    time_col: str,
    sink: BatchTable,
    checkpoint: str,
    text: str = "value",
    trigger: dict = LINE_TRIGGER,
    preview_rows: int = 0,
    extra_sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Count each interval's words; ``extra_sink`` also receives each batch's counts."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(interval_words(batch, time_col, text), by=("batch_start",))
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sink.write(counts, batch_id)
            if extra_sink is not None:
                extra_sink(counts, batch_id)
            show_batch(counts, batch_id, preview_rows, "word counts")
        finally:
            counts.unpersist()

    return start(lines.writeStream.foreachBatch(on_batch), checkpoint, trigger)


def interval_totals(spark: SparkSession, sink: BatchTable, value: str = "count") -> DataFrame:
    """Per-interval counts from a table of per-batch increments."""
    return sink.read(spark).groupBy("batch_start", "word").agg(F.sum(value).cast("bigint").alias(value))


def start_sql_word_count(
    lines: DataFrame,
    *,
    time_col: str,
    sink: BatchTable,
    checkpoint: str,
    text: str = "value",
    trigger: dict = LINE_TRIGGER,
    preview_rows: int = 10,
    sql: str = BATCH_WORD_COUNT_SQL,
) -> StreamingQuery:
    """Replace the view ``words`` with each batch's tokens and count them in SQL."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession  # the session that owns the batch also owns its view
        interval_words(batch, time_col, text).createOrReplaceTempView("words")
        counts = session.sql(sql).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sink.write(counts, batch_id)
            show_batch(counts, batch_id, preview_rows, "SQL word counts")
        finally:
            counts.unpersist()

    return start(lines.writeStream.foreachBatch(on_batch), checkpoint, trigger)


def start_record_count(
    records: DataFrame,
    *,
    time_col: str,
    sink: BatchTable,
    checkpoint: str,
    trigger: dict = LINE_TRIGGER,
    preview_rows: int = 0,
    seconds: int = INTERVAL_SECONDS,
) -> StreamingQuery:
    """Count every record (null values and repeats included) per interval."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(interval_start(time_col, seconds).alias("batch_start")).agg(
            F.count(F.lit(1)).alias("records")
        )
        with computed_once(counts, preview_rows) as once:
            sink.write(once, batch_id)
            show_batch(once, batch_id, preview_rows, "record counts")

    return start(records.writeStream.foreachBatch(on_batch), checkpoint, trigger)


def record_totals(spark: SparkSession, sink: BatchTable) -> DataFrame:
    return sink.read(spark).groupBy("batch_start").agg(F.sum("records").cast("bigint").alias("records"))


def start_running_word_count(
    lines: DataFrame,
    *,
    sink: BatchTable,
    checkpoint: str,
    text: str = "value",
    trigger: dict = LINE_TRIGGER,
    preview_rows: int = 0,
) -> StreamingQuery:
    """All-time word counts kept in the state store; keys never expire.

    ``update`` mode emits only the words a batch touched, so the work per
    batch follows the batch, not the vocabulary. Each emitted total replaces
    the previous one when read back with :func:`latest_totals`.
    """
    counts = word_count(words(lines, text))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch, preview_rows) as once:
            sink.write(once, batch_id)
            show_batch(once, batch_id, preview_rows, "running word counts")

    return start(counts.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint, trigger)


def latest_totals(spark: SparkSession, sink: BatchTable, key: str = "word", value: str = "count") -> DataFrame:
    """The last emitted value per key."""
    return (
        sink.read(spark, with_batch=True)
        .groupBy(key)
        .agg(F.max_by(value, "batch_id").alias(value))
    )


def running_sum(values: Iterable[int], state: int | None) -> int | None:
    """Default fold: the key's running total."""
    return sum(values) + (state or 0)


#: Different words whose combined values a task keeps before it passes them on.
COMBINED_WORDS = 100_000


def combined(tokens: DataFrame, how: str) -> DataFrame:
    """Combine the values (``word, value``) of each word inside the tasks that read them.

    ``how`` is the name of an Arrow aggregate: "sum", "min" or "max". This also
    works on a stream, where only one aggregation may keep state. Each task
    passes on one row for each word, or a few where it meets very many words.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.table({"word": batch.column(0), "value": batch.column(1)})
            table = table if kept is None else pa.concat_tables([kept, table])
            kept = table.group_by("word").aggregate([("value", how)]).select(["word", f"value_{how}"]).rename_columns(["word", "value"])
            if len(kept) >= COMBINED_WORDS:
                yield from kept.combine_chunks().to_batches()
                kept = None
        if kept is not None:
            yield from kept.combine_chunks().to_batches()

    return tokens.mapInArrow(combine, "word STRING, value BIGINT")


def start_custom_state(
    lines: DataFrame,
    *,
    sink: BatchTable,
    checkpoint: str,
    fold: Callable[[Iterable[int], int | None], int | None] = running_sum,
    text: str = "value",
    trigger: dict = LINE_TRIGGER,
    combine: str | None = None,
) -> StreamingQuery:
    """Fold each word's new occurrences (value 1 each) into a per-word state.

    ``fold(new_values, old_state)`` returns the new state, or ``None`` to
    remove the key. It runs only for words that have new rows in a batch, and
    reads the values one after the other, so a very frequent word needs no
    more memory than a rare one.

    A fold that gives the same state for values that were combined before, as
    one that adds does for sums, can name the way in ``combine`` (see
    :func:`combined`). A very frequent word then sends a few rows to its state,
    not one for each occurrence.
    """
    tokens = words(lines, text).select("word", F.lit(1).cast("bigint").alias("value"))
    if combine:
        tokens = combined(tokens, combine)

    def update(key, frames, state):
        values = (int(v) for pdf in frames for v in pdf["value"])
        old = state.get[0] if state.exists else None
        new = fold(values, old)
        for _ in values:  # a fold may stop early, the group must still be read to its end
            pass
        if new is None:
            if state.exists:
                state.remove()
            yield pd.DataFrame({"word": [key[0]], "state": [None], "removed": [True]})
        else:
            state.update((int(new),))
            yield pd.DataFrame({"word": [key[0]], "state": [int(new)], "removed": [False]})

    folded = tokens.groupBy("word").applyInPandasWithState(
        update,
        outputStructType=STATE_SCHEMA,
        stateStructType="state BIGINT",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch, batch_id)

    return start(folded.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint, trigger)


def current_states(spark: SparkSession, sink: BatchTable) -> DataFrame:
    """The state of every key that is still present."""
    last = sink.read(spark, with_batch=True).groupBy("word").agg(
        F.max_by(F.struct("state", "removed"), "batch_id").alias("s")
    )
    return last.filter(~F.col("s.removed")).select("word", F.col("s.state").alias("state"))
