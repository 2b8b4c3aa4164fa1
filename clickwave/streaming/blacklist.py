"""Block-list filtering of a line stream.

The block list is a static table, read once when the stream starts and reduced
to distinct names; later changes to it count from the next start. Every micro-batch is keyed by its second comma field and anti-joined to it.
Lines without a name are quarantined, not passed on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwave.operators.blacklist import drop_blocked, key_by_field
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.console import computed_once, show_batch
from clickwave.streaming.runner import LINE_TRIGGER, start
from clickwave.workspace import new_run_folder

PASSED_SCHEMA = "line_id BIGINT, value STRING"

#: A longer block list is kept as a table of its own, not by the driver.
FEW_NAMES = 100_000


def read_once(blocked: DataFrame) -> DataFrame:
    """The distinct names of ``blocked`` as they are now, never read from there again."""
    names = blocked.select("name").distinct()
    few = names.limit(FEW_NAMES + 1).collect()
    spark = names.sparkSession
    if len(few) <= FEW_NAMES:
        return spark.createDataFrame(few, names.schema)
    folder = new_run_folder(spark, "blocked-names")
    names.write.parquet(folder)
    return spark.read.schema(names.schema).parquet(folder)


def start_blacklist(
    lines: DataFrame,
    blocked: DataFrame,
    *,
    passed: BatchTable,
    quarantine: BatchTable,
    checkpoint: str,
    keep: tuple[str, ...] = ("line_id", "value"),
    trigger: dict = LINE_TRIGGER,
    preview_rows: int = 0,
) -> StreamingQuery:
    """Pass lines whose name is not blocked; ``blocked`` has a ``name`` column."""
    names = read_once(blocked)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = key_by_field(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine.write(keyed.filter(F.col("name").isNull()).select(*keep), batch_id)
            out = drop_blocked(keyed.filter(F.col("name").isNotNull()), names).select(*keep)
            with computed_once(out, preview_rows) as once:
                passed.write(once, batch_id)
                show_batch(once, batch_id, preview_rows, "passed lines")
        finally:
            keyed.unpersist()

    return start(lines.writeStream.foreachBatch(on_batch), checkpoint, trigger)
