"""Counter tables: named counters, and hashes of counters, fed by increments.

A counter table stores each batch's increments ``metric, field, clicks``
(``field`` is '' for a plain counter) in a :class:`BatchTable`, so a replayed
batch replaces its own increments instead of adding them again. The current
value of every counter is the sum of its increments.

Old batches can be folded into a snapshot, a partition that holds one row per
counter. Readers then take the newest published snapshot and the batches after
it. Nothing is deleted or changed in place, so counters read the same before,
during and after folding, and a folded batch that is replayed adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwave.operators.metrics import fold_increments, last_folded_batch
from clickwave.sinks.batch_table import BATCH_COLUMN, BatchTable, read_written

COUNTER_SCHEMA = "metric STRING, field STRING, clicks BIGINT"

# Newest batches that stay as they are, as a stream may still replay them.
KEEP_BATCHES = 10


class IncrementTable:
    """Increments of all batches, with the older ones folded into snapshots.

    ``fold`` merges increments that belong together into one row; folding rows
    that were folded before must give the same as folding all at once.
    """

    def __init__(self, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self.table = BatchTable(path, schema)
        self.schema = StructType.fromDDL(schema)
        self.folded = fold

    def add(self, increments: DataFrame, batch_id: int) -> None:
        self.table.write(increments.select(*self.schema.names), batch_id)

    def fold(self, spark: SparkSession, keep_batches: int = KEEP_BATCHES) -> None:
        """Fold all but the newest ``keep_batches`` batches into a new snapshot."""
        increments = self.increments(spark)
        folded_to = last_folded_batch(increments, keep_batches)
        if folded_to is not None:
            self._publish(self.folded(increments.filter(F.col(BATCH_COLUMN) <= folded_to)), folded_to)

    def _publish(self, snapshot: DataFrame, folded_to: int) -> None:
        """Write a snapshot, then name it in a one-row file: readers see all of it or nothing."""
        partition = f"snapshot={folded_to}-{uuid.uuid4().hex}"
        snapshot.select(*self.schema.names).write.parquet(f"{self.path}/{partition}")
        name = snapshot.sparkSession.range(1).select(
            F.lit(folded_to).cast("bigint").alias("folded_to"), F.lit(partition).alias("partition")
        )
        name.coalesce(1).write.mode("append").parquet(f"{self.path}/published")

    def increments(self, spark: SparkSession) -> DataFrame:
        """``batch_id`` and the increments of the newest snapshot and every later batch."""
        columns = [BATCH_COLUMN, *self.schema.names]
        published = read_written(spark, f"{self.path}/published", "folded_to BIGINT, partition STRING")
        newest = published.orderBy(F.desc("folded_to"), "partition").first()
        batches = self.table.read(spark, with_batch=True).select(*columns)
        if newest is None:
            return batches
        snapshot = spark.read.schema(self.schema).parquet(f"{self.path}/{newest['partition']}")
        snapshot = snapshot.withColumn(BATCH_COLUMN, F.lit(newest["folded_to"]).cast("bigint"))
        return snapshot.select(*columns).union(batches.filter(F.col(BATCH_COLUMN) > newest["folded_to"]))


class CounterTable(IncrementTable):
    def __init__(self, path: str):
        super().__init__(path, COUNTER_SCHEMA, fold_increments)

    def load(self, increments: DataFrame, keep_batches: int = KEEP_BATCHES) -> None:
        """Fill an empty table from a log of increments (with ``batch_id``), older batches folded.

        Rows equal in batch, metric and field are copies and count once.
        """
        once = increments.dropDuplicates([BATCH_COLUMN, "metric", "field"])
        folded_to = last_folded_batch(increments, keep_batches)
        if folded_to is not None:
            self._publish(fold_increments(once.filter(F.col(BATCH_COLUMN) <= folded_to)), folded_to)
            once = once.filter(F.col(BATCH_COLUMN) > folded_to)
        self.table.write_batches(once.select(BATCH_COLUMN, "metric", "field", "clicks"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """Current value of every counter and hash field."""
        return (
            self.increments(spark)
            .groupBy("metric", "field")
            .agg(F.sum("clicks").cast("bigint").alias("clicks"))
        )

    def changed_totals(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Current value of the counters that batch ``batch_id`` added to."""
        batch = self.table.read(spark, with_batch=True).filter(F.col(BATCH_COLUMN) == batch_id)
        return self.totals(spark).join(batch.select("metric", "field"), ["metric", "field"], "left_semi")

    def counter(self, spark: SparkSession, metric: str) -> DataFrame:
        """A plain counter (the sum over all its increments)."""
        return self.totals(spark).filter(F.col("metric") == metric).select("metric", "clicks")

    def hash_fields(self, spark: SparkSession, metric: str) -> DataFrame:
        """The fields of one hash of counters."""
        return self.totals(spark).filter(F.col("metric") == metric).select("field", "clicks")
