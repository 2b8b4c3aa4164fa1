"""A wide-column cell table kept as Parquet files, changed by upserts.

Cells are dealt into parts by a hash of their whole key, so a row key with many
cells is spread too. Each upsert merges a log of writes into the parts it
touches and writes those to a new snapshot. Then it adds one record to the
table's commits, which names the files of every part. Readers follow the newest
record alone: they see all of an upsert or nothing of it. What a failed upsert
leaves behind is in no record, so the upsert can simply be run again.

A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickwave.operators.cells import CELL_KEY, merge_cells
from clickwave.sinks.batch_table import read_written

CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT, put_id BIGINT"
#: ``folders`` has the folder of every part, null where a part holds no cells.
COMMIT_SCHEMA = "commit BIGINT, cells BIGINT, folders ARRAY<STRING>"

#: Writes or cells that one part should hold. An upsert rewrites whole parts.
PART_CELLS = 2_000_000


def _part_of(parts: int) -> Column:
    return F.pmod(F.xxhash64(*CELL_KEY), F.lit(parts)).cast("int")


class CellTable:
    """The table at ``path``.

    The number of parts follows the size of the first upsert, unless ``parts``
    gives it. A table that has outgrown its parts is dealt into more of them by
    the next upsert.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int | None = None, part_cells: int = PART_CELLS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parts = parts
        self.part_cells = part_cells

    def _newest(self) -> Row | None:
        commits = read_written(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)
        return commits.orderBy(F.desc("commit")).first()

    def _cells(self, folders: list[str | None]) -> DataFrame:
        written = [f"{self.path}/{folder}" for folder in folders if folder]
        return self.spark.read.schema(CELL_SCHEMA).parquet(*written) if written else self.spark.createDataFrame([], CELL_SCHEMA)

    def _parts_needed(self, cells: int) -> int:
        return self.parts or max(1, -(-cells // self.part_cells))

    def upsert(self, puts: DataFrame) -> None:
        """Merge writes (``put_id`` and the cell columns); reapplying them changes nothing."""
        newest = self._newest()
        folders = list(newest["folders"]) if newest else [None] * self._parts_needed(puts.count())
        part = _part_of(len(folders))
        touched = [row[0] for row in puts.select(part).distinct().collect()]  # at most one row per part
        if not touched:
            return
        merged = merge_cells(self._cells([folders[p] for p in touched]), puts)
        needed = self._parts_needed(newest["cells"]) if newest else len(folders)
        if needed >= 2 * len(folders):
            merged = merge_cells(self._cells(folders), puts)
            folders, touched, part = [None] * needed, list(range(needed)), _part_of(needed)

        commit = newest["commit"] + 1 if newest else 1
        snapshot = f"snapshot={commit}-{uuid.uuid4().hex}"
        # few files per part, and several where a part is large
        merged.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/{snapshot}")
        written = {row[0] for row in self.spark.read.parquet(f"{self.path}/{snapshot}").select("part").distinct().collect()}
        for p in touched:
            folders[p] = f"{snapshot}/part={p}" if p in written else None
        record = [(commit, self._cells(folders).count(), folders)]
        # one row in one file: it is there as a whole or not at all
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def read(self) -> DataFrame:
        newest = self._newest()
        return self._cells(newest["folders"] if newest else []).select(*CELL_KEY, "value", "version")
