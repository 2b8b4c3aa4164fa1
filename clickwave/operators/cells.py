"""Wide-column cells: a log of writes reduced to the latest version per cell.

A write is ``(put_id, row_key, family, qualifier, value, version)``. A cell
holds the write with the largest ``version``, ties going to the largest
``put_id`` (the later write). The reduction is an associative max, so Spark
combines it map-side and a hot row key never concentrates in one task: the
group key is the whole cell, and each task sends at most one row per cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ("row_key", "family", "qualifier")


def latest_cells(puts: DataFrame) -> DataFrame:
    """One row per cell with the winning write's value and version (NULL values win too)."""
    winner = F.max_by(
        F.struct("value", "version", "put_id"),
        F.struct("version", "put_id"),
    )
    return (
        puts.groupBy(*CELL_KEY)
        .agg(winner.alias("w"))
        .select(*CELL_KEY, "w.value", "w.version", "w.put_id")
    )


def merge_cells(current: DataFrame | None, puts: DataFrame) -> DataFrame:
    """Upsert: the cell table after applying ``puts`` to ``current``.

    ``current`` has the cell columns plus ``put_id`` (the id of the write it
    came from), so reapplying a log that is already merged changes nothing.
    """
    writes = puts.select(*CELL_KEY, "value", "version", "put_id")
    if current is not None:
        writes = writes.unionByName(current.select(*CELL_KEY, "value", "version", "put_id"))
    return latest_cells(writes)


def rows_to_puts(
    rows: DataFrame,
    row_key: str,
    family: str,
    columns: Sequence[str],
    version: str,
    put_id: str,
) -> DataFrame:
    """Unpivot wide rows into cell writes, one per (row, column), values as text."""
    df = rows.select(
        F.col(row_key).cast("string").alias("row_key"),
        F.col(version).cast("bigint").alias("version"),
        F.col(put_id).cast("bigint").alias("put_id"),
        *[F.col(c).cast("string").alias(c) for c in columns],
    )
    long = df.unpivot(["row_key", "version", "put_id"], list(columns), "qualifier", "value")
    return long.withColumn("family", F.lit(family))
