"""Click counters over cleaned click rows.

The five statistics are page-view counts (duplicates count): the total and
the counts by device class, browser, region and log day. ``dashboard``
computes all five in one pass: every row is expanded into its five
``(metric, field)`` keys, combined map-side, and shuffled once. The single
hot key of the total is harmless because partial aggregation reduces it to
one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL = "totalClickCount"
BY_TERMINAL = "terminalType"
BY_BROWSER = "operationSystemType"
BY_REGION = "cityCount"
BY_DAY = "clickByDateCount"

# Counter name and the click column that gives its field ('' for the total).
METRICS = (
    (TOTAL, None),
    (BY_TERMINAL, "terminal_type"),
    (BY_BROWSER, "browser"),
    (BY_REGION, "region"),
    (BY_DAY, "day"),
)


def dashboard(clicks: DataFrame) -> DataFrame:
    """``metric, field, clicks`` for all five counters; no rows on empty input."""
    keys = [
        F.struct(
            F.lit(name).alias("metric"),
            (F.lit("") if column is None else F.col(column).cast("string")).alias("field"),
        )
        for name, column in METRICS
    ]
    return (
        clicks.select(F.inline(F.array(*keys)))
        .groupBy("metric", "field")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def total_clicks(clicks: DataFrame) -> DataFrame:
    """One row ``(totalClickCount, n)``; 0 on empty input."""
    return clicks.agg(F.count(F.lit(1)).alias("clicks")).select(F.lit(TOTAL).alias("metric"), "clicks")


def clicks_by(clicks: DataFrame, column: str, as_text: bool = False) -> DataFrame:
    key = F.col(column).cast("string") if as_text else F.col(column)
    return clicks.groupBy(key.alias(column)).agg(F.count(F.lit(1)).alias("clicks"))


def last_folded_batch(increments: DataFrame, keep_batches: int) -> int | None:
    """The newest batch to fold when ``keep_batches`` later ones stay, or None when no batch is older."""
    newest = increments.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(keep_batches + 1)
    batches, oldest = newest.agg(F.count("batch_id"), F.min("batch_id")).first()
    return oldest if batches > keep_batches else None


def fold_increments(increments: DataFrame) -> DataFrame:
    """``metric, field, clicks`` summed over all batches."""
    return increments.groupBy("metric", "field").agg(F.sum("clicks").cast("bigint").alias("clicks"))
