"""Console previews of micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame

PREVIEW_ROWS = 10


def show_batch(df: DataFrame, batch_id: int, rows: int = PREVIEW_ROWS, title: str | None = None) -> None:
    """Print a banner with the batch id and time, then the first ``rows`` rows."""
    if rows <= 0:
        return
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    print(f"========= batch {batch_id} at {stamp} UTC{' ' + title if title else ''} =========")
    df.show(rows, truncate=False)


@contextmanager
def computed_once(df: DataFrame, preview_rows: int) -> Iterator[DataFrame]:
    """``df``, kept while it is written and then shown; left as it is when nothing is shown."""
    if preview_rows <= 0:
        yield df
        return
    kept = df.persist()
    try:
        yield kept
    finally:
        kept.unpersist()
