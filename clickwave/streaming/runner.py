"""Running streaming queries: work folders, triggers and completion.

Checkpoints and result tables live under the session's shared checkpoint
folder (see ``clickwave.workspace``).
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickwave.workspace import new_run_folder

# Live triggers: the click statistics every 10 s, the other streams every 5 s.
CLICK_TRIGGER = {"processingTime": "10 seconds"}
LINE_TRIGGER = {"processingTime": "5 seconds"}
# Most input of one micro-batch when a stream starts on a backlog. Raise it on
# a large cluster: a batch should keep all cores busy and fit its interval.
BATCH_BYTES = 2**30
# Process everything available now (in bounded batches), then stop.
DRAIN = {"availableNow": True}


def run_folder(spark: SparkSession, job: str, folder: str | None = None) -> str:
    """``folder`` when given (to resume a job where it stopped), else a fresh one."""
    return folder.rstrip("/") if folder else new_run_folder(spark, job)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict[str, Any], name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a draining query to finish; re-raise its failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise err


def finish(query: StreamingQuery, trigger: dict[str, Any], timeout_s: float | None = None) -> None:
    """Bring a replay to its end: a draining query stops by itself; a query
    on a processing-time trigger processes everything available, then stops."""
    if trigger.get("availableNow") or trigger.get("once"):
        run_to_end(query, timeout_s)
        return
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err
