"""Store-writing jobs: cell upserts and per-partition writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwave.operators.weblog import parse_access_log, weblog_records
from clickwave.sinks.cells import CellTable
from clickwave.sinks.partition_writer import JsonFileStore, write_partitions
from clickwave.sources.tables import read_table
from clickwave.streaming.runner import run_folder

PARSED_STORE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, reject_reason STRING, ip STRING, day STRING, "
    "url STRING, article_id INT, status_code INT, user_agent STRING"
)


def sink_cell_upsert(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Merge the whole write log into the cell table under ``folder`` (a new,
    empty one by default); each cell keeps its latest version, and merging
    the same log again leaves the table unchanged."""
    table = CellTable(spark, f"{run_folder(spark, 'cells', folder)}/table")
    table.upsert(read_table(spark, tables, "cell_puts"))
    return table.read()


def sink_partition_writer(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write the parsed access-log rows to a store, one connection per partition,
    and return what the store holds."""
    store = JsonFileStore(f"{run_folder(spark, 'partition_writer', folder)}/store")
    parsed = parse_access_log(weblog_records(read_table(spark, tables, "log_messages")))
    write_partitions(parsed.drop("line"), store)
    return store.read(spark, PARSED_STORE_SCHEMA)
