"""Keyed-line and block-list jobs over ``name_lines`` and ``blocked_names``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.operators.blacklist import flag_blocked, flag_table
from clickwave.operators.blacklist import key_by_field as key_lines
from clickwave.sinks.batch_table import BatchTable
from clickwave.sources.tables import read_table, stream_table
from clickwave.streaming.blacklist import PASSED_SCHEMA, start_blacklist
from clickwave.streaming.runner import BATCH_BYTES, LINE_TRIGGER, finish, run_folder


def key_by_field(spark: SparkSession, tables: str) -> DataFrame:
    """Every line keyed by its second comma field (NULL when missing)."""
    return key_lines(read_table(spark, tables, "name_lines")).select("line_id", "name", "value")


def blacklist_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Every keyed line flagged blocked or not; names listed twice double nothing."""
    keyed = key_by_field(spark, tables).filter(F.col("name").isNotNull())
    return flag_blocked(keyed, read_table(spark, tables, "blocked_names")).select(
        "line_id", "name", "value", "blocked"
    )


def src_inline_table(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct blocked names as a keyed table flagged true."""
    return flag_table(read_table(spark, tables, "blocked_names"))


def blacklist_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Stream the lines, drop those whose name is blocked, and return what passed."""
    run = run_folder(spark, "blacklist_stream", folder)
    passed = BatchTable(f"{run}/passed", PASSED_SCHEMA)
    quarantine = BatchTable(f"{run}/quarantine", PASSED_SCHEMA)
    q = start_blacklist(
        stream_table(spark, tables, "name_lines", max_bytes_per_trigger=BATCH_BYTES),
        read_table(spark, tables, "blocked_names"),
        passed=passed,
        quarantine=quarantine,
        checkpoint=f"{run}/checkpoint",
        trigger=LINE_TRIGGER,
    )
    finish(q, LINE_TRIGGER)
    return passed.read(spark)
