"""Source, keying and counting jobs on small tables made up for the test, with rows worked out by hand."""

import datetime as dt
import os

import pytest

from clickwave.plans import names, text
from clickwave.sinks.console import show_batch

AT = dt.datetime(2026, 3, 1, 10, 0, 4, tzinfo=dt.timezone.utc)


@pytest.fixture()
def tables(spark, scratch):
    """A folder of tables, each stored as a folder of two part files."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(os.path.join(scratch, f"{name}.parquet"))

    write(
        "text_lines",
        [(1, "a.txt", 1, AT, "b a"), (2, "a.txt", 2, AT, None), (3, "b.txt", 1, AT + dt.timedelta(seconds=1), "")],
        "line_id long, file_name string, line_no int, arrived_at timestamp, value string",
    )
    write(
        "name_lines",
        [(1, AT, "1,ann,x,y"), (2, AT, "2,bob"), (3, AT, "3"), (4, AT, "4,Ann,")],
        "line_id long, arrived_at timestamp, value string",
    )
    write("blocked_names", [("ann",), ("ann",)], "name string")
    write(
        "log_messages",
        [
            (None, bytearray(b"hi"), "notes", 0, 0, AT, 0),
            (bytearray(b"k"), None, "notes", 0, 1, AT, 0),
            (None, bytearray(b"x"), "weblog.main", 1, 0, AT + dt.timedelta(seconds=1), 0),
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    return scratch


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_line_sources_deliver_every_line_but_missing_ones(spark, tables):
    assert rows(text.src_socket(spark, tables)) == [("",), ("b a",)]
    assert rows(text.src_file_stream(spark, tables)) == [("a.txt", 1, "b a"), ("b.txt", 1, "")]


def test_bus_records_are_counted_per_five_seconds_whatever_they_hold(spark, tables):
    counts = text.kafka_message_count(spark, tables).selectExpr("string(batch_start)", "records")
    assert rows(counts) == [("2026-03-01 10:00:00", 2), ("2026-03-01 10:00:05", 1)]


def test_lines_are_keyed_by_their_second_field_and_blocked_by_exact_name(spark, tables):
    keyed = {r["line_id"]: r["name"] for r in names.key_by_field(spark, tables).collect()}
    assert {k: v for k, v in keyed.items() if v is not None} == {1: "ann", 2: "bob", 4: "Ann"}
    assert rows(names.blacklist_stream(spark, tables)) == [(2, "2,bob"), (4, "4,Ann,")]


def test_previews_print_the_batch_and_its_first_rows(spark, capsys):
    show_batch(spark.range(3), 7, 2, "numbers")
    printed = capsys.readouterr().out
    assert "batch 7 at " in printed and "UTC numbers" in printed and "only showing top 2 rows" in printed
    show_batch(spark.range(3), 8, 0)
    assert capsys.readouterr().out == ""
