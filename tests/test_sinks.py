"""Cell upserts, per-partition writers, counter tables and source options."""

import json
import os

import pytest
from pyspark.sql import functions as F

from clickwave.operators.cells import latest_cells, rows_to_puts
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.cells import CellTable
from clickwave.sinks.counters import CounterTable
from clickwave.sinks.partition_writer import JsonFileStore, write_partitions
from clickwave.sources.bus import kafka_options, topic_list
from clickwave.sources.tables import read_table

PUTS = "put_id long, row_key string, family string, qualifier string, value string, version long"


def test_cell_upsert_latest_wins_and_reapply_is_stable(spark, scratch):
    puts = spark.createDataFrame(
        [
            (1, "r1", "f", "a", "x", 10),
            (2, "r1", "f", "a", "y", 10),  # same version, later write wins
            (3, "r1", "f", "a", "old", 5),  # older version logged later loses
            (4, "r1", "f", "b", None, 7),  # a null value wins like any other
            (5, "r2", "f", "a", "z", 1),
        ],
        PUTS,
    )
    table = CellTable(spark, os.path.join(scratch, "cells"))
    table.upsert(puts)
    first = sorted(tuple(r) for r in table.read().collect())
    assert first == [("r1", "f", "a", "y", 10), ("r1", "f", "b", None, 7), ("r2", "f", "a", "z", 1)]
    table.upsert(puts)
    assert sorted(tuple(r) for r in table.read().collect()) == first
    table.upsert(spark.createDataFrame([(6, "r2", "f", "a", "new", 2)], PUTS))
    assert ("r2", "f", "a", "new", 2) in {tuple(r) for r in table.read().collect()}


def test_rows_to_puts_unpivots(spark):
    rows = spark.createDataFrame([("k1", 1, "a", 3, 100)], "id string, seq long, name string, n int, ts long")
    puts = rows_to_puts(rows, "id", "cf", ["name", "n"], "ts", "seq")
    got = sorted((r["row_key"], r["family"], r["qualifier"], r["value"]) for r in latest_cells(puts).collect())
    assert got == [("k1", "cf", "n", "3"), ("k1", "cf", "name", "a")]


def test_cell_log_on_tables(spark, odd):
    cells = latest_cells(read_table(spark, odd, "cell_puts"))
    keys = cells.select("row_key", "family", "qualifier")
    assert keys.count() == keys.distinct().count()


def test_partition_writer_one_client_per_partition(spark, scratch):
    folder = os.path.join(scratch, "store")
    df = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("key"), (F.col("id") * 2).alias("v"))
    write_partitions(df, JsonFileStore(folder), chunk_size=64)
    files = [f for f in os.listdir(folder) if f.endswith(".json")]
    assert len(files) == 4
    rows = [json.loads(line) for f in files for line in open(os.path.join(folder, f), encoding="utf-8")]
    assert sorted(r["key"] for r in rows) == list(range(1000))


def test_counter_table_replay_and_empty(spark, scratch):
    table = CounterTable(os.path.join(scratch, "c"))
    assert table.totals(spark).count() == 0
    inc = spark.createDataFrame([("totalClickCount", "", 3), ("cityCount", "R", 3)], "metric string, field string, clicks long")
    table.add(inc, 0)
    table.add(inc, 1)
    table.add(inc, 1)
    assert {tuple(r) for r in table.counter(spark, "totalClickCount").collect()} == {("totalClickCount", 6)}
    assert {tuple(r) for r in table.hash_fields(spark, "cityCount").collect()} == {("R", 6)}


def test_batch_table_empty_batch_writes_nothing(spark, scratch):
    t = BatchTable(os.path.join(scratch, "t"), "a string")
    t.write(spark.createDataFrame([], "a string"), 0)
    assert t.read(spark).count() == 0


def test_kafka_options():
    opts = kafka_options("b1:9092,b2:9092", "weblog.main, weblog.mobile,notes", group="g", readers_per_topic=2)
    assert opts["subscribe"] == "weblog.main,weblog.mobile,notes"
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["kafka.group.id"] == "g" and opts["minPartitions"] == "6"
    assert opts["startingOffsets"] == "earliest"
    assert topic_list(["a", " b ", ""]) == ["a", "b"]
    assert "kafka.group.id" not in kafka_options("b", "t")


def test_cell_job_reapplied_to_same_table(spark, sf001, scratch):
    from clickwave.plans import cells

    folder = os.path.join(scratch, "cells")
    first = sorted(tuple(r) for r in cells.sink_cell_upsert(spark, sf001, folder).collect())
    again = sorted(tuple(r) for r in cells.sink_cell_upsert(spark, sf001, folder).collect())
    assert first == again and len(first) > 0


def test_failed_partition_leaves_no_file(spark, scratch):
    rows = spark.range(0, 10, 1, 1).selectExpr("IF(id = 7, raise_error('made to fail'), id) AS id")
    with pytest.raises(Exception, match="made to fail"):
        write_partitions(rows, JsonFileStore(scratch), chunk_size=2)
    assert [name for name in os.listdir(scratch) if not name.endswith(".crc")] == []


def test_an_upsert_rewrites_only_the_parts_it_touches(spark, scratch):
    path = os.path.join(scratch, "cells")
    table = CellTable(spark, path, parts=8)
    table.upsert(spark.createDataFrame([(i, f"r{i}", "f", "a", "x", 1) for i in range(100)], PUTS))
    table.upsert(spark.createDataFrame([(100, "r7", "f", "a", "y", 2)], PUTS))
    table.upsert(spark.createDataFrame([], PUTS))
    snapshots = sorted(name for name in os.listdir(path) if name.startswith("snapshot="))
    assert [len([f for f in os.listdir(os.path.join(path, s)) if f.startswith("part=")]) for s in snapshots] == [8, 1]
    got = {r["row_key"]: r["value"] for r in table.read().collect()}
    assert got == {f"r{i}": "y" if i == 7 else "x" for i in range(100)}


def test_a_failed_upsert_changes_nothing_and_can_be_run_again(spark, scratch):
    path = os.path.join(scratch, "cells")
    table = CellTable(spark, path, parts=4)
    table.upsert(spark.createDataFrame([(i, f"r{i}", "f", "a", "x", 1) for i in range(100)], PUTS))
    before = sorted(tuple(r) for r in table.read().collect())
    puts = spark.createDataFrame([(100 + i, f"r{i}", "f", "a", "y", 2) for i in range(100)], PUTS)
    fails = puts.withColumn("value", F.when(F.col("put_id") == 150, F.raise_error(F.lit("made to fail"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="made to fail"):
        table.upsert(fails)
    # some files of a snapshot that was never finished
    latest_cells(puts.limit(3)).withColumn("part", F.lit(0)).write.partitionBy("part").parquet(f"{path}/snapshot=2-unfinished")
    assert sorted(tuple(r) for r in table.read().collect()) == before
    table.upsert(puts)
    assert sorted(tuple(r) for r in table.read().collect()) == [(*row[:3], "y", 2) for row in before]


def test_a_growing_table_is_dealt_into_more_parts(spark, scratch):
    path = os.path.join(scratch, "cells")
    for first in range(0, 400, 100):
        CellTable(spark, path, part_cells=50).upsert(
            spark.createDataFrame([(i, f"r{i}", "f", "a", str(i), 1) for i in range(first, first + 100)], PUTS)
        )
    assert {(r["row_key"], r["value"]) for r in CellTable(spark, path).read().collect()} == {(f"r{i}", str(i)) for i in range(400)}
    commits = spark.read.parquet(f"{path}/commits").orderBy("commit").collect()
    assert [(r["cells"], len(r["folders"])) for r in commits] == [(100, 2), (200, 2), (300, 4), (400, 4)]
