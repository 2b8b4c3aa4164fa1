"""Streams replayed over files that land one after another: restarts, replays
and stream-equals-batch."""

import os
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickwave.operators.profiles import PART_SCHEMA, visitor_profiles
from clickwave.plans import clicks, names, text
from clickwave.sinks.batch_table import BatchTable
from clickwave.sinks.counters import CounterTable
from clickwave.sources.lines import text_file_lines
from clickwave.sources.tables import read_table, stream_table
from clickwave.streaming import blacklist
from clickwave.streaming.clicks import QUARANTINE_SCHEMA, process_click_batch
from clickwave.streaming.landing import landed, start_landing
from clickwave.streaming.runner import DRAIN, run_to_end
from clickwave.streaming.words import (
    RUNNING_SCHEMA,
    STATE_SCHEMA,
    combined,
    current_states,
    latest_totals,
    start_custom_state,
    start_running_word_count,
)
from clickwave.streaming.visits import profile_table


def land(folder, name, table: pa.Table, parts: int):
    """Write ``table`` as ``parts`` files that arrive one after another."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"{name}.parquet" if i == 0 else f"{name}-{i}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def python_word_counts(values):
    out = Counter()
    for v in values:
        if v is None:
            continue
        toks = v.split(" ")
        while len(toks) > 1 and toks[-1] == "":
            toks.pop()
        if toks == [""] and v != "":
            toks = []
        out.update(toks)
    return out


def test_running_counts_survive_restart(spark, sf001, scratch):
    lines = pq.read_table(f"{sf001}/text_lines.parquet")
    incoming = os.path.join(scratch, "in")
    first = lines.slice(0, 1000)
    second = lines.slice(1000)
    land(incoming, "text_lines", first, 2)
    sink = BatchTable(os.path.join(scratch, "totals"), RUNNING_SCHEMA)
    ck = os.path.join(scratch, "ck")
    run_to_end(start_running_word_count(stream_table(spark, incoming, "text_lines", 1), sink=sink, checkpoint=ck, trigger=DRAIN))
    # more files arrive while the job is down; the restart resumes from the checkpoint
    pq.write_table(second, os.path.join(incoming, "text_lines-9.parquet"))
    run_to_end(start_running_word_count(stream_table(spark, incoming, "text_lines", 1), sink=sink, checkpoint=ck, trigger=DRAIN))
    got = {r["word"]: r["count"] for r in latest_totals(spark, sink).collect()}
    assert got == dict(python_word_counts(lines.column("value").to_pylist()))


def test_custom_state_can_remove_keys(spark, sf001, scratch):
    lines = pq.read_table(f"{sf001}/text_lines.parquet").slice(0, 600)
    incoming = os.path.join(scratch, "in")
    land(incoming, "text_lines", lines, 3)

    def capped(values, state):
        total = sum(values) + (state or 0)
        return None if total >= 3 else total

    sink = BatchTable(os.path.join(scratch, "states"), STATE_SCHEMA)
    q = start_custom_state(
        stream_table(spark, incoming, "text_lines", 1), sink=sink, checkpoint=os.path.join(scratch, "ck"),
        fold=capped, trigger=DRAIN,
    )
    run_to_end(q)
    got = {r["word"]: r["state"] for r in current_states(spark, sink).collect()}
    # brute force over the same three batches
    state = {}
    for i in range(3):
        piece = lines.slice(i * 600 // 3, 200)
        batch = python_word_counts(piece.column("value").to_pylist())
        for w, n in batch.items():
            new = capped([1] * n, state.get(w))
            if new is None:
                state.pop(w, None)
            else:
                state[w] = new
    assert got == state
    assert got and all(v < 3 for v in got.values())


def test_a_frequent_word_sends_few_values_to_its_state(spark):
    tokens = spark.range(0, 50_000, numPartitions=4).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("w"), F.col("id") % 70)).otherwise("hot").alias("word"), F.lit(1).cast("long").alias("value")
    )
    values = combined(tokens, "sum")
    assert values.count() <= 4 * 8
    assert {tuple(r) for r in values.groupBy("word").agg(F.sum("value")).collect()} == {
        tuple(r) for r in tokens.groupBy("word").agg(F.count("*")).collect()
    }


def test_a_consumer_group_counts_only_new_records(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/log_messages.parquet")
    land(scratch, "log_messages", table.slice(0, 2000), 1)
    first = text.kafka_receiver_word_count(spark, scratch, group="readers").groupBy().sum("count").first()[0]
    pq.write_table(table.slice(2000), os.path.join(scratch, "log_messages-later.parquet"))
    second = text.kafka_receiver_word_count(spark, scratch, group="readers")
    assert Counter(map(tuple, second.collect())) == Counter(map(tuple, text.kafka_direct_word_count(spark, scratch).collect()))
    assert second.groupBy().sum("count").first()[0] > first
    folder = text._group_folder(spark, "word-count", "readers", scratch, text.NOTES_TOPICS)
    assert len([name for name in os.listdir(f"{folder}/checkpoint/commits") if name.isdigit()]) == 2
    assert text._group_folder(spark, "word-count", "others", scratch, text.NOTES_TOPICS) != folder


def test_watched_folder_takes_a_bounded_number_of_files_at_once(spark, sf001, scratch):
    lines = pq.read_table(f"{sf001}/text_lines.parquet").slice(0, 500)
    land(os.path.join(scratch, "in"), "text_lines", lines, 5)
    got = text.src_file_stream(spark, os.path.join(scratch, "in"), os.path.join(scratch, "run"), files_per_batch=2)
    assert got.count() == sum(v is not None for v in lines.column("value").to_pylist())
    assert len([name for name in os.listdir(os.path.join(scratch, "run", "checkpoint", "commits")) if name.isdigit()]) == 3
    with pytest.raises(ValueError, match="not by both"):
        stream_table(spark, os.path.join(scratch, "in"), "text_lines", 1, 1)


def test_bus_records_come_from_the_brokers_given(spark, sf001, monkeypatch):
    asked = []

    def read_bus(spark, brokers, topics, **options):
        asked.append((brokers, topics))
        return stream_table(spark, sf001, "log_messages")

    monkeypatch.setattr(text, "read_bus", read_bus)
    assert text.src_kafka_direct(spark, "/nowhere", "notes", brokers="bus:9092").count() > 0
    assert asked == [("bus:9092", "notes")]


def test_the_block_list_is_read_once(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "names.parquet")
    pq.write_table(pa.table({"name": ["b", "a", "b", None]}), path)
    for most in (blacklist.FEW_NAMES, 1):
        monkeypatch.setattr(blacklist, "FEW_NAMES", most)
        names_then = blacklist.read_once(spark.read.parquet(path))
        pq.write_table(pa.table({"name": ["c"]}), path)
        assert {r["name"] for r in names_then.collect()} == {"a", "b", None}
        pq.write_table(pa.table({"name": ["b", "a", "b", None]}), path)


def test_click_counters_are_idempotent_per_batch(spark, sf001, scratch):
    records = read_table(spark, sf001, "log_messages").filter(F.col("topic").startswith("weblog"))
    lookup = clicks.lookup_index(spark, sf001)
    rules = clicks.browser_rules(spark, sf001)
    counters = CounterTable(os.path.join(scratch, "counters"))
    quarantine = BatchTable(os.path.join(scratch, "quarantine"), QUARANTINE_SCHEMA)
    a = records.filter(F.col("offset") % 2 == 0)
    b = records.filter(F.col("offset") % 2 == 1)
    kw = dict(lookup=lookup, rules=rules, counters=counters, quarantine=quarantine)
    process_click_batch(a, 0, **kw)
    process_click_batch(b, 1, **kw)
    process_click_batch(b, 1, **kw)  # replayed after a failure
    got = {(r["metric"], r["field"]): r["clicks"] for r in counters.totals(spark).collect()}
    want = {(r["metric"], r["field"]): r["clicks"] for r in clicks.click_dashboard(spark, sf001).collect()}
    assert got == want
    rejected = quarantine.read(spark)
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0
    assert rejected.count() == clicks.parse_access_log(spark, sf001).filter("reject_reason is not null").count()


def test_click_stream_over_several_files_with_restart(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/log_messages.parquet")
    folder = os.path.join(scratch, "tables")
    land(folder, "log_messages", table, 3)
    for t in ("ip_ranges", "region_sheet", "agent_rules"):
        pq.write_table(pq.read_table(f"{sf001}/{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    from clickwave.operators.weblog import WEBLOG_TOPICS
    from clickwave.sources.bus import read_landed_bus
    from clickwave.streaming.clicks import start_click_stats

    counters = CounterTable(os.path.join(scratch, "counters"))
    quarantine = BatchTable(os.path.join(scratch, "quarantine"), QUARANTINE_SCHEMA)
    ck = os.path.join(scratch, "ck")
    kw = dict(
        lookup=clicks.lookup_index(spark, folder), rules=clicks.browser_rules(spark, folder),
        counters=counters, quarantine=quarantine, checkpoint=ck,
    )
    # first run stops after one file; the second run picks up the rest
    q = start_click_stats(read_landed_bus(spark, folder, "log_messages", WEBLOG_TOPICS, 1), trigger={"once": True}, **kw)
    run_to_end(q)
    q = start_click_stats(read_landed_bus(spark, folder, "log_messages", WEBLOG_TOPICS, 1), trigger=DRAIN, **kw)
    run_to_end(q)
    got = {(r["metric"], r["field"]): r["clicks"] for r in counters.totals(spark).collect()}
    want = {(r["metric"], r["field"]): r["clicks"] for r in clicks.click_dashboard(spark, sf001).collect()}
    assert got == want


def test_flume_pull_drains_each_event_once(spark, sf001):
    a = {tuple(r) for r in text.flume_pull_word_count(spark, sf001, drains=3).collect()}
    b = {tuple(r) for r in text.flume_push_word_count(spark, sf001).collect()}
    assert a == b


def test_text_files_land_once_with_line_numbers(spark, scratch):
    # file contents are made up for the test
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write(b"one two\r\nthree\n\nfour")
    with open(os.path.join(folder, "b.txt"), "wb") as fh:
        fh.write(b"x y\n")
    out = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")
    run_to_end(start_landing(text_file_lines(spark, folder, 1), path=out, checkpoint=ck, trigger=DRAIN))
    with open(os.path.join(folder, "c.txt"), "wb") as fh:
        fh.write(b"late")
    run_to_end(start_landing(text_file_lines(spark, folder, 1), path=out, checkpoint=ck, trigger=DRAIN))
    got = sorted(
        (r["file_name"], r["line_no"], r["value"])
        for r in landed(spark, out, "file_name string, line_no int, arrived_at timestamp, value string").collect()
    )
    assert got == [
        ("a.txt", 1, "one two"), ("a.txt", 2, "three"), ("a.txt", 3, ""), ("a.txt", 4, "four"),
        ("b.txt", 1, "x y"), ("c.txt", 1, "late"),
    ]


def test_blacklist_stream_equals_batch(spark, odd):
    streamed = Counter(tuple(r) for r in names.blacklist_stream(spark, odd).collect())
    flagged = names.blacklist_flag(spark, odd).filter(~F.col("blocked")).select("line_id", "value")
    assert streamed == Counter(tuple(r) for r in flagged.collect())


def test_word_count_sums_to_tokens(spark, odd):
    wc = text.word_count(spark, odd)
    total = wc.agg(F.sum("count")).first()[0]
    assert total == text.tokenize(spark, odd).count()


def test_rerun_with_same_folder_counts_nothing_twice(spark, sf001, scratch):
    folder = os.path.join(scratch, "job")
    first = {tuple(r) for r in text.stateful_word_count(spark, sf001, folder).collect()}
    again = {tuple(r) for r in text.stateful_word_count(spark, sf001, folder).collect()}
    assert first == again
    c1 = {tuple(r) for r in clicks.click_stats_stream(spark, sf001, folder=os.path.join(scratch, "clicks")).collect()}
    c2 = {tuple(r) for r in clicks.click_stats_stream(spark, sf001, folder=os.path.join(scratch, "clicks")).collect()}
    assert c1 == c2


def test_click_stream_on_live_trigger_matches_drain(spark, sf001):
    from clickwave.streaming.runner import CLICK_TRIGGER

    live = {tuple(r) for r in clicks.click_stats_stream(spark, sf001, trigger=CLICK_TRIGGER).collect()}
    drained = {tuple(r) for r in clicks.click_stats_stream(spark, sf001).collect()}
    assert live == drained and live


def test_live_file_and_event_apps(spark, sf001, scratch):
    from clickwave.streaming import apps
    from clickwave.streaming.runner import LINE_TRIGGER, finish

    # file contents are made up for the test
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    with open(os.path.join(watched, "a.txt"), "w") as fh:
        fh.write("a b a\nb c\n")
    folder = os.path.join(scratch, "files-job")
    finish(apps.file_word_count(spark, watched, folder), LINE_TRIGGER)
    counts = BatchTable(os.path.join(folder, "counts"), "batch_start timestamp, word string, count long")
    got = Counter()
    for r in counts.read(spark).collect():
        got[r["word"]] += r["count"]
    assert got == Counter({"a": 2, "b": 2, "c": 1})

    landing = os.path.join(scratch, "events")
    os.makedirs(landing)
    events = pq.read_table(f"{sf001}/flume_events.parquet").select(["agent_host", "received_at", "body"])
    pq.write_table(events, os.path.join(landing, "part-0.parquet"))
    pull = os.path.join(scratch, "pull-job")
    finish(apps.flume_pull_word_count(spark, landing, pull), {"availableNow": True})
    finish(apps.flume_pull_word_count(spark, landing, pull), {"availableNow": True})
    from clickwave.streaming.words import interval_totals

    drained = {tuple(r) for r in interval_totals(spark, BatchTable(os.path.join(pull, "counts"), "batch_start timestamp, word string, count long")).collect()}
    assert drained == {tuple(r) for r in text.flume_push_word_count(spark, sf001).collect()}


def test_streams_read_tables_stored_as_files_or_folders(spark, sf001, scratch):
    """One file, a folder of part files and a late file with an old date all give every row."""
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/text_lines.parquet")
    expected = Counter(tuple(r) for r in text.word_count_to_db(spark, sf001).collect())
    assert Counter(tuple(r) for r in text.word_count_to_db(spark, scratch).collect()) == expected
    run = f"{scratch}/run"
    totals = {r["word"]: r["count"] for r in text.stateful_word_count(spark, scratch, folder=run).collect()}
    lines.limit(1).selectExpr("line_id", "file_name", "line_no", "arrived_at", "'late_word' AS value").write.parquet(f"{scratch}/text_lines-late.parquet")
    for name in os.listdir(f"{scratch}/text_lines-late.parquet"):
        os.utime(f"{scratch}/text_lines-late.parquet/{name}", (1_000_000_000, 1_000_000_000))
    assert {r["word"]: r["count"] for r in text.stateful_word_count(spark, scratch, folder=run).collect()} == {**totals, "late_word": 1}


def test_consumer_group_reads_only_new_records(spark, sf001, scratch):
    records = spark.read.parquet(f"{sf001}/log_messages.parquet")
    records.limit(50).write.parquet(f"{scratch}/log_messages.parquet")
    assert text.src_kafka_group(spark, scratch, group="g").count() == 50
    records.limit(20).write.parquet(f"{scratch}/log_messages-more.parquet")
    assert text.src_kafka_group(spark, scratch, group="g").count() == 70


def test_merging_old_profile_parts_keeps_the_profiles(spark, scratch):
    table = profile_table(scratch)
    page = lambda s, url: (datetime(2026, 3, 1 + s // 10, 1, 0, s), url)
    for batch, (second, article, url) in enumerate([(5, 7, "/article/7"), (12, 8, "/article/8"), (5, None, "/stat"), (12, 8, "/article/8")]):
        at, url = page(second, url)
        row = ("1.1.1.1", "agent", f"2026030{at.day}", article, 1, at, (at, url), 0, "Firefox", "Ost")
        table.add(spark.createDataFrame([row], PART_SCHEMA), batch)
    profiles = lambda: visitor_profiles(table.increments(spark)).drop("first_click_at", "last_click_at").collect()
    before = profiles()
    assert [tuple(r) for r in before] == [("1.1.1.1", "agent", 4, 2, "/article/8", 8, 0, "Firefox", "Ost")]
    table.fold(spark, keep_batches=1)
    assert table.increments(spark).count() == 4 and profiles() == before
