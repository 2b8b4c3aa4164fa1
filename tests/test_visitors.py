"""Visits, retention, article ranking, failing URLs and counter folding, with rows worked out by hand."""

import os
import random

import pytest

from clickwave.operators.related import related_articles
from clickwave.operators.visitors import (
    article_ranking,
    client_peak_rates,
    failing_urls,
    page_flow,
    visitor_retention,
    visitor_sessions,
)
from clickwave.operators.weblog import parse_access_log
from clickwave.sinks.counters import CounterTable

RECORD = "topic string, partition int, offset long, value binary"


def parsed(spark, *clicks):
    """Parsed rows of log lines made up for the test: ``(ip, time, url, status)``."""
    lines = [f"{ip},{time},GET {url} HTTP/1.1,{status},agent".encode() for ip, time, url, status in clicks]
    rows = [("weblog.main", 0, n, bytearray(line)) for n, line in enumerate(lines)]
    return parse_access_log(spark.createDataFrame(rows, RECORD), with_time=True)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("block_articles", [3, 1000])
def test_related_articles_over_blocks(spark, block_articles):
    """Random readers and a crawler of all articles, against counting every pair."""
    source = random.Random(5)
    readers = {f"1.1.1.{n}": source.sample(range(1, 21), source.randint(1, 5)) for n in range(60)} | {"9.9.9.9": range(1, 25)}
    clicks = [(ip, "2026-03-01 10:00:00", f"/article/{a}", 200) for ip, articles in readers.items() for a in articles]
    log = parsed(spark, *clicks, *clicks[:50], ("9.9.9.9", "2026-03-01 10:00:00", "/about", 200), ("8.8.8.8", "2026-03-01 10:00:00", "/article/99", 200))

    read_by = {a: {ip for ip, articles in readers.items() if a in articles} for a in range(1, 25)}
    expected = []
    for a, own in read_by.items():
        scored = sorted((-len(own & other) / len(own | other), -len(own & other), b) for b, other in read_by.items() if b != a and own & other)
        expected += [(a, n, b, -shared, -similarity) for n, (similarity, shared, b) in enumerate(scored[:4], 1)]
    assert rows(related_articles(log, 4, block_articles)) == expected
    assert rows(related_articles(log.limit(0), 4, block_articles)) == []


def test_a_visit_crosses_midnight_and_ends_after_more_than_thirty_minutes(spark):
    log = parsed(
        spark,
        ("1.1.1.1", "2026-03-02 00:10:00", "/about", 200),
        ("1.1.1.1", "2026-03-01 23:40:00", "/stat", 200),  # exactly 30 minutes before: same visit
        ("1.1.1.1", "2026-03-01 23:40:00", "/", 200),  # same second: the smaller URL is the entry
        ("1.1.1.1", "2026-03-02 00:40:01", "/about", 200),  # one second too late
        ("1.1.1.1", "2026-03-02 00:20:00", "/untracked", 200),  # no page view
        ("2.2.2.2", "2026-03-02 00:20:00", "/", 200),
        ("2.2.2.2", "2026-02-30 00:20:00", "/", 200),  # no such day: rejected
    )
    got = visitor_sessions(log).selectExpr("ip", "string(started_at)", "string(ended_at)", "clicks", "entry_url")
    assert rows(got) == [
        ("1.1.1.1", "2026-03-01 23:40:00", "2026-03-02 00:10:00", 3, "/"),
        ("1.1.1.1", "2026-03-02 00:40:01", "2026-03-02 00:40:01", 1, "/about"),
        ("2.2.2.2", "2026-03-02 00:20:00", "2026-03-02 00:20:00", 1, "/"),
    ]


def test_moves_cross_hours_and_midnight_and_balance(spark):
    log = parsed(
        spark,
        ("1.1.1.1", "2026-03-01 23:50:00", "/", 200),
        ("1.1.1.1", "2026-03-01 23:50:00", "/", 200),  # the same click again
        ("1.1.1.1", "2026-03-01 23:50:00", "/about", 200),  # same second: by URL
        ("1.1.1.1", "2026-03-02 00:20:00", "/about", 200),  # exactly 30 minutes later: same visit
        ("1.1.1.1", "2026-03-02 00:50:01", "/stat", 200),  # too late: a new visit
        ("2.2.2.2", "2026-03-02 00:50:01", "/stat", 200),
    )
    assert rows(page_flow(log)) == [
        ("", "/", 1), ("", "/stat", 2), ("/", "/about", 1), ("/about", "", 1), ("/about", "/about", 1), ("/stat", "", 2),
    ]


def test_busiest_minute_may_cross_an_hour_and_copies_count_once(spark):
    log = parsed(
        spark,
        ("1.1.1.1", "2026-03-01 10:59:30", "/x", 200),
        ("1.1.1.1", "2026-03-01 11:00:29", "/x", 500),  # the last second of the span
        ("1.1.1.1", "2026-03-01 11:00:30", "/x", 200),  # with the one before it: another span of two
        ("1.1.1.1", "2026-03-01 15:00:00", "/x", 200),
        (" 1.1.1.1", "2026-03-01 15:00:00", "/x", 200),
    )
    got = client_peak_rates(log.union(log)).selectExpr("ip", "requests", "peak_requests", "string(peak_started_at)")
    assert rows(got) == [(" 1.1.1.1", 1, 1, "2026-03-01 15:00:00"), ("1.1.1.1", 4, 2, "2026-03-01 10:59:30")]
    longer = client_peak_rates(log, span_seconds=5 * 3600).select("ip", "peak_requests")
    assert rows(longer) == [(" 1.1.1.1", 1), ("1.1.1.1", 4)]


def test_retention_counts_each_visitor_once_a_day(spark):
    log = parsed(
        spark,
        ("1.1.1.1", "2026-03-03 10:00:00", "/", 200),
        ("1.1.1.1", "2026-03-03 10:00:00", "/", 200),
        ("2.2.2.2", "2026-03-03 10:00:00", "/", 200),
        ("1.1.1.1", "2026-03-01 10:00:00", "/", 200),
    )
    assert rows(visitor_retention(log)) == [
        ("20260301", "20260301", 1, 1), ("20260301", "20260303", 1, 2), ("20260303", "20260303", 1, 1),
    ]


def test_articles_with_equal_clicks_share_a_position(spark):
    log = parsed(
        spark,
        ("1.1.1.1", "2026-03-01 10:00:00", "/article/7", 200),
        ("1.1.1.1", "2026-03-01 10:00:01", "/articles/7", 500),
        ("1.1.1.1", "2026-03-01 10:00:02", "/article/8", 200),
        ("2.2.2.2", "2026-03-01 10:00:02", "/article/8", 200),
        ("2.2.2.2", "2026-03-01 10:00:03", "/article/-9", 200),
        ("2.2.2.2", "2026-03-01 10:00:03", "/about", 200),
    )
    assert rows(article_ranking(log)) == [
        ("20260301", -9, 1, 1, 3), ("20260301", 7, 2, 1, 1), ("20260301", 8, 2, 2, 1),
    ]


def test_failing_urls_keep_all_requests_and_the_latest_failure(spark):
    log = parsed(
        spark,
        ("1.1.1.1", "2026-03-01 10:00:00", "/x", 404),
        ("1.1.1.1", "2026-03-01 09:00:00", "/x", 599),
        ("1.1.1.1", "2026-03-01 11:00:00", "/x", 200),
        ("1.1.1.1", "2026-03-01 11:00:00", "/X", 399),
        ("1.1.1.1", "2026-03-01 11:00:00", "/X", 600),
    )
    got = failing_urls(log).selectExpr("url", "requests", "client_errors", "server_errors", "string(last_error_at)")
    assert rows(got) == [("/x", 3, 1, 1, "2026-03-01 10:00:00")]


def test_folding_keeps_counters_and_ignores_replays_of_folded_batches(spark, scratch):
    table = CounterTable(os.path.join(scratch, "counters"))

    def add(batch_id, clicks):
        table.add(spark.createDataFrame([("cityCount", "x ", clicks), ("cityCount", "x", 1)], "metric string, field string, clicks long"), batch_id)

    for batch_id in range(5):
        add(batch_id, 2**40)
    before = rows(table.totals(spark))
    assert before == [("cityCount", "x", 5), ("cityCount", "x ", 5 * 2**40)]
    table.fold(spark, keep_batches=2)
    folded = rows(table.increments(spark))
    assert folded[:2] == [(2, "cityCount", "x", 3), (2, "cityCount", "x ", 3 * 2**40)] and len(folded) == 6
    add(1, 2**40)  # folded already
    add(4, 2**40)  # kept: replaces itself
    assert rows(table.totals(spark)) == before
    table.fold(spark, keep_batches=2)
    assert rows(table.increments(spark)) == folded
    add(5, 1)
    table.fold(spark, keep_batches=2)
    assert rows(table.totals(spark)) == [("cityCount", "x", 6), ("cityCount", "x ", 5 * 2**40 + 1)]


def test_loading_a_log_of_increments_counts_copies_once(spark, scratch):
    log = spark.createDataFrame(
        [(1, "total", "", 5), (1, "total", "", 5), (2, "total", "", 7), (9, "total", "", 1)],
        "batch_id long, metric string, field string, clicks long",
    )
    table = CounterTable(os.path.join(scratch, "counters"))
    table.load(log, keep_batches=1)
    assert rows(table.increments(spark)) == [(2, "total", "", 12), (9, "total", "", 1)]
    few = CounterTable(os.path.join(scratch, "few"))
    few.load(log, keep_batches=3)
    assert len(rows(few.increments(spark))) == 3
