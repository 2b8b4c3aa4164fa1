"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clickwave.plans import cells, clicks, fields, geo, text


def java_split(s, sep):
    parts = s.split(sep)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def floor5(ts: dt.datetime) -> dt.datetime:
    ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    micros = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros - micros % 5_000_000)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_flume_push_word_count(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    expected = Counter()
    for row in pq.read_table(f"{folder}/flume_events.parquet").to_pylist():
        if row["body"] is None:
            continue
        line = re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", row["body"].decode("utf-8", "replace"))
        for w in java_split(line, " "):
            expected[(floor5(row["received_at"]), w)] += 1
    got = {(r["batch_start"], r["word"]): r["count"] for r in text.flume_push_word_count(spark, folder).collect()}
    assert got == dict(expected)


def test_string_predicates(spark, sf001):
    mobile = ("Android", "webOS", "iPhone", "iPad", "iPod", "BlackBerry", "Windows Phone")
    for r in fields.string_predicates(spark, sf001).collect():
        url, agent = r["url"], r["user_agent"]
        assert r["is_home"] == (url == "/")
        assert r["is_article"] == url.startswith("/article")
        assert r["is_about"] == url.startswith("/about")
        assert r["is_stat"] == url.startswith("/stat")
        assert r["is_mobile"] == any(m in agent for m in mobile)


def test_null_defaults(spark, odd):
    rows = geo.null_defaults(spark, odd).collect()
    labels = {r["id"]: r["value"] for r in rows if r["kind"] == "label"}
    regions = {r["seq"]: r["region"] for r in geo.ip_range_regions(spark, odd).collect()}
    assert labels == {k: ("未知" if v is None or v.strip() == "" else v) for k, v in regions.items()}
    blocked = {r["name"] for r in pq.read_table(f"{odd}/blocked_names.parquet").to_pylist()}
    flags = {r["id"]: r["value"] for r in rows if r["kind"] == "blocked"}
    expected = {}
    for row in pq.read_table(f"{odd}/name_lines.parquet").to_pylist():
        parts = java_split(row["value"], ",")
        if len(parts) >= 2:
            expected[row["line_id"]] = "true" if parts[1] in blocked else "false"
    assert flags == expected


def test_partition_writer_stores_every_parsed_row(spark, sf001):
    stored = Counter(tuple(r) for r in cells.sink_partition_writer(spark, sf001).collect())
    parsed = clicks.parse_access_log(spark, sf001).drop("line")
    assert stored == Counter(tuple(r) for r in parsed.collect())
