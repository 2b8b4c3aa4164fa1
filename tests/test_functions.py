"""Column expressions on small rows built here, odd cases included."""

import pytest
from pyspark.sql import functions as F

from clickwave.functions import (
    comma_fields,
    compact_time,
    default_label,
    epoch_ms,
    interval_start,
    ipv4_to_long,
    is_blank,
    log_day,
    space_tokens,
    strict_int,
    trim_control,
    utf8_text,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_split_drops_trailing_empty_fields(spark):
    cases = {
        "a,b,c": ["a", "b", "c"],
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        "": [""],
        ",,,": [],
        "a": ["a"],
        "a,b,\r": ["a", "b", "\r"],
        None: None,
    }
    df = one_col(spark, list(cases)).select("v", comma_fields("v").alias("f"))
    got = {r["v"]: r["f"] for r in df.collect()}
    assert got == cases


def test_space_tokens_keep_tabs_and_inner_empties(spark):
    cases = {
        "a A a,": ["a", "A", "a,"],
        "a  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        " ": [],
        "a\tb": ["a\tb"],
        "value : 0": ["value", ":", "0"],
    }
    df = one_col(spark, list(cases)).select("v", space_tokens("v").alias("t"))
    assert {r["v"]: r["t"] for r in df.collect()} == cases


def test_strict_int(spark):
    cases = {
        "200": 200, "+200": 200, "-7": -7, "007": 7, " 200": None, "200 ": None,
        "abc": None, "": None, "99999999999": None, "2147483647": 2147483647,
        "2147483648": None, "1e3": None, "١٢": None, None: None,
    }
    df = one_col(spark, list(cases)).select("v", strict_int("v").alias("i"))
    assert {r["v"]: r["i"] for r in df.collect()} == cases


def test_log_time_is_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        cases = {
            "2026-03-01 10:20:30": (1772360430000, "20260301102030", "20260301"),
            "2026-02-30 10:00:00": (None, None, None),
            "2026-3-01 10:00:00": (None, None, None),
            "2026-03-01T10:00:00": (None, None, None),
            "2026-03-01 10:00:00.5": (None, None, None),
            "2026-03-01 24:00:00": (None, None, None),
            "12026-03-01 10:00:00": (None, None, None),
            "yesterday": (None, None, None),
            "2024-02-29 23:59:59": (1709251199000, "20240229235959", "20240229"),
        }
        df = one_col(spark, list(cases)).select(
            "v", epoch_ms("v").alias("ms"), compact_time("v").alias("c"), log_day("v").alias("d")
        )
        got = {r["v"]: (r["ms"], r["c"], r["d"]) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == cases


def test_ipv4_to_long(spark):
    cases = {
        "10.0.0.1": 167772161, "10.0.0.01": 167772161, "0.0.0.0": 0,
        "255.255.255.255": 4294967295, " 10.2.3.4": None, "10.0.0": None,
        "256.1.1.1": None, "1.2.3.4.5": None, "::1": None, "1.2.3.4 ": None,
        "0001.2.3.4": None, "": None, None: None,
    }
    df = one_col(spark, list(cases)).select("v", ipv4_to_long("v").alias("n"))
    assert {r["v"]: r["n"] for r in df.collect()} == cases


def test_utf8_and_trim_control(spark):
    rows = [(b"\t  hello world \r\n",), (b"a\xffb",), (b"",), (None,), (b"\x01\x02x\x7f",)]
    df = spark.createDataFrame(rows, "b binary").select(trim_control(utf8_text("b")).alias("s"))
    assert [r["s"] for r in df.collect()] == ["hello world", "a�b", "", None, "x\x7f"]


def test_blank_labels_default(spark):
    df = one_col(spark, ["Redfen", "", "   ", None, "Cindermoor ", "\t"]).select(
        default_label("v").alias("l"), is_blank("v").alias("b")
    )
    assert [tuple(r) for r in df.collect()] == [
        ("Redfen", False), ("未知", True), ("未知", True), ("未知", True), ("Cindermoor ", False), ("未知", True)
    ]


@pytest.mark.parametrize("ts,start", [
    ("2026-03-01 00:00:04.999999", "2026-03-01 00:00:00"),
    ("2026-03-01 00:00:05", "2026-03-01 00:00:05"),
    ("2026-03-01 00:00:09.5", "2026-03-01 00:00:05"),
])
def test_interval_start(spark, ts, start):
    df = spark.createDataFrame([(ts,)], "t string").select(
        F.date_format(interval_start(F.to_timestamp("t"), 5), "yyyy-MM-dd HH:mm:ss").alias("s")
    )
    assert df.first()["s"] == start


def test_sql_word_count_matches_grouping(spark):
    from clickwave.operators.words import sql_word_count, word_count, words

    lines = spark.createDataFrame([("a b a",), ("b c",), ("",), (None,)], "value string")
    toks = words(lines)
    assert {tuple(r) for r in sql_word_count(toks).collect()} == {tuple(r) for r in word_count(toks).collect()}
    assert {tuple(r) for r in word_count(toks).collect()} == {("a", 2), ("b", 2), ("c", 1), ("", 1)}
