"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "log_messages ip_ranges region_sheet agent_rules text_lines flume_events name_lines "
    "blocked_names cell_puts landed_files counter_increments"
).split()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = rows_of(s_rows), rows_of(d_rows)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
