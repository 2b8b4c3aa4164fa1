"""Decoding checked against plain Python over the same rows."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickwave.plans import files, text

MARKS = {b"\xef\xbb": "UTF-8", b"\xff\xfe": "UTF-16LE", b"\xfe\xff": "UTF-16BE", b"\x5c\x75": "US-ASCII"}


def python_lines(content: bytes):
    charset = MARKS.get(content[:2], "GBK")
    text_ = content.decode(charset, errors="replace")
    if text_.startswith("\ufeff"):
        text_ = text_[1:]
    if text_ == "":
        return charset, []
    text_ = re.sub(r"(\r\n|\r|\n)\Z", "", text_)
    return charset, re.split(r"\r\n|\r|\n", text_)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_mixed_encoding_matches_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    table = pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
    expected = set()
    for row in table:
        charset, lines = python_lines(row["content"])
        for i, line in enumerate(lines, 1):
            expected.add((row["path"], charset, i, line))
    got = {tuple(r) for r in files.src_mixed_encoding(spark, folder).collect()}
    assert got == expected
    assert len({r[2] for r in got}) > 1


def test_mixed_encoding_small_files(spark):
    rows = [
        ("a", b"\xef\xbb\xbfx,1\r\ny,2\n"),
        ("b", "\ufeffz,3\r\n".encode("utf-16-le")),
        ("c", "\ufeffq,4".encode("utf-16-be")),
        ("d", b"\\u4e2d,5\n\n"),
        ("e", "中文,6\r".encode("gbk")),
        ("f", b""),
    ]
    from clickwave.operators.decoding import decode_files, file_lines

    df = spark.createDataFrame(rows, "path string, content binary")
    got = sorted(tuple(r) for r in file_lines(decode_files(df)).collect())
    assert got == [
        ("a", "UTF-8", 1, "x,1"), ("a", "UTF-8", 2, "y,2"),
        ("b", "UTF-16LE", 1, "z,3"),
        ("c", "UTF-16BE", 1, "q,4"),
        ("d", "US-ASCII", 1, "\\u4e2d,5"), ("d", "US-ASCII", 2, ""),
        ("e", "GBK", 1, "中文,6"),
    ]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_event_bodies_match_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    table = pq.read_table(f"{folder}/flume_events.parquet").to_pylist()
    expected = {}
    for row in table:
        body = row["body"]
        line = None if body is None else re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", body.decode("utf-8", "replace"))
        expected[row["event_id"]] = line
    got = {r["event_id"]: r["line"] for r in text.event_bodies(spark, folder).collect()}
    assert got == expected


def test_corrupt_files_decode_with_replacement(spark):
    from clickwave.operators.decoding import decode_files, file_lines

    # deliberately corrupted bytes, made up for the test
    rows = [("odd", b"\xff\xfea\x00b"), ("ascii", b"\\u,\xff\n"), ("gbk", b"\x81")]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = sorted(tuple(r) for r in file_lines(decode_files(df)).collect())
    assert got == [("ascii", "US-ASCII", 1, "\\u,\ufffd"), ("gbk", "GBK", 1, "\ufffd"), ("odd", "UTF-16LE", 1, "a\ufffd")]


def test_bad_lines_of_count_files_are_set_aside(spark, scratch):
    table = pa.table({"path": ["a", "b"], "content": ["Ost,5\nOst,x\nost,5\n ,1\nOst,2,\n".encode(), "Ost,-1\r\n西,3,4\n西,7\n".encode("utf-8-sig")]})
    pq.write_table(table, f"{scratch}/landed_files.parquet")
    sheet = pa.table({"row_no": [1, 2, 3, 4], "name": ["Ost", "Ost", "西", " "], "code": [1.0, 2.0, 3.0, 4.0]})
    pq.write_table(sheet, f"{scratch}/region_sheet.parquet")
    got = files.region_file_totals(spark, scratch, f"{scratch}/run")
    assert sorted(tuple(r) for r in got.collect()) == [("Ost", 2, 3, 6), ("西", 1, 1, 7)]
    bad = spark.read.parquet(f"{scratch}/run/lines").filter("NOT good")
    assert sorted((r["path"], r["line_no"]) for r in bad.collect()) == [("a", 2), ("a", 3), ("a", 4), ("b", 2)]
