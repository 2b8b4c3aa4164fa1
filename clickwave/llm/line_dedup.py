"""Drop lines that many documents repeat.

Two Bloom filters, of line hashes seen once and seen again, leave only
suspected repeats; these alone are shuffled, counted exactly and joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.llm.rows import bound, bound_batches, documents, keyed, restored_id, saved, with_marks
from clickwave.llm.seen import holds, received, seen, sent_filter

BLANKS = b" \t\n\v\f\r"


def _long_lines(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Positions of the long lines of a text by the hash of their stripped, lower-cased form."""
    found: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(BLANKS).lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                found.setdefault(xxhash.xxh3_128_digest(key), []).append(at)
    return found


def _short_hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, keep: list[str] | None = None) -> DataFrame:
    """Remove lines found in ``min_docs`` documents or more, except in the largest ``doc_id`` that holds them.

    Lines count as equal when they match without blanks at their ends and
    without regard to the case of A to Z; lines under ``min_chars`` characters
    always stay. A missing or empty text is one empty line. Every row counts
    as a document, equal rows too. An empty table gives an empty result.

    Returns ``document``, ``id``, ``n_lines`` (before), ``n_dropped`` and
    ``kept`` (the text that is left).
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = keyed(docs, keep)
    texts = rows.select("id", "version", F.col("text").cast("binary").alias("text"))

    def line_hashes():
        return lambda batch: _short_hashes([k for text in batch.column(2).to_pylist() for k in _long_lines(text, min_chars)])

    sent = sent_filter(spark, seen(texts, line_hashes))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = received(sent)
        for batch in batches:
            found = [(row, key, at) for row, text in enumerate(batch.column(2).to_pylist())
                     for key, at in _long_lines(text, min_chars).items()]
            if found:
                hit = holds(repeated, _short_hashes([key for _, key, _ in found]))
                found = [x for x, is_hit in zip(found, hit) if is_hit]
            picked = pa.array([row for row, _, _ in found], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(picked), batch.column(1).take(picked),
                 pa.array([key for _, key, _ in found], pa.binary()), pa.array([at for _, _, at in found], pa.list_(pa.int32()))],
                ["id", "version", "line", "at"],
            )

    lines = saved(texts.mapInArrow(suspects, "id long, version int, line binary, at array<int>"), "repeated-lines")
    sent.destroy()
    holders = lines.groupBy("line").agg(F.count("*").alias("holders"), F.max("id").alias("keeper")).where(F.col("holders") >= min_docs)
    dropped = (
        lines.join(holders, "line")
        .where(F.col("id") < F.col("keeper"))
        .groupBy("id", "version")
        .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("dropped"))
    )
    all_lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("dropped"))
    return with_marks(rows, dropped).select(
        "document",
        "id",
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(bound(all_lines, lambda lines: F.transform(left, lambda at: F.get(lines, at))), "\n"))
        .alias("kept"),
    )


def repeated_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """What dropping repeated lines leaves of every document."""
    return drop_repeated_lines(documents(spark, tables), keep=["doc_id"]).select(
        restored_id().alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
