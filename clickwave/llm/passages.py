"""Remove long passages that an earlier document already holds.

A join on hashes of all phrases of 50 words finds those that an earlier
document holds. Copied phrases that overlap or touch are merged into one
passage, so a phrase across the boundary of two sources is found like any
other.

Only phrases that may repeat are indexed. Each phrase has an anchor, the
smallest hash among its runs of ten words, and equal phrases have equal
anchors, so a filter of repeated anchors leaves out the rest. Of equal texts,
only the first takes part.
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
from clickwave.llm.words import hashes, mixed, sequence_hashes

PHRASE_WORDS, ANCHOR_WORDS = 50, 10
BLANKS = " \t\n\x0b\f\r"


def anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every phrase, from the words' hashes."""
    if len(words) < PHRASE_WORDS:
        return np.empty(0, np.uint64)
    runs, size, width = sequence_hashes(words, ANCHOR_WORDS, seed=1), 1, PHRASE_WORDS - ANCHOR_WORDS + 1
    while 2 * size <= width:
        runs, size = np.minimum(runs[:-size], runs[size:]), 2 * size
    n = len(words) - PHRASE_WORDS + 1
    return np.minimum(runs[:n], runs[width - size :][:n])


def row_hashes(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    return mixed(mixed(ids.astype(np.int64).view(np.uint64)) + versions.astype(np.int64).view(np.uint64))


def new_ranges(starts: np.ndarray) -> list[dict[str, int]]:
    """What lies between the copied factors, from the starts of phrases with an earlier source."""
    ranges, at = [], 0
    for factor in np.split(starts, np.flatnonzero(np.diff(starts) > PHRASE_WORDS) + 1):
        if factor[0] > at:
            ranges.append({"start": at + 1, "length": int(factor[0]) - at})
        at = int(factor[-1]) + PHRASE_WORDS
    return [*ranges, {"start": at + 1, "length": 2**30}]


def drop_copied_passages(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Remove every word inside 50 consecutive words that also stand in a document with a smaller ``doc_id``.

    Words are separated by ASCII blanks and compared as they are. Texts under
    50 words stay whole; a missing text has no words. Phrases are judged on
    the input, not on what is left. Rows that share a ``doc_id`` are no source
    for each other. An empty table gives an empty result.

    Returns ``document``, ``id``, ``n_words``, ``n_removed`` and ``kept`` (the
    words left, joined by single spaces).
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = keyed(docs, keep)
    texts = rows.select("id", "version", F.col("text").cast("binary").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [text.split() for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(w) for w in words], pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(b" ".join(w)) for w in words], pa.binary())],
                ["id", "version", "n_words", "words"],
            )

    long_texts = saved(texts.mapInArrow(digest, "id long, version int, n_words int, words binary").where(F.col("n_words") >= PHRASE_WORDS), "long-texts")
    firsts = saved(long_texts.groupBy("words").agg(F.min(F.struct("id", "version")).alias("first")), "first-copies")
    copies = long_texts.join(firsts, "words").where("id > first.id").select("id", "version", F.lit(None).cast("int").alias("start"))

    taking_part = sent_filter(spark, seen(
        firsts.select("first.id", "first.version"), lambda: lambda batch: row_hashes(batch.column(0).to_numpy(), batch.column(1).to_numpy()), again=False,
    ))

    def first_texts(batch: pa.RecordBatch, firsts_filter: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        part = holds(firsts_filter, row_hashes(batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        for row, text in enumerate(batch.column(2).to_pylist()):
            if part[row] and len(words := text.split()) >= PHRASE_WORDS:
                yield row, hashes(words)

    def anchor_hashes():
        own = received(taking_part)
        return lambda batch: np.concatenate([np.empty(0, np.uint64), *(np.unique(anchors(words)) for _, words in first_texts(batch, own))])

    repeated = sent_filter(spark, seen(texts, anchor_hashes))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, anchors_again = received(taking_part), received(repeated)
        for batch in batches:
            picked, starts, one, two = [], [], [], []
            for row, words in first_texts(batch, own):
                at = np.flatnonzero(holds(anchors_again, anchors(words)))
                if len(at):
                    picked.append(np.full(len(at), row))
                    starts.append(at)
                    one.append(sequence_hashes(words, PHRASE_WORDS, seed=2)[at])
                    two.append(sequence_hashes(words, PHRASE_WORDS, seed=3)[at])
            if picked:
                rows_at = pa.array(np.concatenate(picked))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows_at), batch.column(1).take(rows_at), pa.array(np.concatenate(starts).astype(np.int32)),
                     pa.array(np.concatenate(one).view(np.int64)), pa.array(np.concatenate(two).view(np.int64))],
                    ["id", "version", "start", "phrase", "phrase_check"],
                )

    phrases = saved(texts.mapInArrow(index, "id long, version int, start int, phrase long, phrase_check long"), "phrases")
    taking_part.destroy()
    repeated.destroy()
    sources = (phrases.groupBy("phrase", "phrase_check").agg(F.min("id").alias("source"), F.max("id").alias("last"))
               .where("source < last").drop("last"))
    copied = phrases.join(sources, ["phrase", "phrase_check"]).where("id > source").select("id", "version", "start")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
        for batch in batches:
            ranges = [[] if whole else new_ranges(np.unique(np.array(starts)))
                      for starts, whole in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ranges, kind)], ["id", "version", "ranges"])

    marks = (
        copied.union(copies).groupBy("id", "version")
        .agg(F.collect_list("start").alias("starts"), F.bool_or(F.col("start").isNull()).alias("whole"))
        .mapInArrow(parse, "id long, version int, ranges array<struct<start:int,length:int>>")
    )
    plain = F.regexp_replace(F.btrim("text", F.lit(BLANKS)), r"[ \t-\r]+", " ")
    count = lambda text: F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")

    def left(words: F.Column) -> F.Column:
        """The words inside the ranges; the last range may go beyond the text."""
        places = lambda r: F.sequence(r["start"] - 1, F.least(r["start"] - 1 + r["length"], F.size(words)) - 1)
        inside = F.filter("ranges", lambda r: r["start"] <= F.size(words))
        return F.flatten(F.transform(inside, lambda r: F.transform(places(r), lambda at: F.get(words, at))))

    kept = F.array_join(bound(F.split("plain", " ", -1), left), " ")
    return (
        with_marks(rows.withColumn("plain", plain), marks)
        .withColumn("kept", F.when(F.col("ranges").isNull(), F.col("plain")).otherwise(kept))
        .withColumn("n_words", count(F.col("plain")))
        .select("document", "id", "n_words", (F.col("n_words") - count(F.col("kept"))).alias("n_removed"), "kept")
    )


def copied_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """What removing copied passages leaves of every document."""
    return drop_copied_passages(documents(spark, tables), keep=["doc_id"]).select(
        restored_id().alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
