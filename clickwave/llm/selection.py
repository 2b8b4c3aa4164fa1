"""Draw documents whose words resemble a target set.

Importance resampling: words are hashed into buckets, and a bucket's gain says
how much more frequent it is in the target texts than in the documents. The
gains of a document's words add up to its weight. Random noise added to the
weight turns the highest scores into a random draw without replacement in
which likely documents are preferred.

The limit for the draw is found without sorting all documents. Every pass takes
some random scores as pivots, counts the documents above, at and between them,
and goes on in the gap that holds the limit. Only the drawn documents are
sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwave.llm.rows import NO_ID, annotate, bound_batches, documents, saved
from clickwave.llm.words import alphanumeric_words

BUCKETS, PIVOTS = 10_000, 32
#: Words whose buckets a task remembers.
_REMEMBERED = 1_000_000


class _Buckets(dict):
    """The bucket of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % BUCKETS
        return bucket

    def of(self, text: bytes) -> np.ndarray:
        words = alphanumeric_words(text)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def word_counts(texts: DataFrame) -> np.ndarray:
    """Words of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(buckets.of(text), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "words"])

    bound_batches(texts.sparkSession)
    found = texts.where("text IS NOT NULL").select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, words long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, words in found.groupBy("bucket").agg(F.sum("words")).collect():  # at most one row per bucket
        counts[bucket] = words
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more likely each bucket is in the target."""
    of_target, of_corpus = float(target.sum()) + BUCKETS, float(corpus.sum()) + BUCKETS
    ratios = (target + 1.0) * of_corpus / ((corpus + 1.0) * of_target)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(share)))


def _position(score: Column | int, order: Column | int) -> Column:
    as_long = lambda x: (x if isinstance(x, Column) else F.lit(x)).cast("long")
    return F.struct(as_long(score).alias("score"), as_long(order).alias("order"))


def kth_largest(rows: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The ``k``-th largest pair of ``score`` and ``order`` in ``rows``, by random pivots and exact counts."""
    key, step = _position(F.col("score"), F.col("order")), 0
    while True:
        step += 1
        picked = rows.select("score", "order").orderBy(F.xxhash64("score", "order", F.lit(step))).limit(pivots).distinct().collect()
        chosen = sorted(map(tuple, picked), reverse=True)
        listed = F.array(*[_position(*pivot) for pivot in chosen])
        counted = rows.groupBy(F.size(F.filter(listed, lambda p: p > key)).alias("above"), F.array_contains(listed, key).alias("at")).count()
        # from the top: what lies above the first pivot, that pivot, what lies between it and the second, ...
        for above, is_pivot, count in sorted(map(tuple, counted.collect())):
            if k > count:
                k -= count
            elif is_pivot:
                return chosen[above]
            else:
                break
        # the score alone is compared too, as files can be skipped by it
        if above < len(chosen):
            rows = rows.where((F.col("score") >= chosen[above][0]) & (key > _position(*chosen[above])))
        if above > 0:
            rows = rows.where((F.col("score") <= chosen[above - 1][0]) & (key < _position(*chosen[above - 1])))


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank`` from 1, by descending ``score`` and ``order``. Parts of the order are sorted and counted apart."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("order")]
    # a row's place is the number of its part in the upper bits, and its number within the part in the lower 33
    placed = saved(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "drawn"
    )
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    number = F.col("place") - F.shiftleft(F.col("part"), 33)
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + number + 1).drop("part", "start", "place")


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, keep: list[str] | None = None
) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those with words of the ``target`` texts.

    Words are lower-cased runs of letters and digits. Documents with fewer than
    ``min_words`` are never drawn and don't count for the share. The same
    ``seed`` gives the same draw. Ties go to the smaller ``doc_id``. A missing
    text has no words; rows that share a ``doc_id`` get the same noise, but each
    counts as a document. An empty target still gives a draw, which then prefers
    rare words. An empty table gives an empty result.

    Returns ``document``, ``n_features`` (words), ``weight``, ``score`` and
    ``rank`` (from 1, null if not drawn) for every row of ``docs``.
    """
    corpus = word_counts(docs)
    gains = bucket_gains(word_counts(target), corpus)

    def reader():
        buckets = _Buckets()

        def read(texts: list[bytes]) -> tuple[list[int], list[int]]:
            found = [buckets.of(text) for text in texts]
            return [len(f) for f in found], [int(gains[f].sum()) for f in found]

        return read

    columns = keep or docs.columns
    carried = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("own"), "doc_id", "text")
    weighed = annotate(carried, reader, "n_features long, weight long", ["own", "doc_id"])
    doc_id = F.col("document.doc_id")
    scored = saved(
        weighed.select(
            F.col("document.own").alias("document"), "n_features", "weight", (F.col("weight") + _noise(doc_id, seed)).alias("score"),
            # larger for smaller ids
            F.bitwise_not(F.coalesce(doc_id.cast("long"), F.lit(NO_ID))).alias("order"),
        ),
        "weighed-documents",
    )
    able = scored.where(F.col("n_features") >= min_words)
    wanted = percent * able.count() // 100
    rank = F.lit(None).cast("long")
    result = ["document", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, rank.alias("rank"))
    last = _position(*kth_largest(able, wanted))
    in_reach = (F.col("n_features") >= min_words) & (_position(F.col("score"), F.col("order")) >= last)
    # equal rows at the limit are more than are wanted
    drawn = ranked(scored.where(in_reach)).select(*result, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return drawn.union(scored.where(~in_reach).select(*result, rank))


def drawn_document_report(spark: SparkSession, tables: str) -> DataFrame:
    """Weight, score and place in the draw of every document, with the benchmark texts as target."""
    drawn = draw_like(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), keep=["doc_id"])
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")
