"""Find phrases whose words stand together far more often than apart.

Frequent phrases are mined with a sample. Phrases that repeat in the sample are
proposed. One pass over all texts then counts exactly what is proposed and its
border, the phrases that are not proposed although all their parts are. If a
phrase of the border turns out frequent, longer phrases around it were not
counted, so it is proposed too and a further pass counts what that adds. When a
pass brings no such surprise, every frequent phrase has been counted.

The proposals are kept in a filter of fixed size. It may hold a few phrases too
many, which are then counted without need, but the result stays exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwave.llm.rows import bound_batches, documents, saved
from clickwave.llm.seen import holds, received, seen, sent_filter
from clickwave.llm.words import hashes, mixed, sequence_hashes

MAX_WORDS, MIN_COUNT = 4, 30
#: One of so many documents is in the sample.
SAMPLED = 8
#: Words that a task counts phrases in at once.
_AT_ONCE = 2_500_000

BREAK = b"."
_SEPARATORS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(_SEPARATORS + b"\t", BREAK * len(_SEPARATORS) + b" ")


def words_and_breaks(text: bytes) -> list[bytes]:
    """Lower-cased words, with a break wherever a phrase cannot go on, and at the end."""
    return [*text.lower().translate(_PLAIN).replace(BREAK, b" . ").split(), BREAK]


def _of_language(words: np.ndarray, language: bytes) -> np.ndarray:
    """Hashes of words that differ between languages."""
    return mixed(words + np.uint64(xxhash.xxh3_64_intdigest(language)))


def _numbered(rows: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple[list[bytes], dict[bytes, np.ndarray]]]:
    """Texts as numbers of their words, 0 for a break, by language: many texts at once."""

    def nothing():
        numbers = defaultdict(count().__next__)
        numbers[BREAK]
        return numbers, defaultdict(list), 0

    numbers, texts, size = nothing()
    for language, text in rows:
        words = words_and_breaks(text)
        texts[language].append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        size += len(words)
        if size >= _AT_ONCE:
            yield list(numbers), {k: np.concatenate(v) for k, v in texts.items()}
            numbers, texts, size = nothing()
    if size:
        yield list(numbers), {k: np.concatenate(v) for k, v in texts.items()}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())


def sampled_phrases(batch: pa.RecordBatch) -> np.ndarray:
    """Hashes of all phrases that can be part of a longer one."""
    found = [np.empty(0, np.uint64)]
    for words, texts in _numbered(_rows([batch])):
        own = hashes(words)
        for language, numbers in texts.items():
            hashed, is_word = _of_language(own, language)[numbers], numbers > 0
            for size in range(1, MAX_WORDS):
                whole = np.logical_and.reduce([is_word[k : len(is_word) - size + 1 + k] for k in range(size)])
                found.append(sequence_hashes(hashed, size, seed=size)[whole])
    return np.concatenate(found)


def phrase_hashes(batch: pa.RecordBatch) -> np.ndarray:
    """The same hashes for rows of ``language`` and ``phrase``."""
    languages, phrases = batch.column(0).to_pylist(), [p.split(b" ") for p in batch.column(1).to_pylist()]
    sizes, out = np.array([len(p) for p in phrases], np.int64), np.zeros(len(phrases), np.uint64)
    if not len(sizes):
        return out
    own = np.repeat(np.array([xxhash.xxh3_64_intdigest(x) for x in languages], np.uint64), sizes)
    hashed, starts = mixed(hashes([w for p in phrases for w in p]) + own), np.cumsum(sizes) - sizes
    for size in range(1, MAX_WORDS):
        at = np.flatnonzero(sizes == size)
        if len(at):
            out[at] = sequence_hashes(hashed, size, seed=size)[starts[at]]
    return out


def _counted(language: bytes, words: pa.Array, hashed: np.ndarray, numbers: np.ndarray, proposed: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases whose parts are all proposed; those already so ``before`` are left out."""

    def rows(phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        named = pc.binary_join_element_wise(pa.scalar(language + b"\n"), phrases, b"")
        return pa.RecordBatch.from_arrays([named, pa.array(counts)], ["phrase", "n"])

    at, left = np.flatnonzero(numbers), np.zeros(len(numbers), np.int64)
    known = np.zeros(len(at), bool) if before is None else np.ones(len(at), bool)
    if before is None:
        # the phrase of no words stands for all words of the language
        yield rows(pa.array([b""]), np.array([len(at)]))
    for size in range(1, MAX_WORDS + 1):
        if not len(at):
            return
        _, first, which, counts = np.unique(
            left[at] * len(words) + numbers[at + size - 1], return_index=True, return_inverse=True, return_counts=True
        )
        new = np.flatnonzero(~known[first])
        if len(new):
            places = at[first[new]]
            parts = [words.take(pa.array(numbers[places + k])) for k in range(size)]
            yield rows(pc.binary_join_element_wise(*parts, b" "), counts[new])
        if size == MAX_WORDS:
            return
        # a phrase of one word more needs both parts, that from here and that from the next word on
        hashes_here = sequence_hashes(hashed, size, seed=size)[at[first]]
        left[at] = which
        whole, earlier = (np.zeros(len(numbers) + 1, bool) for _ in range(2))
        whole[at] = holds(proposed, hashes_here)[which]
        if before is not None:
            earlier[at] = holds(before, hashes_here)[which]
        at = at[whole[at] & whole[at + 1]]
        known = earlier[at] & earlier[at + 1]


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sampled: int = SAMPLED) -> DataFrame:
    """``language, phrase, size, n`` of all phrases of up to four words with ``min_count`` occurrences or more.

    Words are separated by blanks and tabs; phrases don't cross ``. , ; : ! ?``
    or line ends. A to Z are lower-cased. Overlapping occurrences all count.
    The phrase of no words (``size`` 0) counts all words of a language.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce("lang", F.lit("und")).cast("binary").alias("lang"), text.cast("binary").alias("text"))
    proposals = seen(texts.where(F.pmod(F.xxhash64("text"), F.lit(sampled)) == 0), lambda: sampled_phrases)
    sent, found = [sent_filter(spark, proposals)], []
    while True:

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = received(*sent), received(*sent[:-1]) if sent[1:] else None
            for words, by_language in _numbered(_rows(batches)):
                own, words = hashes(words), pa.array(words, pa.binary())
                for language, numbers in by_language.items():
                    yield from _counted(language, words, _of_language(own, language)[numbers], numbers, *known)

        # tasks have combined their counts already
        counts = texts.mapInArrow(tally, "phrase binary, n long").repartition("phrase").groupBy("phrase").agg(F.sum("n").alias("n"))
        name = F.col("phrase").cast("string")
        phrase = F.substring_index(name, "\n", -1)
        size = F.when(phrase == "", 0).otherwise(F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1)
        language = F.substring(name, F.lit(1), F.length(name) - F.length(phrase) - 1)
        frequent = saved(
            counts.where(F.col("n") >= min_count).select(language.alias("language"), phrase.alias("phrase"), size.alias("size"), "n"), "frequent-phrases"
        )
        found.append(frequent)

        def surprising():
            return lambda batch: (own := phrase_hashes(batch))[~holds(proposals, own)]

        parts = frequent.where(F.col("size").between(1, MAX_WORDS - 1)).select(F.col("language").cast("binary"), F.col("phrase").cast("binary"))
        added = seen(parts, surprising, again=False)
        if not added.any():
            break
        proposals |= added
        sent.append(sent_filter(spark, added))
    for filter_sent in sent:
        filter_sent.destroy()
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _part(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, absorbed_percent: int = 80, sampled: int = SAMPLED) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together.

    A phrase is cut in two at every place. Its score compares how often it
    occurs with how often its parts do, at the worst cut: a million if the
    parts never occur apart. A phrase is left out when a longer one around it
    has ``absorbed_percent`` of its occurrences. Repeated rows count each time,
    a missing language is ``und``, and missing texts have no words. Without
    frequent phrases the result is empty.

    Returns ``lang, rank, phrase, a`` (occurrences), ``l, r`` (of the parts),
    ``n`` (all words of the language) and ``score``.
    """
    counts = saved(frequent_phrases(docs, min_count, sampled), "counted-phrases")
    words = F.split("phrase", " ", -1)
    candidates = counts.where("size > 1").select("language", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    cuts = candidates.select("language", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("language", "phrase", "a", "cut", _part(F.col("words"), 1, F.col("cut")).alias("first"),
                       _part(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("language", F.col("phrase").alias(part), F.col("n").alias(name)), ["language", part])
    score = F.expr("CAST(a AS DECIMAL(19,0)) * 2000000 DIV (CAST(l AS DECIMAL(19,0)) + r)")
    worst = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    # every part of a longer phrase, with the most occurrences of a phrase around it
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda start: _part(F.col("words"), start, n))))
    around = candidates.where("size > 2").select("language", F.explode(spans).alias("phrase"), "a").groupBy("language", "phrase").agg(F.max("a").alias("around"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    kept = worst.join(around, ["language", "phrase"], "left").where(
        F.col("around").isNull() | (wide("around") * 100 < wide("a") * absorbed_percent)
    )
    best = Window.partitionBy("language").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    chosen = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("language", "n")
    return chosen.join(totals, "language").select(
        F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", F.col("worst.score").alias("score")
    )


def collocation_report(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases that belong together in each language of the documents."""
    return collocations(documents(spark, tables))
