"""Find benchmark items in training documents.

Each batch of documents is a shard with an FM-index of its own: the
Burrows-Wheeler transform of its words in a wavelet matrix. Backward search
runs all phrases of the benchmark through the index at once, sampled suffix
positions locate them, and overlapping places merge into spans. Words that no
phrase uses end every match, so only stretches of known words are indexed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.llm.rows import annotate, documents, saved, sent
from clickwave.llm.words import alphanumeric_words

WINDOW_WORDS, SAMPLE = 10, 8
#: Benchmark characters that one pass over the documents looks for.
BLOCK_CHARS = 3_000_000

FIELDS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class Phrases:
    """The windows of a block of benchmark items as numbered words."""

    def __init__(self, items: list[tuple[str | None, bytes]]) -> None:
        self.words: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            own = [self.words.setdefault(w, len(self.words) + 2) for w in alphanumeric_words(text)]
            for at in range(max(1, len(own) - WINDOW_WORDS + 1) if own else 0):
                holders.setdefault(tuple(own[at : at + WINDOW_WORDS]), set()).add(item)
        self.items = [sorted(x - {None}) for x in holders.values()]
        self.sizes = np.array([len(p) for p in holders], np.int64)
        self.shortest = int(self.sizes.min(initial=WINDOW_WORDS))
        #: last word first, as backward search takes them; 0 where a phrase has no more words
        self.backward = np.zeros((len(holders), WINDOW_WORDS), np.int64)
        for row, phrase in enumerate(holders):
            self.backward[row, : len(phrase)] = phrase[::-1]


class FMIndex:
    """Full-text index of a sequence of small positive numbers."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0)
        order = self._suffixes(text)
        self.bwt = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % SAMPLE == 0, order, -1)
        self.levels = []
        rest = self.bwt
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = rest >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(rest) - int(ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Start positions in suffix order, by doubling the compared length."""
        rank, size = text, 1
        while True:
            after = np.zeros(len(text), np.int64)
            after[:-size] = rank[size:] + 1
            key = rank.astype(np.int64) * (int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(len(text), np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            size *= 2
            if rank[order[-1]] == len(text) - 1 or size >= len(text):
                return order

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each pair: where suffixes with the symbol put before them start, counted from ``rows``."""
        start, at = np.zeros_like(rows), rows
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.before[symbols] + at - start

    def find(self, backward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (phrase, position)."""
        phrases = np.flatnonzero(backward[:, 0] <= self.bwt.max())
        first, last = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.bwt))
        for symbols in backward.T:
            own = symbols[phrases]
            going = (own > 0) & (own < len(self.before) - 1)
            first = np.where(going, self.step(np.where(going, own, 0), first), first)
            last = np.where(going, self.step(np.where(going, own, 0), last), np.where(own > 0, first, last))
            phrases, first, last = (x[first < last] for x in (phrases, first, last))
        sizes = last - first
        rows = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(sizes) else sizes
        places, steps, waiting = np.full(len(rows), -1), 0, np.arange(len(rows))
        while len(waiting):
            known = self.sampled[rows[waiting]]
            places[waiting[known >= 0]] = known[known >= 0] + steps
            waiting = waiting[known < 0]
            rows[waiting] = self.step(self.bwt[rows[waiting]], rows[waiting])
            steps += 1
        return np.repeat(phrases, sizes), places


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    return spans


def find_phrases(texts: list[bytes], phrases: Phrases) -> tuple[list[int], list[list[dict]], list[list[str]]]:
    """Number of words, merged spans and found items of each text."""
    numbers, sizes = [], []
    for text in texts:
        words = alphanumeric_words(text)
        sizes.append(len(words))
        numbers.append(np.fromiter(map(phrases.words.get, words, repeat(1)), np.int64, len(words)))
        numbers.append(np.ones(1, np.int64))
    spans, items = [[] for _ in texts], [[] for _ in texts]
    if not texts or not len(phrases.sizes):
        return sizes, spans, items
    shard = np.concatenate(numbers)
    known = shard > 1
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= phrases.shortest
    starts, ends = starts[long_enough], ends[long_enough]
    if not len(starts):
        return sizes, spans, items
    # a stretch keeps the unknown word after it
    widths = ends - starts + 1
    places = np.repeat(starts - np.concatenate([[0], np.cumsum(widths)[:-1]]), widths) + np.arange(widths.sum())
    found, at = FMIndex(shard[places]).find(phrases.backward)
    begins = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
    at = places[at]
    rows = np.searchsorted(begins, at, "right") - 1
    order = np.argsort(rows, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(rows[order])) + 1):
        if len(part):
            row = rows[part[0]]
            own = at[part] - begins[row]
            spans[row] = _merged(own, own + phrases.sizes[found[part]])
            items[row] = sorted({item for p in np.unique(found[part]) for item in phrases.items[p]})
    return sizes, spans, items


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Places where documents repeat ten consecutive words of a benchmark item.

    Words are lower-cased runs of letters and digits; an item with fewer than
    ten words must occur whole, and one without words occurs nowhere. Missing
    texts have no words. Items without an id are found like others, but not
    listed. Large benchmarks are taken in blocks of items, one after another,
    with a pass over the documents for each. An empty table of documents gives an
    empty result, an empty benchmark no finds.

    Returns ``document``, ``n_words``, ``spans`` (of words, merged in each pass) and
    ``items`` (ids as strings).
    """
    spark = docs.sparkSession

    def blocks():
        block, size = [], 0
        for item, text in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
            block.append((item, text.encode()))
            size += len(text)
            if size > BLOCK_CHARS:
                yield block
                block, size = [], 0
        yield block

    columns = list(keep or docs.columns)
    waiting = blocks()
    block, following = next(waiting), next(waiting, None)
    carried = columns if following is None else list(dict.fromkeys([*columns, "text"]))
    found = None
    while block is not None:

        def reader(phrases=sent(spark, Phrases(block))):
            own = phrases()
            return lambda texts: find_phrases(texts, own)

        if found is None:
            found = annotate(docs, reader, FIELDS, carried)
        else:
            again = found.select("document", "spans", "items", F.col("document.text").alias("text"), F.lit(0).alias("doc_id"))
            found = annotate(again, reader, FIELDS, ["document", "spans", "items"]).select(
                "document.document", "n_words",
                F.concat("document.spans", "spans").alias("spans"), F.array_union("document.items", "items").alias("items"),
            )
        if following is not None:
            # done with these phrases before the next are made
            found = saved(found, "benchmark-items")
        block, following = following, next(waiting, None)
    own = F.struct(*[F.col("document").getField(c).alias(c) for c in columns])
    return found.withColumn("document", own) if carried != columns else found


def hit_words(spans: str = "spans") -> F.Column:
    """Number of words inside the spans; those of several passes may overlap."""
    words = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1)))
    return F.size(F.array_distinct(words)).cast("long")


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which items."""
    found = find_benchmark_items(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), ["doc_id"])
    return found.select(
        "document.doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
