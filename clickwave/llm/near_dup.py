"""Groups of near-copies: documents whose sets of word shingles overlap.

An inverted join over MinHash signatures finds the documents to compare. A
signature coordinate here is three minima taken together. Every text is posted
under each of its coordinate values, values that only one text holds are
skipped, and within a posting list the matches of whole signatures are counted
against the list's leading texts, skipping those that a text is already grouped
with. Texts over the match threshold form loose
groups; inside them, links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.llm.graph import components
from clickwave.llm.rows import bound_batches, documents, keyed, restored_id, saved
from clickwave.llm.seen import holds, received, seen, sent_filter
from clickwave.llm.shingle_sets import SHARE_SHINGLES, confirmed_groups, shingles
from clickwave.llm.words import mixed

#: Minima in a signature, and coordinates made of three of them each. Two texts
#: at 75 % similarity share no coordinate about once in 100,000 times.
MINIMA, COORDINATES = 48, 32
#: Matching minima of two texts in one loose group, and of a text that adds nothing to a leading one.
LOOSE, CLOSE = 20, 40
#: Leading texts of a group that may spare a matching text from becoming a leading one.
SPARING = 32
_PLACES = np.random.default_rng(11)
_FACTORS = _PLACES.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
_TRIPLES = np.stack([_PLACES.permutation(MINIMA)[:3] for _ in range(COORDINATES)])


def signature(own: np.ndarray) -> np.ndarray:
    low = own.astype(np.uint32)
    return np.array([(low * factor).min() for factor in _FACTORS], np.uint32)


def posting_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each text and coordinate."""
    keys = np.broadcast_to(np.arange(1, COORDINATES + 1, dtype=np.uint64), (len(signatures), COORDINATES))
    for part in range(3):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, _TRIPLES[:, part]])
    return keys


class PostingList:
    """Texts under one coordinate value, taken in turn; only leading texts are kept.

    Links join texts into groups. A text that matches one leading text of a group
    skips the others, so variants of one text cost their number, not its square.
    """

    def __init__(self) -> None:
        self.leaders: list[int] = []
        self.signatures: list[np.ndarray] = []
        self.groups: dict[int, list[int]] = {}

    def add(self, ids: np.ndarray, signatures: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of the new texts to leading ones, and between leading ones."""
        member, waiting = np.full(len(ids), -1), np.ones(len(ids), bool)

        def compare(group: int, place: int, at: int) -> Iterator[tuple[int, int]]:
            rest = np.flatnonzero((member != group) | waiting if place < SPARING else member != group)
            matches = (signatures[rest] == self.signatures[at]).sum(1)
            waiting[rest[matches >= CLOSE]] = False
            near = rest[(matches >= LOOSE) & (member[rest] != group)]
            for other in np.unique(member[near]).tolist():
                if other >= 0:
                    yield self.leaders[self.groups[other][0]], self.leaders[at]
                    self.groups[group] += self.groups.pop(other)
                    member[member == other] = group
            new = near[member[near] < 0]
            member[new] = group
            yield from ((int(i), self.leaders[at]) for i in ids[new] if i != self.leaders[at])

        for group in list(self.groups):
            for place, at in enumerate(self.groups.get(group, [])[:]):
                if place >= SPARING and (member == group).all():
                    break
                yield from compare(group, place, at)
        while waiting.any():
            first, at = int(waiting.argmax()), len(self.leaders)
            self.leaders.append(int(ids[first]))
            self.signatures.append(signatures[first])
            group = int(member[first]) if member[first] >= 0 else at
            self.groups.setdefault(group, []).append(at)
            member[first], waiting[first] = group, False
            yield from compare(group, len(self.groups[group]) - 1, at)


_MATCHES = "a long, b long, coordinate long, signature binary"


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within sorted posting lists, then the leading texts of the first and the last list as postings."""
    current, postings, is_first = None, PostingList(), False

    def matches(links: list[tuple[int, int]]) -> pa.RecordBatch:
        both, none = np.array(links, np.int64).reshape(-1, 2), [None] * len(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(none, pa.int64()), pa.array(none, pa.binary())],
            ["a", "b", "coordinate", "signature"],
        )

    def leading() -> pa.RecordBatch:
        ids = pa.array(postings.leaders, pa.int64())
        signatures = pa.array([s.tobytes() for s in postings.signatures], pa.binary())
        return pa.RecordBatch.from_arrays(
            [ids, ids, pa.array([current] * len(ids), pa.int64()), signatures], ["a", "b", "coordinate", "signature"]
        )

    for batch in batches:
        keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, MINIMA)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
        links: list[tuple[int, int]] = []
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            if keys[a] != current:
                if is_first:
                    yield leading()
                current, postings, is_first = keys[a], PostingList(), current is None
            links += postings.add(ids[a:b], signatures[a:b])
        yield matches(links)
    yield leading()


def near_copies(docs: DataFrame, at_once: int = SHARE_SHINGLES) -> DataFrame:
    """The group of near-copies that every document belongs to.

    Documents are linked when their sets of five-word shingles have a
    similarity (intersection over union) of 75 % or more; a group is all that
    links reach. Case of A to Z and blanks between words don't count. A text
    without words has no shingles and links with nothing. Equal texts always
    share a group. An empty table gives an empty result. ``at_once`` bounds the
    shingles that a task compares at a time.

    Returns ``id``, ``version``, ``n_shingles``, ``component`` (the smallest
    ``id`` of the group) per row of ``docs``.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = keyed(docs, ["doc_id"]).select("id", "version", F.col("text").cast("binary").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(2).to_pylist():
                own = shingles(text)
                found.append((len(own), xxhash.xxh3_128_digest(b" ".join(text.lower().split())), signature(own).tobytes())
                             if len(own) else (0, None, None))
            sizes, digests, signatures = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["id", "version", "n_shingles", "words", "signature"],
            )

    sketches = saved(texts.mapInArrow(sketch, "id long, version int, n_shingles long, words binary, signature binary"), "sketches")
    # exact copies are one text from here on
    distinct = saved(
        sketches.where("words IS NOT NULL").groupBy("words")
        .agg(F.min(F.struct("id", "version")).alias("first"), F.any_value("signature").alias("signature"), F.any_value("n_shingles").alias("n_shingles"))
        .select("words", "first.id", "first.version", "signature", "n_shingles"),
        "distinct-texts",
    )

    def keys_of(batch: pa.RecordBatch) -> np.ndarray:
        return posting_keys(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, MINIMA))

    sent = sent_filter(spark, seen(distinct.select("signature"), lambda: lambda batch: keys_of(batch).ravel()))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = received(sent)
        for batch in batches:
            keys = keys_of(batch)
            texts_at, places = np.nonzero(holds(shared, keys.ravel()).reshape(keys.shape))
            short = [np.frombuffer(s, np.uint32).astype(np.uint8).tobytes() for s in batch.column("signature").to_pylist()]
            picked = pa.array(texts_at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[texts_at, places].view(np.int64)), batch.column("id").take(picked), pa.array(short, pa.binary()).take(picked)],
                ["coordinate", "id", "signature"],
            )

    # a range of keys may begin or end inside a long posting list: the leading texts of its parts meet again
    parts = saved(
        distinct.select("id", "signature").mapInArrow(post, "coordinate long, id long, signature binary")
        .repartitionByRange("coordinate", "id").sortWithinPartitions("coordinate", "id").mapInArrow(_match, _MATCHES),
        "matches",
    )
    sent.destroy()
    across = (
        parts.where("coordinate IS NOT NULL").select("coordinate", F.col("a").alias("id"), "signature")
        .repartition("coordinate").sortWithinPartitions("coordinate", "id").mapInArrow(_match, _MATCHES)
    )
    links = parts.union(across).where("coordinate IS NULL").select("a", "b")
    loose = components(links).withColumnsRenamed({"node": "id", "component": "loose"})

    members = distinct.select("id", "version", "n_shingles").join(loose, "id")
    groups = confirmed_groups(texts, members, at_once)
    named = distinct.select("words", "id").join(groups.groupBy("id").agg(F.min("component").alias("component")), "id", "left")
    named = saved(named.select("words", F.coalesce("component", "id").alias("component")), "near-copies")
    return sketches.join(named, "words", "left").select("id", "version", "n_shingles", F.coalesce("component", "id").alias("component"))


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """The near-copy group of every document, and whether it is the one to keep."""
    return near_copies(documents(spark, tables)).select(
        restored_id().alias("doc_id"), "n_shingles", restored_id("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
