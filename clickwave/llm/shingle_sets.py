"""Sets of word shingles, and the links between texts whose sets are similar.

Links are confirmed on the full sets, within groups of candidates. A group of
any size is dealt out in shares that fit in a worker's memory. The first text of
the group goes to every share, and most members link with it there. Only those
that don't are then compared with the other shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwave.llm.graph import components
from clickwave.llm.rows import saved
from clickwave.llm.words import hashes, sequence_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: Shingles of one group that a task holds at once.
SHARE_SHINGLES = 2_000_000


def shingles(text: bytes) -> np.ndarray:
    """Hashes of the distinct shingles; a text with fewer words is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(sequence_hashes(hashes(words), min(SHINGLE_WORDS, len(words)), seed=min(SHINGLE_WORDS, len(words))))


def _similar(shared: np.ndarray, own: int, others: np.ndarray) -> np.ndarray:
    return 100 * shared >= SIMILARITY_PERCENT * (own + others - shared)


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first set that it is linked with through any chain."""
    group, left = np.arange(len(sets)), np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    spans = np.split(flat, np.cumsum(sizes)[:-1])
    mark = np.zeros(flat.max() + 1, np.int32)
    while len(left):
        first, frontier, left = left[0], [left[0]], left[1:]
        flat = np.concatenate([spans[i] for i in left]) if len(left) else flat[:0]
        while frontier and len(left):
            own = frontier.pop()
            mark[spans[own]] = 1
            shared = np.add.reduceat(mark[flat], np.concatenate([[0], np.cumsum(sizes[left])[:-1]]))
            mark[spans[own]] = 0
            hit = _similar(shared, sizes[own], sizes[left])
            if hit.any():
                group[left[hit]] = first
                frontier += left[hit].tolist()
                flat, left = flat[np.repeat(~hit, sizes[left])], left[~hit]
    return group


def similar_to(sets: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A function from a set to the places of those ``sets`` that it is linked with."""
    sizes = np.array([len(s) for s in sets])
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts, mark = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.zeros(len(known), np.int32)

    def find(own: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        at = at[known[at] == own]
        mark[at] = 1
        shared = np.add.reduceat(mark[flat], starts)
        mark[at] = 0
        return np.flatnonzero(_similar(shared, len(own), sizes))

    return find


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _link_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the texts of each share among themselves."""
    names = ["loose", "shares", "share", "id", "version", "n_shingles", "component"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    for _, rows in groupby(_rows(batches), key=lambda row: (row[0], row[2])):
        kept, sets = [], []
        for *row, text in rows:
            kept.append(row)
            sets.append(shingles(text))
        firsts = [kept[first][3] for first in linked_groups(sets)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*kept), firsts], types)], names)


def _link_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the texts that come first under each key with all that follow."""
    for _, rows in groupby(_rows(batches), key=lambda row: row[:3]):
        apart, sets, links, find = [], [], set(), None
        for *_, follows, component, text in rows:
            if not follows:
                apart.append(component)
                sets.append(shingles(text))
                continue
            if not sets:
                # no text was dealt into this block
                continue
            find = find or similar_to(sets)
            links.update((apart[at], component) for at in find(shingles(text)) if apart[at] != component)
        both = np.array(sorted(links), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def confirmed_groups(texts: DataFrame, members: DataFrame, at_once: int = SHARE_SHINGLES) -> DataFrame:
    """``id, component`` of candidates: the smallest id that similar sets lead to.

    ``texts`` has ``id, version, text``; ``members`` has ``id, version,
    n_shingles`` and ``loose``, the smallest id of the group of candidates.
    """

    def with_text(rows: DataFrame) -> DataFrame:
        return texts.join(rows, ["id", "version"]).dropDuplicates(["id", "version"])

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("loose").agg(F.ceil(F.sum("n_shingles") / at_once).cast("int").alias(name))

    def dealt(seed: str, count: str) -> F.Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.col(count)).cast("int")

    def numbers(count: str) -> F.Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    share = F.when(F.col("id") == F.col("loose"), numbers("shares")).otherwise(F.array(dealt("share", "shares")))
    found = saved(
        with_text(members.join(parts(members, "shares"), "loose"))
        .select("loose", "shares", F.explode(share).alias("share"), "id", "version", "n_shingles", "text")
        .repartition("loose", "share").sortWithinPartitions("loose", "share", "id")
        .mapInArrow(_link_share, "loose long, shares int, share int, id long, version int, n_shingles long, component long"),
        "linked-texts",
    )
    apart = found.where("shares > 1 AND component <> loose")
    if apart.isEmpty():
        return found.select("id", "component")

    # texts not linked with their group's first meet every share, in blocks that fit in memory too
    follows = F.transform(numbers("blocks"), lambda b: F.struct(F.col("share").alias("share"), b.alias("block"), F.lit(True).alias("follows")))
    leads = F.transform(numbers("shares"), lambda s: F.struct(s.alias("share"), dealt("block", "blocks").alias("block"), F.lit(False).alias("follows")))
    places = F.when(F.col("component") == F.col("loose"), follows).otherwise(F.concat(leads, follows))
    links = (
        with_text(found.join(parts(apart, "blocks"), "loose"))
        .select("loose", F.explode(places).alias("place"), "component", "text")
        .select("loose", "place.*", "component", "text")
        .repartition("loose", "share", "block").sortWithinPartitions("loose", "share", "block", "follows")
        .mapInArrow(_link_rest, "a long, b long")
    )
    joined = components(links).toDF("component", "reached")
    return found.join(joined, "component", "left").select("id", F.coalesce("reached", "component").alias("component"))
