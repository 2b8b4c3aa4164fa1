"""Pack documents into as few fixed-length sequences as possible.

Only lengths matter for packing, so the plan is made from the number of pieces
of each length, a table no longer than a sequence. Martello and Toth's
dominance criterion first fixes sequences that no better packing could do
without; best fit, longest pieces first, packs the rest. Pieces then take
their places by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwave.llm.rows import bound_batches, documents, keyed, restored_id, saved
from clickwave.llm.tokens import encoder, tokenizer_file, tokenizer_json

CAPACITY = 2048
#: Sequences of one kind: how many, and their contents as (length, pieces) pairs.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


def dominant_sets(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Take sequences out of ``counts`` that belong to some best packing.

    A piece gets a sequence to itself if nothing fits beside it. It shares one
    with the longest piece that fits if the two fill it, or if no two others
    would fit there instead: exchanging pieces turns any packing into one that
    has this sequence, without adding any.
    """
    fixed: list[Pattern] = []
    sizes = sorted(s for s, n in counts.items() if n)
    for size in reversed(list(sizes)):
        while counts[size]:
            counts[size] -= 1
            others = sizes[: bisect_right(sizes, capacity - size)]
            while others and not counts[others[-1]]:
                others.pop()
            counts[size] += 1
            smallest = [s for s in sizes[:3] for _ in range(min(2, counts[s] - (s == size)))][:2]
            if not others:
                fixed.append((counts[size], ((size, 1),)))
                counts[size] = 0
            elif size + others[-1] == capacity or sum(smallest) + size > capacity or len(smallest) < 2:
                partner = others[-1]
                n = counts[size] // 2 if partner == size else min(counts[size], counts[partner])
                fixed.append((n, ((size, 2),) if partner == size else ((size, 1), (partner, 1))))
                counts[size] -= n * (1 + (partner == size))
                counts[partner] -= n * (partner != size)
            else:
                break
            sizes = [s for s in sizes if counts[s]]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that still takes it.

    Sequences with equal contents are handled together.
    """
    open_by_room: dict[int, list[list]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, n: int, content: tuple) -> None:
        if not open_by_room[room]:
            insort(rooms, room)
        open_by_room[room].append([n, content])

    for size in sorted((s for s, n in counts.items() if n), reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                each = capacity // size
                if left >= each:
                    put(capacity - each * size, left // each, ((size, each),))
                if left % each:
                    put(capacity - left % each * size, 1, ((size, left % each),))
                break
            room = rooms[at]
            n, content = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms.pop(at)
            each = min(room // size, left)
            used = min(n, left // each)
            if n > used:
                put(room, n - used, content)
            put(room - each * size, used, (*content, (size, each)))
            left -= used * each
    return [(n, content) for groups in open_by_room.values() for n, content in groups]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    left = defaultdict(int, counts)
    return dominant_sets(left, capacity) + best_fit(left, capacity)


def _places(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs of ranks ordered by length and first rank."""
    taken, sequence, runs = defaultdict(int), 0, []
    for n, content in patterns:
        offset = 0
        for size, each in content:
            runs.append((size, taken[size], each, sequence, offset))
            taken[size] += n * each
            offset += size * each
        sequence += n
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "sequence", "offset"), table.T))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Cut documents into token pieces and place each in a sequence of ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a missing or empty text has
    the end id alone. Only documents longer than a sequence are cut, into full
    sequences and a rest. Rows that share a ``doc_id`` are packed each by
    itself. An empty table gives an empty result.

    Returns ``id, piece, start, length, ids, ids_crc32, sequence_id, offset``.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, ranks = encoder(definition.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows, starts, pieces = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = ids_of(text) + end
                for start in range(0, len(ids), 4 * capacity):
                    rows.append(row)
                    starts.append(start // 4)
                    pieces.append(ids[start : start + 4 * capacity])
            lengths, nth = [len(ids) // 4 for ids in pieces], []
            for length in lengths:
                nth.append(ranks[length])
                ranks[length] += 1
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array([s // capacity for s in starts], pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array([zlib.crc32(ids) for ids in pieces], pa.int64()), pa.array([part] * len(rows), pa.int32()),
                 pa.array(nth, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(pieces), "<i4")))],
                ["id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"],
            )

    texts = keyed(docs, ["doc_id"]).select("id", F.col("text").cast("binary").alias("text"))
    pieces = saved(texts.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long, part int, nth long, ids array<int>"), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan(counts, capacity)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = places.value
        run = np.searchsorted(runs["length"] << 44 | runs["rank"], length.to_numpy() << 44 | rank.to_numpy(), "right") - 1
        nth, each = rank.to_numpy() - runs["rank"][run], runs["each"][run]
        return pd.DataFrame({"sequence_id": runs["sequence"][run] + nth // each, "offset": runs["offset"][run] + nth % each * length.to_numpy()})

    placed = pieces.join(ranks, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("id", "piece", "start", "length", "ids", "ids_crc32", "place.*")


def packing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    packed = pack_documents(documents(spark, tables), tokenizer_file())
    return packed.select(restored_id().alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
