"""Fixed-size filters of the hashes that a data set holds once, or repeats.

Two Bloom filters are filled together: one of hashes seen once, one of hashes
seen again. Tasks send the bit positions they set, positions are dealt by
segment of the filter, and each segment is merged by itself. A filter takes
``2**BITS`` bits at any input size. One that is too small for its input lets
more through, but it never misses a repeated hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

BITS = 28
_SEGMENT_BITS = 22
_FLUSH = 4_000_000


def _positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(2**BITS - 1)
    return (hashes & mask).astype(np.int64), (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def holds(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter may hold."""
    first, second = _positions(hashes)
    both = (filter_bits[first >> 3] >> (first & 7)) & (filter_bits[second >> 3] >> (second & 7))
    return (both & 1).astype(bool)


def sent_filter(spark: SparkSession, bits: np.ndarray) -> Broadcast:
    """Send a filter to all tasks, compressed: it takes little room while it holds little."""
    return spark.sparkContext.broadcast(zlib.compress(bits, 1))


def received(*filters: Broadcast) -> np.ndarray:
    """The hashes of all the filters sent, as one filter. Tasks call this once each."""
    out = np.frombuffer(zlib.decompress(filters[0].value), np.uint8)
    for more in filters[1:]:
        out = out | np.frombuffer(zlib.decompress(more.value), np.uint8)
    return out


def seen(rows: DataFrame, reader: Callable[[], Callable[[pa.RecordBatch], np.ndarray]], again: bool = True) -> np.ndarray:
    """The filter of hashes that ``rows`` hold more than once (``again``) or at all.

    ``reader()`` runs once per task and returns a function from a batch to its
    hashes, with each hash as often as it should count.
    """

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, waiting = reader(), []

        def sent() -> Iterator[pa.RecordBatch]:
            if not sum(map(len, waiting)):
                return
            found, counts = np.unique(np.concatenate([p for h in waiting for p in _positions(h)]), return_counts=True)
            waiting.clear()
            ends = np.searchsorted(found, np.arange(0, 2**BITS + 1, 2**_SEGMENT_BITS))
            for segment, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                if a < b:
                    own = (found[a:b] - (segment << _SEGMENT_BITS)).astype(np.uint32)
                    yield pa.RecordBatch.from_pydict(
                        {"segment": [segment], "once": [own.tobytes()], "more": [own[counts[a:b] > 1].tobytes()]}, schema
                    )

        schema = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("more", pa.binary())])
        for batch in batches:
            waiting.append(read(batch))
            if sum(map(len, waiting)) > _FLUSH:
                yield from sent()
        yield from sent()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] not in merged:
                    merged[row["segment"]] = np.zeros(2**_SEGMENT_BITS, bool), np.zeros(2**_SEGMENT_BITS, bool)
                once, more = merged[row["segment"]]
                own = np.frombuffer(row["once"], np.uint32)
                more[own] |= once[own]
                more[np.frombuffer(row["more"], np.uint32)] = True
                once[own] = True
        for segment, (once, more) in merged.items():
            bits = zlib.compress(np.packbits(more if again else once, bitorder="little"), 1)
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([bits], pa.binary())], ["segment", "bits"])

    sent = rows.mapInArrow(positions, "segment int, once binary, more binary")
    out = np.zeros(2**BITS // 8, np.uint8)
    size = 2**_SEGMENT_BITS // 8
    for row in sent.repartition("segment").mapInArrow(merge, "segment int, bits binary").toLocalIterator():
        out[row["segment"] * size :][:size] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return out
