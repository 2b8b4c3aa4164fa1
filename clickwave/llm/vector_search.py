"""Exact nearest neighbours by inner product.

Each batch of vectors is a shard with a ball tree. A query visits the leaves
of a shard in the order of the largest inner product that their balls allow,
and stops where that falls under its current k-th best score. These scores are
shared: they start from a first shard and carry on from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwave.llm.rows import saved

LEAF, SHARD, QUERY_BLOCK = 256, 20_000, 4096


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes, out = column.value_lengths().to_numpy(), np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def ball_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Leaves as (rows, centre, radius); each node is split at the median of its longest direction."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(0)
    away = np.linalg.norm(own - centre, axis=1)
    if len(rows) <= LEAF or away.max() == 0:
        return [(rows, centre, float(away.max()))]
    one = own[away.argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    order = rows[np.argsort(own @ (other - one), kind="stable")]
    return ball_tree(vectors, order[: len(order) // 2]) + ball_tree(vectors, order[len(order) // 2 :])


class Best:
    """The k best candidates of every query so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray | None = None) -> None:
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.floor = np.full(len(queries), -np.inf) if floor is None else floor.copy()
        self.ids = np.empty((len(queries), 0), np.int64)
        self.scores = np.empty((len(queries), 0))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        leaves = ball_tree(vectors)
        norms = np.linalg.norm(self.queries, axis=1)
        bounds = self.queries @ np.array([centre for _, centre, _ in leaves]).T + norms[:, None] * np.array([r for _, _, r in leaves])
        bounds += 1e-6 * (1 + np.abs(bounds))
        # leaves that many queries want most come first
        for leaf in np.argsort(-bounds.mean(0)):
            open_queries = np.flatnonzero(bounds[:, leaf] >= self.floor)
            if len(open_queries):
                self._merge(open_queries, ids[leaves[leaf][0]], vectors[leaves[leaf][0]])

    def _merge(self, at: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[at] @ vectors.T
        scores[self.query_ids[at][:, None] == ids] = -np.inf
        if self.ids.shape[1] < self.k:
            more = self.k - self.ids.shape[1]
            self.ids = np.pad(self.ids, ((0, 0), (0, more)), constant_values=np.iinfo(np.int64).max)
            self.scores = np.pad(self.scores, ((0, 0), (0, more)), constant_values=-np.inf)
        all_ids = np.concatenate([self.ids[at], np.broadcast_to(ids, scores.shape)], 1)
        scores = np.concatenate([self.scores[at], scores], 1)
        order = np.lexsort((all_ids, -scores))[:, : self.k]
        self.ids[at], self.scores[at] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(scores, order, 1)
        self.floor[at] = np.maximum(self.floor[at], self.scores[at, -1])

    def rows(self) -> pa.RecordBatch:
        found = np.isfinite(self.scores)
        queries = np.broadcast_to(self.query_ids[:, None], found.shape)
        return pa.RecordBatch.from_arrays(
            [pa.array(queries[found]), pa.array(self.ids[found]), pa.array(self.scores[found].astype(np.int64))], ["query_id", "vec_id", "score"]
        )


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector`` of whole numbers, ``floor(scale * x)``.

    Rows with a missing or non-finite part are left out. Of rows that share an
    id, the largest vector counts.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale).cast("double")).alias("vector")
    )
    return whole.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, ties to the smaller id.

    Both tables have a unique ``vec_id`` and a ``vector`` of whole numbers
    whose products sum up to less than 2**53. A query never finds its own id;
    with fewer than ``k`` others it finds all. Queries are taken in blocks, one pass over the vectors for each. Without vectors or queries the
    result is empty.

    Returns ``query_id, rank, vec_id, score``.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def search(block: list) -> DataFrame:
        ids = np.array([row["vec_id"] for row in block], np.int64)
        wanted = np.zeros((len(block), width))
        for row, values in zip(wanted, (row["vector"] for row in block)):
            row[: len(values)] = values[:width]
        start, first = Best(ids, wanted, k), vectors.limit(8 * LEAF).collect()
        if first:
            own = _matrix(pa.array([row["vector"] for row in first], pa.list_(pa.float64())), width)
            start.add(np.array([row["vec_id"] for row in first], np.int64), own)
        shared = spark.sparkContext.broadcast((ids, wanted, start.floor))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best, waiting = Best(*shared.value[:2], k, shared.value[2]), []
            for batch in batches:
                waiting.append(batch)
                if sum(map(len, waiting)) >= SHARD:
                    best.add(*shard(waiting))
                    waiting = []
            if sum(map(len, waiting)):
                best.add(*shard(waiting))
            yield best.rows()

        def shard(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
            return np.concatenate([b.column(0).to_numpy() for b in batches]), np.concatenate([_matrix(b.column(1), width) for b in batches])

        return vectors.mapInArrow(scan, "query_id long, vec_id long, score long")

    found, block = [], []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            found.append(saved(search(block), "nearest"))
            block = []
    found.append(search(block))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors for every hundredth one."""
    vectors = saved(whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
