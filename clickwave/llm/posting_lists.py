"""Approximate nearest neighbours by inner product, from an index of posting lists.

The vectors are dealt into lists around centroids of equal weight. A vector
near the border of several lists is put into each of them. The centroids form a
graph in memory, and walking along it finds the lists close to a point without
looking at all centroids. A query searches all lists that are not much farther
away than its closest one, so it looks at few lists in well separated data and
at many where the vectors hardly differ. It starts with the closest ones, and
from the rest takes only what beats the scores found there.

Vectors get one more component that makes them equally long. The largest inner
product is then the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwave.llm.rows import saved, sent

#: Vectors that a list should hold, and the most lists. Longer lists are searched in shares of SHARE vectors.
LIST_SIZE, MOST_LISTS, SHARE = 500, 4096, 20_000
#: Most numbers in the sample of vectors that the centroids are fitted on.
SAMPLE_NUMBERS = 8_000_000
#: A vector belongs to up to COPIES lists this much farther away than its closest one; a query searches wider.
BORDER, COPIES, REACH = 1.05, 4, 1.1
#: Lists that a query searches first.
FIRST_LISTS = 4
_NEIGHBOURS, _WIDTH, _AT_ONCE = 16, 4, 512


def balanced_centroids(points: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` cells of equal size (a power of two), each cell halved across its longest direction."""
    cells = [points]
    while len(cells) < lists:
        halves = []
        for own in cells:
            away = own - own.mean(0)
            far = own[(away**2).sum(1).argmax()]
            direction = far - own[((own - far) ** 2).sum(1).argmax()]
            # towards the direction in which the points spread most
            for _ in range(4):
                direction = away.T @ (away @ direction)
                direction /= np.linalg.norm(direction) + 1e-300
            order = np.argsort(own @ direction, kind="stable")
            halves += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
        cells = halves
    return np.array([own.mean(0) for own in cells])


class CentroidGraph:
    """Centroids linked with their nearest ones, and with a few at random so that all can be reached."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids, count = centroids, len(centroids)
        squares = (centroids**2).sum(1)
        links = []
        for at in range(0, count, _AT_ONCE):
            away = squares - 2 * centroids[at : at + _AT_ONCE] @ centroids.T
            links.append(np.argsort(away, axis=1, kind="stable")[:, : _NEIGHBOURS + 1])
        chance = np.random.default_rng(7).integers(0, count, (count, 4))
        following = (np.arange(count)[:, None] + 1) % count
        self.links = np.concatenate([np.concatenate(links), chance, following], axis=1)

    def near(self, points: np.ndarray, reach: float) -> np.ndarray:
        """Distance of each point to each centroid up to ``reach`` times its closest one; infinite for others."""
        count = len(self.centroids)
        away = np.full((len(points), count), np.inf)
        walked = np.zeros(away.shape, bool)
        rows, nodes = np.divmod(np.arange(len(points) * min(8, count)), min(8, count))
        nodes = nodes * (count // min(8, count))
        while len(rows):
            away[rows, nodes] = np.linalg.norm(self.centroids[nodes] - points[rows], axis=1)
            limit = reach * away.min(1)
            waiting = np.where(walked | (away > limit[:, None]), np.inf, away)
            next_ones = np.argpartition(waiting, min(_WIDTH, count - 1), axis=1)[:, :_WIDTH]
            rows, places = np.nonzero(np.isfinite(np.take_along_axis(waiting, next_ones, axis=1)))
            walked[rows, next_ones[rows, places]] = True
            pairs = (rows[:, None] * count + self.links[next_ones[rows, places]]).ravel()
            pairs = np.unique(pairs)
            rows, nodes = np.divmod(pairs, count)
            new = np.isinf(away[rows, nodes])
            rows, nodes = rows[new], nodes[new]
            if not len(rows) and np.isfinite(np.where(walked | (away > limit[:, None]), np.inf, away)).any():
                # nothing new around these, but others wait
                rows, nodes = np.arange(len(points)), away.argmin(1)
        return np.where(away <= reach * away.min(1)[:, None], away, np.inf)

    def lists_of(self, points: np.ndarray, reach: float, most: int | None = None) -> pa.ListArray:
        """The lists near each point, closest first."""
        away = self.near(points, reach)
        order = np.argsort(away, axis=1, kind="stable")[:, :most]
        sizes = np.minimum(np.isfinite(away).sum(1), order.shape[1])
        lists = order[np.arange(order.shape[1]) < sizes[:, None]]
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(lists.astype(np.int32)))


@dataclass
class Index:
    """``postings`` has ``list, vector, ids`` for every different vector; ``length`` is that of the longest one."""

    postings: DataFrame
    graph: CentroidGraph
    width: int
    length: float


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can be searched.

    Rows without an id, without a vector, with a missing or non-finite part, or
    with zeros only are left out. Of rows that share an id, the largest vector
    counts.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite & F.exists(parts, lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("vector")).groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes, out = column.value_lengths().to_numpy(), np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _equally_long(vectors: np.ndarray, length: float) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))])


def _placed(table: DataFrame, graph: CentroidGraph, width: int, length: float, is_query: bool) -> DataFrame:
    """Add the ``lists`` that each ``vector`` is put into, or that it searches."""
    shared = sent(table.sparkSession, graph)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared()
        for batch in batches:
            for at in range(0, len(batch), _AT_ONCE):
                part = batch.slice(at, _AT_ONCE)
                points = _matrix(part.column("vector"), width)
                if is_query:
                    # the length of a query doesn't change what is nearest to it
                    points *= length / np.linalg.norm(points, axis=1, keepdims=True)
                    lists = own.lists_of(np.column_stack([points, np.zeros(len(points))]), REACH)
                else:
                    lists = own.lists_of(_equally_long(points, length), BORDER, COPIES)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "lists"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in table.schema)
    return table.mapInArrow(place, f"{columns}, lists array<int>")


def build_index(vectors: DataFrame, k: int = 20) -> Index | None:
    """Index ``vec_id`` and ``vector`` for searches of up to ``k`` neighbours; None without vectors.

    The centroids come from a sample of at most ``SAMPLE_NUMBERS`` numbers; every
    vector is indexed. Equal vectors are one entry with its smallest ``k`` + 1
    ids. No search can return more of them, as ties go to smaller ids.
    """
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    different = saved(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "different-vectors")
    count, width, length = different.agg(F.count("*"), F.max(F.size("vector")), F.max(_length("vector"))).first()
    if not count:
        return None
    every = max(1, -(-count * (width + 1) // SAMPLE_NUMBERS))
    sample = different.where(F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(every)) == 0).select("vector").toArrow().column(0).combine_chunks()
    sample = sample if len(sample) else different.limit(1).select("vector").toArrow().column(0).combine_chunks()
    lists = 1
    while lists * LIST_SIZE < count and lists < MOST_LISTS and 8 * lists < len(sample):
        lists *= 2
    graph = CentroidGraph(balanced_centroids(_equally_long(_matrix(sample, width), length), lists))
    postings = _placed(different, graph, width, length, False).select(F.explode("lists").alias("list"), "vector", "ids")
    return Index(saved(postings, "posting-lists"), graph, width, length)


def _best(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """The best ids for each query in each share of a list; a share's vectors come before its queries."""
    share, waiting, vectors, ids = None, [], np.empty((0, width)), []

    def found(queries: pa.RecordBatch) -> pa.RecordBatch:
        keys, wanted, out = queries.column("ids"), _matrix(queries.column("vector"), width), []
        floors = queries.column("floor").to_pylist()
        rough = wanted @ vectors.T
        most = min(k + 9, len(vectors))
        picked = np.argpartition(-rough, most - 1, axis=1)[:, :most]
        for row, places in enumerate(picked):
            # summed in one order, so that a pair of vectors always has the same score
            scores = (vectors[places] * wanted[row]).sum(1)
            best = sorted((-score, i) for score, place in zip(scores.tolist(), places) for i in ids[place])[: k + 1]
            out += [(row, i, -score) for score, i in best if -score >= floors[row]]
        rows, found_ids, scores = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(rows, pa.int64())).flatten(), pa.array(found_ids, pa.int64()), pa.array(scores, pa.float64())], ["asked", "vec_id", "score"]
        )

    for batch in batches:
        places = list(zip(*(batch.column(c).to_pylist() for c in ("list", "share", "is_query"))))
        at = 0
        for place, rows in groupby(places):
            part = batch.slice(at, len(list(rows)))
            at += len(part)
            if place[:2] != share:
                share, waiting, vectors, ids = place[:2], [], np.empty((0, width)), []
            if not place[2]:
                waiting.append(part)
                continue
            if waiting:
                vectors = np.concatenate([vectors, *(_matrix(w.column("vector"), width) for w in waiting)])
                ids += [i for w in waiting for i in w.column("ids").to_pylist()]
                waiting = []
            if len(vectors):
                for start in range(0, len(part), _AT_ONCE):
                    yield found(part.slice(start, _AT_ONCE))


def search(index: Index, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query (``vec_id, vector``), nearest first, ties to the smaller id.

    ``k`` is at most that of the index. A query never finds its own id. Equal
    queries are searched once. Few lists may hold fewer than ``k`` vectors; such
    a query then looks at all of them.

    Returns ``query_id, rank, vec_id, score``; the score is the exact inner
    product in double precision.
    """
    spark = queries.sparkSession
    asked = saved(queries.groupBy("vector").agg(F.min("vec_id").alias("asked")), "asked-vectors")
    shares = index.postings.groupBy("list").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))

    own_share = F.pmod(F.xxhash64("vector"), F.col("shares")).cast("int")
    no_floor = F.lit(float("-inf"))
    held = index.postings.join(F.broadcast(shares), "list").select(
        "list", own_share.alias("share"), F.lit(False).alias("is_query"), "vector", "ids", no_floor.alias("floor")
    )
    width, nearest = index.width, Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")

    def matches(wanted: DataFrame, lists: Column) -> DataFrame:
        """What ``wanted`` (``vector, ids, floor``) finds in the ``lists``."""
        every_share = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
        rows = wanted.select(F.explode(lists).alias("list"), "vector", "ids", "floor").join(F.broadcast(shares), "list")
        rows = rows.select("list", every_share.alias("share"), F.lit(True).alias("is_query"), "vector", "ids", "floor")
        together = held.union(rows).repartition("list", "share").sortWithinPartitions("list", "share", "is_query")
        return together.mapInArrow(lambda batches: _best(batches, k, width), "asked long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        # vectors in several lists are found several times
        return found.distinct().withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)

    points = asked.select("vector", F.array("asked").alias("ids"))
    points = saved(_placed(points, index.graph, width, index.length, True), "placed-queries")
    first = saved(best(matches(points.withColumn("floor", no_floor), F.slice("lists", 1, FIRST_LISTS))), "first-lists")
    floors = first.where(F.col("place") == k + 1).select(F.array("asked").alias("ids"), F.col("score").alias("floor"))
    wider = points.where(F.size("lists") > FIRST_LISTS).join(floors, "ids", "left").withColumn("floor", F.coalesce("floor", no_floor))
    more = matches(wider, F.slice(F.col("lists"), FIRST_LISTS + 1, 2**30))
    found = saved(best(first.drop("place").union(more)).drop("place"), "found-vectors")

    # all vectors together may be fewer than wanted
    total = index.postings.select(F.explode("ids").alias("vec_id")).distinct().limit(k + 1).count()
    enough = found.groupBy("asked").count().where(F.col("count") >= total).select("asked")
    rest = asked.join(enough, "asked", "left_anti")
    if not rest.isEmpty():
        everywhere = F.array(*[F.lit(i) for i in range(len(index.graph.centroids))])
        rest = rest.select("vector", F.array("asked").alias("ids"), no_floor.alias("floor"))
        found = found.join(enough, "asked", "left_semi").union(best(matches(rest, everywhere)).drop("place"))

    lists = found.groupBy("asked").agg(F.collect_list(F.struct("score", "vec_id")).alias("found"))  # k + 1 at most
    answers = queries.join(asked, "vector").select(F.col("vec_id").alias("query_id"), "asked").join(lists, "asked")
    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    nearest_first = F.array_sort(others, lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
                                 .when(a["vec_id"] < b["vec_id"], -1).otherwise(1))
    return answers.select("query_id", F.posexplode(F.slice(nearest_first, 1, k)).alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score"
    )


def neighbour_report(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth one."""
    vectors = saved(usable_vectors(spark.read.parquet(f"{tables}/embeddings.parquet")), "usable-vectors")
    index = build_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return search(index, vectors.where("vec_id % 20 = 0"))
