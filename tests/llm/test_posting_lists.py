"""Approximate search against brute force: exact on one list, recall on many."""

import numpy as np
import pytest

from clickwave.llm import posting_lists as index

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_search(rows, queries, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for q in queries:
        scores = (vectors * vectors[ids == q][0]).sum(1)
        out[q] = sorted((-s, int(i)) for s, i in zip(scores, ids) if i != q)[:k]
    return out


def answers(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_small_tables_are_searched_exactly(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-3, 4, (60, 5)).astype(float) + 0.5
    vectors[20:50] = vectors[0]  # one very common vector
    rows = list(enumerate(vectors.tolist()))
    odd = [(None, [1.0] * 5), (70, None), (71, [1.0, None, 1.0, 1.0, 1.0]), (72, [float("nan")] * 5), (73, [float("inf")] * 5), (74, [0.0] * 5), (75, [])]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*rows, *odd, rows[3]]], SCHEMA).repartition(3)
    usable = index.usable_vectors(table)
    queries = [0, 3, 20, 40, 59]
    for k in (4, 70):
        found = index.search(index.build_index(usable, k), usable.where(usable.vec_id.isin(queries)), k)
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert answers(found) == plain_search(rows, queries, k)
    assert index.build_index(usable.where("false")) is None


@pytest.mark.parametrize("clusters", [0, 30])
def test_many_lists_find_nine_of_ten_neighbours(spark, monkeypatch, clusters):
    monkeypatch.setattr(index, "LIST_SIZE", 100)
    monkeypatch.setattr(index, "SHARE", 150)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(3000, 32))
    if clusters:
        vectors = 3 * random.normal(size=(clusters, 32))[random.integers(0, clusters, 3000)] + vectors
    vectors *= random.uniform(0.8, 1.2, (3000, 1))
    rows = list(enumerate(vectors.astype(np.float32).astype(float).tolist()))
    usable = index.usable_vectors(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA))
    built = index.build_index(usable)
    assert len(built.graph.centroids) == 32
    got, want = answers(index.search(built, usable.where("vec_id % 50 = 0"))), plain_search(rows, range(0, 3000, 50), 20)
    assert got.keys() == want.keys() and all(len(found) == 20 for found in got.values())
    shared = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert shared >= 0.9 * 20 * len(want)
