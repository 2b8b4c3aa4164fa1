"""Drawing documents that resemble a target set, against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from clickwave.llm import selection


def plain_draw(docs, target, percent, min_words):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    buckets = lambda text: [zlib.crc32(w.encode()) % 10000 for w in words(text)]
    s, t = Counter(b for _, text in docs for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        own = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in own)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], -(2**63) if r[0] is None else r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def test_draw_equals_a_plain_one(spark, make_docs, odd_docs):
    random.seed(5)
    vocabulary = [f"Wort{i}" for i in range(40)] + ["é", "Ünt", "x1"]
    texts = [" ".join(random.choices(vocabulary, k=random.randint(0, 30))) for _ in range(300)]
    # repeated rows, some of them at the limit, and a missing id
    docs = make_docs(texts + texts[:40] + ["same words " * 5] * 60, [*range(300), *range(40), *[7] * 59, None]).union(odd_docs)
    target = spark.createDataFrame([("wort1 wort2 WORT3 é",), (None,), ("",)], "text string")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for percent, min_words in ((10, 10), (57, 1), (100, 0), (1, 40)):
        got = selection.draw_like(docs, target, percent, min_words)
        assert got.select("document.*").columns == docs.columns
        got = Counter(map(tuple, got.select("document.doc_id", "n_features", "weight", "score", "rank").collect()))
        assert got == plain_draw(rows, ["wort1 wort2 WORT3 é"], percent, min_words)


def test_limit_is_found_with_few_pivots_and_many_ties(spark):
    random.seed(6)
    pairs = [(random.randint(0, 5), random.randint(0, 40)) for _ in range(500)] + [(3, 3)] * 200
    rows = spark.createDataFrame(pairs, "score long, order long").repartition(4)
    for k in (1, 350, 700):
        assert selection.kth_largest(rows, k, pivots=3) == sorted(pairs, reverse=True)[k - 1]


def test_empty_tables_give_empty_or_plain_draws(spark, make_docs):
    empty = make_docs(["x"]).where("false")
    assert selection.draw_like(empty, empty).count() == 0
    got = selection.draw_like(make_docs(["a b c"] * 10), empty, percent=50, min_words=1)
    assert sorted(r["rank"] for r in got.where("rank IS NOT NULL").collect()) == [1, 2, 3, 4, 5]
