"""Stages of the corpus pipeline on a few documents."""

import random

from corpus_pipeline import run, without_benchmark_items, without_near_copies, without_repeated_lines

#: Invented texts: two that differ, and a near-copy of the first.
ONE, OTHER = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
NEAR = f"{ONE} more"


def test_one_of_each_group_stays(spark, make_docs):
    docs = make_docs([ONE, ONE, NEAR, OTHER, ONE, NEAR, OTHER, "alone"], [7, 7, 7, 7, None, None, None, None])
    kept = without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 3 and {t.removesuffix(" more") for t in texts} == {ONE, OTHER, "alone"}


def test_a_heading_of_near_copies_stays_once(spark, make_docs):
    heading = "A heading that all five near-copies have in common"
    docs = make_docs([f"{heading}\n{ONE} v{i}" for i in range(5)])
    kept = without_near_copies(spark, without_repeated_lines(spark, docs, ""), "").collect()
    assert [(r.doc_id, r.text) for r in kept] == [(5, f"{heading}\n{ONE} v4")]


def test_short_benchmark_items_drop_no_document(spark, make_docs, scratch):
    # made-up benchmark: short answers, one item of nine words and one of ten, with accents
    nine, ten = "one two three four five six seven eight nine", "é1 two, three four five six seven eight nine ten"
    items = [(1, "yes"), (2, "12"), (3, nine), (4, ten), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = make_docs(["yes, it is", "12 yes " * 10, f"so {nine} so", f"so {ten} so", None])
    assert sorted(r.doc_id for r in without_benchmark_items(spark, docs, scratch).collect()) == [1, 2, 3, 5]


def test_documents_become_sequences(spark, scratch):
    """All stages over made-up documents: copies and benchmark passages go, the rest is packed without gaps."""
    words = {"en": "the house of a river and some green trees near", "de": "das haus der fluss und einige bäume stehen nahe bei"}
    leak = "what is the name of the longest river near the green house"
    random.seed(9)
    rows = []
    for n in range(120):
        lang = ("en", "de")[n % 2]
        own = words[lang].split()
        rows.append((n, " ".join(random.choice(own) + random.choice("abcdefghijkl") for _ in range(40 + n)), lang))
    rows += [(500, rows[10][1], "en"), (501, f"{rows[12][1]} {leak} {rows[14][1]}", "en"), (502, None, None), (503, "", "en"), (503, "", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = run(spark, scratch).collect()
    ids = {r.doc_id for r in packed}
    assert 90 < len(ids & set(range(120))) and 501 not in ids and not {10, 500} <= ids
    for sequence in {r.sequence_id for r in packed}:
        places = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert all(len(r.ids) == r.length for r in packed)


def test_no_documents_give_no_sequences(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert run(spark, scratch).count() == 0
