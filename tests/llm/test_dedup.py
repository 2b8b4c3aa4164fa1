"""Repeated lines, copied passages and near-copies against plain versions of their rules."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from clickwave.llm.graph import components
from clickwave.llm.line_dedup import drop_repeated_lines, repeated_line_report
from clickwave.llm.near_dup import LOOSE, MINIMA, PostingList, near_copies, near_copy_report
from clickwave.llm.passages import copied_passage_report, drop_copied_passages
from clickwave.llm.shingle_sets import confirmed_groups

BLANK = "[\x20\x09-\x0D]"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def plain_lines(texts):
    keys = {d: [re.sub(f"^{BLANK}+|{BLANK}+$", "", x).translate(LOWER) for x in t.split("\n")] for d, t in texts.items()}
    holders = defaultdict(set)
    for d, own in keys.items():
        for k in own:
            if len(k) >= 40:
                holders[k].add(d)
    out = {}
    for d, t in texts.items():
        left = [x for x, k in zip(t.split("\n"), keys[d]) if not (len(holders.get(k, ())) >= 5 and max(holders[k]) != d)]
        out[d] = (len(keys[d]), len(keys[d]) - len(left), sha("\n".join(left)))
    return out


def plain_passages(texts, size=50):
    words = {d: re.findall("[^\x20\x09-\x0D]+", t) for d, t in texts.items()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(hash(tuple(words[d][i : i + size])), d)
    out = {}
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - size + 1):
            if first[hash(tuple(own[i : i + size]))] < d:
                gone.update(range(i, i + size))
        out[d] = (len(own), len(gone), sha(" ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


def plain_groups(texts):
    sets, holders = {}, defaultdict(list)
    for d, t in texts.items():
        w = re.findall("[^\x20\x09-\x0D]+", t.translate(LOWER))
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        for s in sets[d]:
            holders[s].append(d)
    group = {d: d for d in texts}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for d, own in sets.items():
        common = defaultdict(int)
        for s in own:
            for e in holders[s]:
                common[e] += e < d
        for e, n in common.items():
            if n and 100 * n >= 75 * (len(own) + len(sets[e]) - n):
                a, b = find(d), find(e)
                group[max(a, b)] = min(a, b)
    return {d: (len(sets[d]), find(d), find(d) == d) for d in texts}


@pytest.mark.parametrize("query, plain", [(repeated_line_report, plain_lines), (copied_passage_report, plain_passages), (near_copy_report, plain_groups)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_the_plain_rule(spark, request, query, plain, folder):
    folder = request.getfixturevalue(folder)
    assert {r[0]: tuple(r)[1:] for r in query(spark, folder).collect()} == plain(texts_of(spark, folder))


@pytest.mark.parametrize("at_once", [10**6, 4000])
def test_large_group_of_variants(make_docs, at_once):
    """Hundreds of edited copies of one text, some far from the first, form the same groups as comparing all of them."""
    random.seed(5)
    base = [f"w{random.randrange(10**6)}" for _ in range(120)]
    texts = []
    for _ in range(400):
        own = list(base)
        for _ in range(random.randrange(14)):
            own[random.randrange(len(own))] = f"v{random.randrange(10**6)}"
        texts.append(" ".join(own))
    found = {r.id: (r.n_shingles, r.component, r.id == r.component) for r in near_copies(make_docs(texts), at_once).collect()}
    assert found == plain_groups(dict(enumerate(texts, 1)))


@pytest.mark.parametrize("share", [0.95, 0.85, 0.7])
def test_posting_list_joins_all_matching_variants(share):
    """Random variants of three signatures, in batches, against comparing every pair."""
    rng, size = np.random.default_rng(3), 600
    bases = rng.integers(0, 256, (3, MINIMA), np.uint8)[rng.integers(0, 3, size)]
    signatures = np.where(rng.random((size, MINIMA)) < share, bases, rng.integers(0, 256, (size, MINIMA))).astype(np.uint8)
    postings = PostingList()
    links = [link for at in range(0, size, 100) for link in postings.add(np.arange(at, at + 100), signatures[at : at + 100])]

    def groups(pairs):
        group = np.arange(size)
        for a, b in pairs:
            group[group == group[a]] = group[b]
        return {frozenset(np.flatnonzero(group == g).tolist()) for g in set(group.tolist())}

    matching = zip(*np.nonzero((signatures[:, None] == signatures[None]).sum(2) >= LOOSE))
    assert groups(links) == groups(matching)


def test_groups_of_a_few_texts_larger_than_a_share(spark):
    """With so few texts some blocks stay empty; texts 1 and 4 of a group are equal, the others differ."""
    texts = {10 * g + i: " ".join(f"g{g}t{i % 3}w{n}" for n in range(40)) for g in range(12) for i in range(1, 5) if i != 4 or g % 2}
    rows = [(d, 0, t.encode(), 36, d // 10 * 10 + 1) for d, t in texts.items()]
    table = spark.createDataFrame(rows, "id long, version int, text binary, n_shingles long, loose long")
    groups = confirmed_groups(table.select("id", "version", "text"), table.drop("text"), at_once=20)
    found = {}
    for r in groups.collect():
        found[r.id] = min(r.component, found.get(r.id, r.component))
    assert found == {d: group for d, (_, group, _) in plain_groups(texts).items()}


def test_phrases_across_two_sources(make_docs):
    a, b = [f"a{i}" for i in range(80)], [f"b{i}" for i in range(80)]
    texts = [" ".join(a), " ".join(b), " ".join(a[30:] + b[:60]), " ".join(a[40:] + b[:20]), " ".join(["x"] + a[:50] + ["y"] + a[:49])]
    found = {r.id: (r.n_words, r.n_removed, sha(r.kept)) for r in drop_copied_passages(make_docs(texts)).collect()}
    assert found == plain_passages(dict(enumerate(texts, 1)))


def test_odd_rows_and_empty_tables(odd_docs):
    for operator in (drop_repeated_lines, drop_copied_passages, near_copies):
        found = operator(odd_docs).collect()
        assert len(found) == odd_docs.count()
        assert operator(odd_docs.limit(0)).collect() == []
    assert {r.component for r in found if r.n_shingles == 0} >= {1, 2, 3}
    assert drop_repeated_lines(odd_docs).select("document.*").columns == odd_docs.columns


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}}


def test_many_lines_are_cut_from_a_long_document(make_docs):
    shared = [f"a line that five documents share, number {n}, is cut from all but one" for n in range(20_000)]
    own = [f"own {n}" for n in range(20_000)]
    docs = make_docs(["\n".join(line for pair in zip(shared, own) for line in pair), *["\n".join(shared)] * 4])
    got = {r["id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in drop_repeated_lines(docs).collect()}
    assert got[1] == (40_000, 20_000, "\n".join(own))
    assert got[5] == (20_000, 0, "\n".join(shared)) and got[2] == got[3] == got[4] == (20_000, 20_000, "")


def test_many_passages_are_cut_from_a_long_document(make_docs):
    passages = [" ".join(f"p{n}w{i}" for i in range(50)) for n in range(1500)]
    long = " ".join(f"{passage} own{n}" for n, passage in enumerate(passages))
    got = {r["id"]: r for r in drop_copied_passages(make_docs([" ".join(passages[::-1]), long])).collect()}
    assert got[2]["kept"] == " ".join(f"own{n}" for n in range(1500)) and got[2]["n_removed"] == 75_000
