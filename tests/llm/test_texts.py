"""Licence, benchmark, language, token and packing operators against plain versions of their rules."""

import hashlib
import random
import re
import struct
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickwave.llm.benchmarks import FMIndex, contamination_report, find_benchmark_items
from clickwave.llm.language import identify_language, language_report, train
from clickwave.llm.licenses import find_licenses, license_report
from clickwave.llm.packing import CAPACITY, pack_documents, packing_report, plan
from clickwave.llm.token_files import read_token_files, token_file_report, write_token_files
from clickwave.llm.tokens import encoder, tokenizer_file, tokenizer_json

WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def texts_of(spark, folder, table="documents", key="doc_id"):
    return {r[0]: r[1] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()}


@pytest.fixture(scope="module")
def whole_encoder():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_base_phrases(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = {r.doc_id: r for r in license_report(spark, folder).collect()}
    for doc, text in texts_of(spark, folder).items():
        own, row = words(text), found[doc]
        places = [(i, label) for phrase, label in BASE.items() for i in range(len(own)) if own[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {*filter(None, row.base_labels.split(","))} <= {*row.labels.split(",")} and 0 <= row.score <= 1


def test_notices_are_found_where_they_stand(make_docs):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files to deal in the Software without restriction"
    texts = ["some words. Licensed under the Apache License, Version 2.0. more", f"x {notice} " * 2, "the license of the people", "cc by cc by all rights reserved all rights"]
    found = {r.document.doc_id: r for r in find_licenses(make_docs(texts)).collect()}
    assert [(n.label, n.start, n.end) for n in found[1].notices] == [("apache-2.0", 2, 10)]
    assert found[3].notices == [] and found[3].score < 0.8
    assert (found[4].n_base, found[4].first_word, found[4].last_word, found[4].score) == (3, 0, 4, 1.0)


def test_related_licences_are_told_apart(make_docs):
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    later = "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    creative = "licensed under a Creative Commons Attribution{} International License"
    texts = {
        creative.format(" 4.0"): "cc-by-4.0",
        creative.format("-NoDerivatives 4.0"): "cc-by-nd-4.0",
        creative.format("-NonCommercial-ShareAlike 4.0"): "cc-by-nc-sa-4.0",
        creative.format("-NonCommercial-NoDerivatives 4.0"): "cc-by-nc-nd-4.0",
        creative.format(" 3.0"): None,
        f"This program {free} General Public License {later.format(2)}": "gpl-2.0",
        f"This program {free} General Public License {later.format(3)}": "gpl-3.0",
        f"This library {free} Library General Public License {later.format(2)}": "lgpl-2.0",
        f"This library {free} Lesser General Public License {later.format(2.1)}": "lgpl-2.1",
        f"This program {free} Affero General Public License {later.format(3)}": "agpl-3.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); see the file': "apache-2.0",
    }
    found = {r.document.doc_id: [n.label for n in r.notices] for r in find_licenses(make_docs(list(texts))).collect()}
    assert found == {i: [label] if label else [] for i, label in enumerate(texts.values(), 1)}


def plain_benchmark(texts, items):
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].update([] if item is None else [str(item)])
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (held := windows.get(tuple(own[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= held
        out[doc] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_benchmark_items(spark, request, folder):
    folder = request.getfixturevalue(folder)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    expected = plain_benchmark(texts_of(spark, folder), items)
    assert {r[0]: tuple(r)[1:] for r in contamination_report(spark, folder).collect()} == expected


def test_short_and_overlapping_items_in_one_pass_or_several(spark, make_docs, monkeypatch):
    random.seed(2)
    texts = [" ".join(random.choice("abc") for _ in range(random.randrange(60))) for _ in range(80)]
    items = {i: " ".join(random.choice("abc") for _ in range(n)) for i, n in enumerate([3, 4, 10, 12, 14, 0, 4])} | {90: None, 91: "zebra"}
    items = [*items.items(), (None, "b a c"), (None, "c c a b")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_benchmark(dict(enumerate(texts, 1)), items)
    for size in (10**6, 5):
        monkeypatch.setattr("clickwave.llm.benchmarks.BLOCK_CHARS", size)
        for row in find_benchmark_items(make_docs(texts), table).collect():
            hit = {i for s in row.spans for i in range(s.start, s.end)}
            assert (row.n_words, len(hit), len(row["items"])) == expected[row.document.doc_id][:3]


def test_index_finds_every_place():
    import numpy as np

    text = np.array([2, 3, 2, 3, 2, 1, 3, 2, 3])
    phrases, places = FMIndex(text).find(np.array([[3, 2, 0], [2, 3, 2], [9, 2, 0], [3, 9, 0]]))
    assert sorted(zip(phrases.tolist(), places.tolist())) == [(0, 0), (0, 2), (0, 7), (1, 0), (1, 2)]


def test_language_of_held_out_texts(spark, sf001):
    rows = {r.doc_id: r for r in language_report(spark, sf001).collect()}
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [d for d in rows if zlib.crc32(str(d).encode()) % 5 == 0]
    assert held == [d for d in rows if rows[d].held_out]
    assert sum(rows[d].lang_pred == known[d] for d in held) >= 0.97 * len(held)
    assert sum(r.rejected for r in rows.values()) <= 0.01 * len(rows)


def test_texts_without_letters_or_labels(spark, make_docs):
    docs = make_docs([None, "", "123 ٣ ²", "word", "слово"])
    found = {r.document.doc_id: r.lang_pred for r in identify_language(docs, train(docs)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_language(unlabelled, train(unlabelled)).collect()} == {"und"}


def test_word_by_word_encoding_equals_whole(spark, sf001, whole_encoder):
    # invented text with characters that normalisation changes
    odd = ["İstanbul ΣΑΣ Σας", "e\u0301te\u0301 \u0301x", "it's I'M we'LL 'S", "<|endoftext|>a <|ENDOFTEXT|>", "a\u00a0b\u2003c\x1cd", "½²٣ x_y __", "ﬁ ǅ ß ẞ", "日本語 テスト", "a\x00b \x7f", "10,000.50€", "\\u00e9 🙂🙂"]
    encode = encoder(tokenizer_json(tokenizer_file()))
    for text in [*odd, *list(texts_of(spark, sf001).values())[:150]]:
        ids = whole_encoder(text)
        assert encode(text.encode()) == struct.pack(f"<{len(ids)}I", *ids), text[:80]


@pytest.mark.parametrize("folder", ["odd"])
def test_token_files(spark, request, folder, whole_encoder):
    folder = request.getfixturevalue(folder)
    texts, start, expected = texts_of(spark, folder), 0, {}
    for doc in sorted(texts):
        ids = [*whole_encoder(texts[doc]), 2]
        expected[doc] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_file_report(spark, folder).collect()} == expected


def check_packing(rows, texts, encode):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        ids = [*encode(text), 0]
        assert sorted(documents[doc]) == [(n, a, len(ids[a : a + CAPACITY]), crc(ids[a : a + CAPACITY])) for n, a in enumerate(range(0, len(ids), CAPACITY))]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= CAPACITY
    return len(sequences)


def test_packing(spark, odd, whole_encoder):
    rows = packing_report(spark, odd).collect()
    assert check_packing(rows, texts_of(spark, odd), whole_encoder) <= 1.02 * sum(r.length for r in rows) / CAPACITY + 1


def test_plans_are_as_short_as_the_best():
    """Small random cases against trying every packing."""

    def fewest(sizes, rooms=()):
        if not sizes:
            return len(rooms)
        options = [fewest(sizes[1:], (*rooms, 12 - sizes[0]))]
        for i, room in enumerate(rooms):
            if room >= sizes[0] and room not in rooms[:i]:
                options.append(fewest(sizes[1:], (*rooms[:i], room - sizes[0], *rooms[i + 1 :])))
        return min(options)

    random.seed(4)
    worse = 0
    for _ in range(60):
        sizes = sorted((random.randrange(1, 13) for _ in range(random.randrange(8))), reverse=True)
        patterns = plan({s: sizes.count(s) for s in sizes}, 12)
        packed = sorted((s for n, content in patterns for s, each in content for _ in range(n * each)), reverse=True)
        assert packed == sizes and all(sum(s * e for s, e in content) <= 12 for _, content in patterns)
        worse += sum(n for n, _ in patterns) - fewest(tuple(sizes))
    assert worse <= 1


def test_odd_rows_and_empty_tables(spark, odd_docs, tmp_path):
    benchmark = spark.createDataFrame([(1, "one two three four"), (None, "x"), (2, None)], "item_id long, text string")
    path = tokenizer_file()

    def files(docs):
        folder = str(tmp_path / f"files-{docs.count()}")
        write_token_files(docs, folder, path)
        return read_token_files(spark, folder)

    for operator in (find_licenses, lambda d: find_benchmark_items(d, benchmark), lambda d: identify_language(d, train(d)), files):
        assert operator(odd_docs).count() == odd_docs.count()
        assert operator(odd_docs.limit(0)).collect() == []
    assert {r.id for r in pack_documents(odd_docs, path).collect()} >= {1, 2, 3, 90}
    assert pack_documents(odd_docs.limit(0), path).collect() == []
    assert find_benchmark_items(odd_docs, benchmark.limit(0)).where("size(items) > 0").count() == 0
