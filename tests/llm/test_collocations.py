"""Phrase mining against a plain version that counts everything."""

import random
import re
from collections import Counter, defaultdict

from clickwave.llm import collocations as mining


def plain_collocations(rows, top, min_count, absorbed):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        found = []
        for p, a in candidates.items():
            if 100 * inside[p] >= absorbed * a:
                continue
            score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_up_rows():
    """Invented texts with fixed phrases, hot words, odd blanks and marks."""
    random.seed(3)
    fixed = ["New York City", "in spite of the", "a a a a a", "ab c été", "to be, or not to be", "x"]
    texts = []
    for _ in range(700):
        words = [random.choice(fixed) if random.random() < 0.3 else f"w{int(random.paretovariate(0.7)) % 500}" for _ in range(random.randint(0, 25))]
        texts.append((random.choice(["en", "de", None, "a\nb"]), random.choice([" ", "\t", "  "]).join(words) + random.choice(["", ".", "\n"])))
    return texts + [("en", None), ("en", ""), ("en", " \t\n"), ("fr", "only one"), *[("en", "the same row again")] * 40]


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(1, t, lang, "x") for lang, t in rows], "doc_id long, text string, lang string, phrase string").repartition(5)
    # with a small sample much of the border is frequent, and further passes are needed
    for sampled, min_count, top in ((8, 30, 2000), (200, 5, 40)):
        got = mining.collocations(docs, top=top, min_count=min_count, sampled=sampled)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, top, min_count, 80)


def test_texts_are_counted_in_portions(spark, monkeypatch):
    monkeypatch.setattr(mining, "_AT_ONCE", 50)
    rows = [(lang.encode() if lang else b"und", (text or "").encode()) for lang, text in made_up_rows()]
    portions = list(mining._numbered(iter(rows)))
    words = sum((numbers > 0).sum() for _, texts in portions for numbers in texts.values())
    assert len(portions) > 20 and words == sum(len([w for w in mining.words_and_breaks(t) if w != b"."]) for _, t in rows)


def test_no_phrases_in_an_empty_table(spark, make_docs):
    assert mining.collocations(make_docs(["x"]).where("false")).count() == 0
