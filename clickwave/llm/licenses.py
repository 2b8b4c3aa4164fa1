"""Find licence notices in texts.

A suffix automaton over the words of all notices reads each text once and
gives, at every word, the runs that end there and stand in a notice. Long runs
of one notice are chained, in order, into the span that it covers. The span
must hold the words that tell the licence from its relatives, such as its
version, and none that tell of another.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.llm.license_texts import BASE, NOTICES, TELLING
from clickwave.llm.rows import annotate, documents
from clickwave.llm.words import alphanumeric_words

#: Shortest run of words that counts towards a notice, most words skipped
#: between two runs, and the share of a notice that must be covered.
MIN_RUN, MAX_GAP, MIN_COVERED = 3, 20, 0.8

FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "notices array<struct<label:string,start:int,end:int,covered:double>>, score double"
)


class Automaton:
    """Generalised suffix automaton of word sequences, with the places where each state's runs end."""

    def __init__(self, sequences: list[list[bytes]]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [[]]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].append((number, at))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]] += self.ends[state]

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for runs of ``state`` and ``word``, taken out of ``target`` if that has longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._state({}, 0, self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new


class Notice:
    """The words of a notice, and those among them that a text must have to be under this licence."""

    def __init__(self, label: str, words: list[bytes]) -> None:
        self.label, self.words = label, words
        family = next((terms for part, terms in TELLING.items() if part in label), {})
        self.family = {term.encode(): name for term, name in family.items()}
        version = {part for part in label.split("-")[-1].split(".") if part.isdigit() and part != "0"}
        self.telling = [self._terms(words, at) | (version & {word.decode()}) for at, word in enumerate(words)]
        self.needed = set().union(*self.telling)

    def _terms(self, words: list[bytes], at: int) -> set[str]:
        return {self.family[term] for term in (words[at], b" ".join(words[at : at + 2])) if term in self.family}

    def _foreign(self, text: list[bytes], start: int, end: int) -> bool:
        """Whether these words of a text tell of another licence."""
        return bool(self.family) and any(self._terms(text, at) - self.needed for at in range(start, end))

    def covered(self, text: list[bytes], runs: list[tuple[int, int, int]]) -> list[tuple[int, int, float, bool]]:
        """Best chain up to each run (end in text, end in notice, words): start, end, share of the notice, and whether it is this licence."""
        chains: list[tuple[int, int, int, int, frozenset]] = []
        first = 0
        longest = max(n for _, _, n in runs)
        for end, place, n in sorted(runs):
            best = (frozenset().union(*self.telling[place - n : place]), n, end - n)
            while chains[first:] and chains[first][0] < end - longest - MAX_GAP:
                first += 1
            for before, at, start, words, told in chains[first:]:
                new = min(n, end - before, place - at)
                if new > 0 and end - n - before <= MAX_GAP and not self._foreign(text, before - 1, end - n):
                    told = told.union(*self.telling[place - new : place])
                    if (len(told), words + new) > (len(best[0]), best[1]):
                        best = (told, words + new, start)
            chains.append((end, place, best[2], best[1], best[0]))
        return [(start, end, words / len(self.words), len(told) == len(self.needed) and not self._foreign(text, end - 1, end))
                for end, _, start, words, told in chains]


def _scanner():
    labels = [*BASE, *(label for label, notices in NOTICES.items() for _ in notices)]
    phrases = [alphanumeric_words(t.encode()) for t in [*BASE.values(), *(t for notices in NOTICES.values() for t in notices)]]
    machine = Automaton(phrases)
    following, link, length = machine.next, machine.link, machine.length
    # base phrases that end a state's runs, also as part of longer ones
    whole: list[set] = [set() for _ in link]
    for state in sorted(range(1, len(link)), key=length.__getitem__):
        own = {(len(phrases[p]), labels[p]) for p, at in machine.ends[state] if p < len(BASE) and at == len(phrases[p]) <= length[state]}
        whole[state] = own | whole[link[state]]
    notices = {p: Notice(labels[p], phrases[p]) for p in range(len(BASE), len(phrases))}
    # places in notices where a state's runs, or shorter ones at their end, stop: words (none: the whole run) and the word that would go on
    stops: list[list] = [[] for _ in link]
    for state in range(1, len(link)):
        seen, at = set(), state
        while at > 0 and length[at] >= MIN_RUN:
            for phrase, place in machine.ends[at]:
                if phrase in notices and (phrase, place) not in seen:
                    seen.add((phrase, place))
                    after = phrases[phrase][place] if place < len(phrases[phrase]) else None
                    stops[state].append((phrase, place, None if at == state else length[at], after))
            at = link[at]

    def scan(text: bytes) -> tuple:
        words = alphanumeric_words(text)
        state, run, base, runs = 0, 0, [], defaultdict(list)

        def finish(at: int, word: bytes) -> None:
            for phrase, place, n, after in stops[state]:
                if after != word:
                    runs[phrase].append((at, place, n or run))

        for at, word in enumerate(words):
            if run >= MIN_RUN:
                finish(at, word)
            if word not in following[state]:
                if not state:
                    continue
                while state and word not in following[state]:
                    state = link[state]
                    run = length[state]
                if word not in following[state]:
                    continue
            state = following[state][word]
            run += 1
            for size, label in whole[state]:
                if size <= run:
                    base.append((at + 1 - size, label))
        if run >= MIN_RUN:
            finish(len(words), b"")
        best: dict[tuple, tuple] = {}
        most = 1.0 if base else 0.0
        for phrase, found in runs.items():
            for start, end, share, same in notices[phrase].covered(words, found):
                most = max(most, share)
                if same and share >= MIN_COVERED:
                    key = (labels[phrase], start)
                    best[key] = max(best.get(key, ()), (*key, end, share))
        starts = [start for start, _ in base]
        spans: list[dict] = []
        for label, start, end, share in sorted(best.values()):
            if not spans or spans[-1]["label"] != label or end > spans[-1]["end"]:
                spans.append({"label": label, "start": start, "end": end, "covered": share})
        return (len(words), len(base), min(starts, default=None), max(starts, default=None),
                sorted({label for _, label in base}), spans, most)

    return lambda texts: list(zip(*map(scan, texts)))


def find_licenses(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Licence phrases and notices in every text.

    Words are lower-cased runs of letters and digits. ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` describe the places of
    the base phrases; ``notices`` has the span of each notice that is covered
    for the most part, its telling words included; ``score`` is the largest share of any notice or phrase.
    Texts without words, and missing ones, have none of these and a score of
    0. An empty table gives an empty result.
    """
    return annotate(docs, _scanner, FIELDS, keep)


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """The licence labels of every document."""
    labels = F.array_sort(F.array_union("base_labels", F.transform("notices", lambda n: n["label"])))
    return find_licenses(documents(spark, tables), ["doc_id"]).select(
        "document.doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score",
    )
