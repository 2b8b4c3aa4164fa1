"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its subwords, which are hashed into
a fixed table, and a linear softmax turns the average into probabilities. Both
are trained together by stochastic gradient descent. The scores of texts left
out of training set the temperature of the softmax, and the score below which
a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwave.llm.rows import annotate, documents, sent

BUCKET_BITS, DIMENSIONS = 15, 16
#: About so many documents of each language are used for training, cut into snippets of 1 to 40 words.
SAMPLE_DOCS, SNIPPETS = 500, 4
EPOCHS, BATCH, RATE = 5, 32, 4.0
#: Share of the texts left out of training that may be rejected.
REJECTED = 0.002
UNKNOWN = "und"

FIELDS = "lang_pred string, score double, rejected boolean"
_NOT_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() or b == 39 else 32 for b in range(256))


def subwords(text: bytes) -> np.ndarray:
    """Table rows of all runs of one to four bytes in a text's lower-cased words, blanks marking their ends."""
    chars = np.frombuffer(b" %s " % b" ".join(text.translate(_NOT_LETTERS).lower().split()), np.uint8).astype(np.uint32)
    runs, rows = np.zeros(len(chars) + 1, np.uint32), []
    for size in range(1, min(4, len(chars)) + 1):
        runs = runs[:-1] * np.uint32(0x01000193) + chars[size - 1 :] + np.uint32(size)
        rows.append(runs * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(rows)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


class LanguageModel:
    """Trained weights; small enough to be sent to every task."""

    def __init__(self, languages: list[str], texts: list[tuple[bytes, int]], seed: int = 3) -> None:
        self.languages, self.temperature, self.threshold = languages, 1.0, 0.0
        random = np.random.default_rng(seed)
        snippets = []
        for text, language in texts:
            words = text.split()
            for _ in range(SNIPPETS if words else 0):
                size = int(random.integers(1, 41))
                at = int(random.integers(0, max(1, len(words) - size + 1)))
                snippets.append((subwords(b" ".join(words[at : at + size])), language))
        snippets = [snippets[i] for i in random.permutation(len(snippets))]
        held, used = snippets[: len(snippets) // 5], snippets[len(snippets) // 5 :]
        self.table = random.uniform(-1, 1, (2**BUCKET_BITS, DIMENSIONS)) / DIMENSIONS
        self.weights = np.zeros((DIMENSIONS, len(languages)))
        shares = np.bincount([y for _, y in used], minlength=len(languages)) / max(1, len(used))
        for step in range(total := EPOCHS * (len(used) // BATCH + 1)):
            batch = [used[i] for i in random.integers(0, len(used), BATCH)] if len(used) else []
            if batch:
                self._learn(batch, RATE * (1 - step / total), shares)
        self._calibrate(held)

    def _learn(self, batch: list, rate: float, shares: np.ndarray) -> None:
        sizes = np.array([len(x) for x, _ in batch])
        rows, labels = np.concatenate([x for x, _ in batch]), np.array([y for _, y in batch])
        means = np.add.reduceat(self.table[rows], np.concatenate([[0], np.cumsum(sizes)[:-1]])) / sizes[:, None]
        error = self._softmax(means @ self.weights)
        error[np.arange(len(batch)), labels] -= 1
        # rare languages count as much as common ones
        error *= (1 / (len(shares) * shares[labels]))[:, None] * rate / len(batch)
        back = (error @ self.weights.T) / sizes[:, None]
        self.weights -= means.T @ error
        np.subtract.at(self.table, rows, np.repeat(back, sizes, axis=0))

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        power = np.exp(logits - logits.max(-1, keepdims=True))
        return power / power.sum(-1, keepdims=True)

    def _calibrate(self, held: list) -> None:
        if not len(held):
            return
        logits = np.stack([self.table[x].mean(0) @ self.weights for x, _ in held])
        labels = np.array([y for _, y in held])
        loss = lambda t: -np.log(self._softmax(logits / t)[np.arange(len(held)), labels] + 1e-12).mean()
        self.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        self.threshold = float(np.quantile(self._softmax(logits / self.temperature).max(1), REJECTED))

    def predictor(self) -> Callable[[list[bytes]], tuple]:
        """Texts to languages, scores and rejections, from the summed votes of their subwords."""
        votes = self.table @ self.weights

        def predict(texts: list[bytes]) -> tuple:
            found = []
            for text in texts:
                if not self.languages or not has_letter(text):
                    found.append((UNKNOWN, 0.0, True))
                    continue
                counts = np.bincount(subwords(text), minlength=len(votes))
                chances = self._softmax(counts @ votes / counts.sum() / self.temperature)
                best = int(chances.argmax())
                found.append((self.languages[best], float(chances[best]), bool(chances[best] < self.threshold)))
            return tuple(zip(*found))

        return predict


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, sample: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from about ``sample`` labelled documents of each language, chosen by a hash of their id.

    Rows without text or language, and the held-out fifth, are left aside.
    Without any labelled row, every prediction is ``und``.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "lang", "text")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], [])
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / counts[lang])])
    chosen = labelled.where(place < share[F.col("lang")]).orderBy("doc_id").limit(3 * sample * len(languages))
    numbers = {lang: i for i, lang in enumerate(languages)}
    return LanguageModel(languages, [(row["text"].encode(), numbers[row["lang"]]) for row in chosen.toLocalIterator()])


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The most likely language of every whole text, with its probability.

    ``rejected`` marks predictions under the model's threshold. A text that is
    missing or has no letter is ``und``, scored 0 and rejected. Predictions
    use the text alone. An empty table gives an empty result.
    """
    shared = sent(docs.sparkSession, model)
    return annotate(docs, lambda: shared().predictor(), FIELDS, keep)


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, and whether it was kept out of training."""
    docs = documents(spark, tables)
    found = identify_language(docs, train(docs), ["doc_id"])
    return found.select("document.doc_id", held_out("document.doc_id").alias("held_out"), "lang_pred", "score", "rejected")
