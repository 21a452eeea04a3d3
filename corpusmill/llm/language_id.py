"""Language identification by sparse multinomial logistic regression on character n-grams.

Runs of one to three letters are weighted by TF-IDF.  The weights are learned
by following the regularised leader with an elastic-net penalty, which leaves
most of them at exactly zero; a temperature makes the probabilities honest.

A text can also be in none of the learned languages.  It is then about as
likely to be in one as in another, or made of n-grams that its likeliest
language hasn't shown; how far down both may go is read off labelled documents
kept out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import saved, ship_package, with_text_columns
from corpusmill.llm.learning import sample_of_each_label, softmax, temperature

TRAINING_ROWS = 750  # per language
GRAMS = 1 << 16  # n-grams are told apart by a hash
BLOCK = 1 << 20  # characters looked at together
SCALE = 30.0
FEW = 10  # documents kept out of the fit from which on they can set a bound
UNKNOWN = "und"


def gram_blocks(text: str | None):
    """Hashed n-grams of a text's lower-cased letters; anything between two words counts as one blank."""
    text = text or ""
    for at in range(0, len(text), BLOCK):
        piece = text[at:at + BLOCK].lower()
        codes = np.frombuffer(piece.encode("utf-32-le"), "<u4")
        seen, where = np.unique(codes, return_inverse=True) if len(codes) > 4096 else (codes, slice(None))
        letters = np.fromiter((chr(c).isalpha() for c in seen.tolist()), bool, len(seen))[where]
        if not letters.any():
            continue
        codes = np.where(letters, codes, 32).astype(np.uint32)
        codes = codes[letters | np.concatenate([[True], letters[:-1]])]
        one = (codes + np.uint32(1)) * np.uint32(2654435761)
        two = (one[:-1] ^ codes[1:]) * np.uint32(2246822519)
        three = (two[:-1] ^ codes[2:]) * np.uint32(3266489917)
        yield np.concatenate([one[codes != 32], two, three]) >> np.uint32(16)


def term_frequencies(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text and the share of each in it."""
    counts = sum((np.bincount(b, minlength=GRAMS) for b in gram_blocks(text)), np.zeros(GRAMS, np.int64))
    found = np.flatnonzero(counts)
    return found, counts[found] / max(1, counts.sum())


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram x language, the inverse document frequency worked in
    shown: np.ndarray  # language x n-gram: whether its training texts have the n-gram
    temperature: float = 1.0
    least_certain: float = 0.0
    least_shown: np.ndarray | None = None  # per language

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for grams in gram_blocks(text):
            total += np.stack([w[grams].sum() for w in self.weights.T]) if self.languages else 0
            n += len(grams)
        if not n or not self.languages:
            return UNKNOWN, 0.0
        odds = softmax(total / n / self.temperature)
        return self.languages[int(odds.argmax())], float(odds.max())

    def share_shown(self, text: str | None, language: int) -> float:
        """How much of a text is n-grams that a language's training texts have."""
        found, n = 0, 0
        for grams in gram_blocks(text):
            found += int(self.shown[language][grams].sum())
            n += len(grams)
        return found / max(1, n)

    def knows(self, text: str | None) -> bool:
        """Whether a text is in one of the languages at all."""
        name, certainty = self.predict(text)
        if name == UNKNOWN or certainty < self.least_certain:
            return False
        language = self.languages.index(name)
        return self.share_shown(text, language) >= self.least_shown[language]


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rounds: int = 3, rate: float = 0.5, lasso: float = 0.02, ridge: float = 0.01) -> np.ndarray:
    """Weights after ``rounds`` passes over (n-grams, values, class) rows; those whose gradients stay small are exactly zero."""
    pull, spread = np.zeros((GRAMS, classes)), np.zeros((GRAMS, classes))

    def leader(grams):
        z, n = pull[grams], spread[grams]
        return np.where(np.abs(z) > lasso, (np.sign(z) * lasso - z) / ((1 + np.sqrt(n)) / rate + ridge), 0)

    rng = np.random.default_rng(3)
    for k in (k for _ in range(rounds) for k in rng.permutation(len(rows))):
        grams, values, label = rows[k]
        w = leader(grams)
        slope = np.outer(values, softmax(values @ w) - np.eye(classes)[label])
        before = spread[grams]
        spread[grams] = before + slope ** 2
        pull[grams] += slope - (np.sqrt(before + slope ** 2) - np.sqrt(before)) / rate * w
    return leader(np.arange(GRAMS))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram is, and how many texts have any."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, present = np.zeros(GRAMS + 1, np.int64), np.zeros(GRAMS + 1, bool)
        for text in (t.as_py() for b in batches for t in b.column(0)):
            for grams in gram_blocks(text):
                present[grams] = present[GRAMS] = True
            seen += present
            present[:] = False
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["gram", "n"])

    seen = np.zeros(GRAMS + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        seen[row.gram] = row.n
    return seen[:GRAMS], int(seen[GRAMS])


def bound(chance: float, clean: np.ndarray, way: float) -> float:
    """Some ``way`` up from what chance gives to the least of clean documents; no bound (0) when they are too few to tell."""
    return float(chance + way * (min(clean) - chance)) if len(clean) >= FEW else 0.0


def fit_language(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on up to ``rows`` labelled documents of each language (``labels``: doc_id, label).

    How rare an n-gram is gets counted over all of ``docs``.  Only those counts
    and the n-gram shares of the labelled documents leave the executors.
    """
    sample = sample_of_each_label(docs, labels, rows).repartition(8, "doc_id")
    frequencies = lambda text: tuple(a.tolist() for a in term_frequencies(text))
    got = saved(with_text_columns(sample, "text", "grams array<int>, shares array<float>", lambda: frequencies).drop("text"), "language-sample")
    got = [(np.array(r.grams, np.int32), np.array(r.shares, np.float32), r.label, r.aside) for r in got.orderBy("doc_id").toLocalIterator() if r.grams]
    languages = sorted({label for _, _, label, _ in got})
    seen, texts = document_frequencies(docs) if got else (np.zeros(GRAMS), 0)
    rarity = SCALE * (np.log((1 + texts) / (1 + seen)) + 1)
    data = [(grams, shares * rarity[grams], languages.index(label), aside) for grams, shares, label, aside in got]
    weights = follow_the_leader([row[:3] for row in data if not row[3]], len(languages))
    held = [row for row in data if row[3]]
    truth = np.array([row[2] for row in held], int)
    scores = np.array([x @ weights[grams] for grams, x, *_ in held]).reshape(len(held), len(languages))
    shown = np.zeros((len(languages), GRAMS), bool)
    for grams, _, label, aside in data:
        shown[label, grams] |= not aside
    model = LanguageModel(languages, weights * rarity[:, None], shown, temperature(scores, truth))
    if held:
        odds = softmax(scores / model.temperature)
        right = odds.argmax(axis=1) == truth
        known = np.array([shares[shown[label, grams]].sum() for (grams, shares, *_), label in zip((row for row in got if row[3]), truth)])
        # Close to chance, as a text that mixes two learned languages isn't certain either.
        model.least_certain = bound(1 / len(languages), odds.max(axis=1)[right], 0.2)
        model.least_shown = np.array([bound(shown[k].mean(), known[right & (truth == k)], 0.5) for k in range(len(languages))])
    else:
        model.least_shown = np.zeros(len(languages))
    return model


def with_language(docs: DataFrame, model: LanguageModel, columns: str = "lang_pred string, score double") -> DataFrame:
    """Append the language of each whole text and its probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, "text", columns, lambda: shared.value.predict)


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in a language that the model has learned; all of them if it has learned none."""
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, "text", "_known boolean", lambda: lambda text: (shared.value.knows(text),)).where("_known").select(docs.columns)
