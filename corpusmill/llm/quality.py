"""Text quality by random indexing and a small neural network.

Tokens (words, and runs of signs) get vectors by random indexing: each token
has a fixed sparse random vector, and a token's meaning is the sum of those of
its neighbours in all texts.  A document is the mean and the spread of its
tokens' vectors; two numpy layers, fitted on a sample of labelled documents,
turn that into a probability, which a temperature calibrates on documents kept
out of the fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import saved, ship_package, with_text_columns, word_blocks
from corpusmill.llm.learning import for_calibration, softmax, temperature, training_sample

TRAINING_ROWS = 12_000
TOKENS = 1 << 15  # token vectors; tokens are told apart by a hash
SIZE = 32
NEAR = 2  # neighbours on each side
HIDDEN = 32
KNOWN = 100_000  # token numbers that a task remembers; working one out again is cheap
REJECTED_BELOW = 0.3

TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x00-\x20]+")
GAP = re.compile(rb"[\x00-\x20]")


class _Numbers(dict):
    """Token numbers by token, remembered up to a bound."""

    def __missing__(self, token: bytes) -> int:
        if len(self) >= KNOWN:
            self.clear()
        self[token] = number = crc32(token) % (TOKENS - 1) + 1
        return number


def token_numbers(text: str | None, known: _Numbers) -> Iterator[np.ndarray]:
    """Numbers of a text's tokens, in blocks; a token that only says the one before it again is number 0."""
    for block in word_blocks((text or "").encode(), TOKEN, GAP):
        ids = np.fromiter(map(known.__getitem__, block), np.int64, len(block))
        ids[1:] *= ids[1:] != ids[:-1]
        yield ids


def index_vectors() -> np.ndarray:
    """One sparse random vector of -1, 0 and 1 per token number."""
    return np.random.default_rng(11).choice(np.array([-1, 0, 0, 0, 0, 1], np.float32), (TOKENS, SIZE))


def context_sums(texts: Iterator[str | None]) -> np.ndarray:
    """Sum of the index vectors next to each token, over the texts; whole numbers, so their order doesn't matter."""
    random = np.vstack([index_vectors(), np.zeros((1, SIZE), np.float32)])  # the last one stands between texts
    sums, known, gap = np.zeros((TOKENS + 1, SIZE), np.int64), _Numbers(), np.full(NEAR, TOKENS)
    waiting, size = [gap], 0

    def add() -> None:
        ids = np.concatenate(waiting)
        near = np.zeros((len(ids), SIZE), np.float32)
        vectors = random[ids]
        for step in range(1, NEAR + 1):
            near[step:] += vectors[:-step]
            near[:-step] += vectors[step:]
        for column, values in enumerate(near.T):
            sums[:, column] += np.bincount(ids, values, TOKENS + 1).astype(np.int64)

    for text in texts:
        for ids in token_numbers(text, known):
            waiting += [ids, gap]
            size += len(ids)
            if size >= 200_000:
                add()
                waiting, size = [gap], 0
    add()
    return sums[:TOKENS]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector of length 1 per token number, from the neighbours in every text of ``docs``.

    Each task returns one short row of sums per token that it has seen.  Spark
    adds these up, so no task and no batch holds more than one table of them.
    """
    ship_package(docs.sparkSession)
    columns = [f"s{k}" for k in range(SIZE)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = context_sums(t.as_py() for b in batches for t in b.column(0))
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, table[seen].T)], ["token", *columns])

    parts = docs.select("text").mapInArrow(sums, ", ".join(f"{c} long" for c in ["token", *columns]))
    added = parts.groupBy("token").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    total = np.zeros((TOKENS, SIZE))
    total[added["token"].to_numpy()] = np.column_stack([added[c].to_numpy() for c in columns])
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray, known: _Numbers) -> np.ndarray:
    """Mean and standard deviation of a text's token vectors; zeros for a text without tokens."""
    total, squares, n = np.zeros(SIZE), np.zeros(SIZE), 0
    for ids in token_numbers(text, known):
        for part in np.array_split(ids, len(ids) // 50_000 + 1):
            rows = vectors[part]
            total += rows.sum(axis=0)
            squares += np.einsum("ij,ij->j", rows, rows)
            n += len(part)
    mean = total / max(n, 1)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / max(n, 1) - mean * mean, 0))]).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, text: str | None, known: _Numbers) -> float:
        return float(softmax(self.scores(pooled(text, self.vectors, known)[None]) / self.temperature)[0, 1])


def fit_layers(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> list[np.ndarray]:
    """Two layers fitted by Adam on the cross-entropy of two classes, in batches of 64."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, (2 / HIDDEN) ** 0.5, (HIDDEN, 2)), np.zeros(2)]
    moments, squares, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(rounds if len(y) else 0):
        for batch in np.array_split(rng.permutation(len(y)), len(y) // 64 + 1):
            hidden = np.maximum(x[batch] @ layers[0] + layers[1], 0)
            error = (softmax(hidden @ layers[2] + layers[3]) - np.eye(2)[y[batch]]) / len(batch)
            back = error @ layers[2].T * (hidden > 0)
            step += 1
            for k, slope in enumerate([x[batch].T @ back, back.sum(0), hidden.T @ error, error.sum(0)]):
                slope = slope + 1e-4 * layers[k]
                moments[k] = 0.9 * moments[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
                layers[k] = layers[k] - 0.003 * (moments[k] / (1 - 0.9 ** step)) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on about ``rows`` labelled documents (``labels``: doc_id, label 0 or 1), with word vectors from all ``docs``.

    Texts stay on the executors; the sample's tasks return one short vector per
    document.  Without any label, every text scores one half.
    """
    sample = saved(training_sample(docs, labels.where("label IN (0, 1)"), rows).repartition(8, "doc_id"), "quality-sample")

    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def start():
        known = _Numbers()
        return lambda text: (pooled(text, shared.value, known).tolist(),)

    got = with_text_columns(sample.withColumn("aside", for_calibration(F.col("doc_id"))), "text", "x array<float>", start)
    got = got.select("x", F.col("label").cast("int"), "aside").orderBy("doc_id").collect()
    x = np.array([r.x for r in got], np.float64).reshape(-1, 2 * SIZE)
    y, aside = np.array([r.label for r in got], int), np.array([r.aside for r in got], bool)
    fitted = x[~aside] if (~aside).any() else np.zeros((1, 2 * SIZE))
    model = QualityModel(vectors, fitted.mean(0), fitted.std(0) + 1e-3, [np.zeros((2 * SIZE, 1)), np.zeros(1), np.zeros((1, 2)), np.zeros(2)])
    if (~aside).any():
        model.layers = fit_layers((x[~aside] - model.centre) / model.scale, y[~aside])
        model.temperature = temperature(model.scores(x[aside]), y[aside])
    return model


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Append the probability that a text is good, from its whole text alone; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = _Numbers()
        return lambda text: (shared.value.probability(text, known),)

    return with_text_columns(docs, "text", f"`{column}` double", start)
