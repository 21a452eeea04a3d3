"""What the trained text models share: a bounded training sample and temperature calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents, the same ones each time.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are
    left out.  Documents are chosen by a hash of their id, so the sample is
    spread over the whole table and small enough to be sent to every task.
    """
    labels = labels.dropna(subset=["doc_id", "label"]).select("doc_id", "label")
    share = min(1.0, rows / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    return docs.select("doc_id", "text").join(F.broadcast(labels.where(drawn)), "doc_id").select("doc_id", "text", "label")


def sample_of_each_label(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of ``rows`` labelled documents per label, or all of a label that has fewer.

    A label's documents are those whose ids have the least hashes.  ``aside``
    marks every fifth of a label, kept out of fitting for calibration; the
    first four of a label are always fitted.
    """
    labels = labels.dropna(subset=["doc_id", "label"]).select("doc_id", "label", F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 30)).alias("draw"))
    # Twice the rows are drawn by their hash alone, so that only few have to be put in order.
    shares = labels.groupBy("label").agg((F.lit(2 * rows + 20) / F.count("*") * (1 << 30)).alias("below"))
    drawn = labels.join(F.broadcast(shares), "label").where("draw < below")
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    drawn = drawn.withColumn("place", place).where(F.col("place") <= rows).select("doc_id", "label", (F.col("place") % 5 == 0).alias("aside"))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label", "aside")


def for_calibration(doc_id: Column) -> Column:
    """A fifth of the sample, kept out of fitting to set the temperature."""
    return F.pmod(F.xxhash64(F.lit(8), doc_id), F.lit(5)) == 0


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of class scores under which their probabilities fit held-out labels best.

    One label in ``n + 2`` is taken to be wrong, so that scores which happen to
    part the held-out classes completely don't turn into certainties.
    """
    if not len(labels):
        return 1.0
    doubt = 1 / (len(labels) + 2)

    def loss(t: float) -> float:
        logs = np.log(softmax(scores / t) + 1e-300)
        return -((1 - doubt) * logs[np.arange(len(labels)), labels] + doubt * logs.mean(axis=1)).mean()

    return float(min(np.exp(np.linspace(-3, 3, 121)), key=loss))
