"""Language detection fitted on labelled samples.

Fit: character trigrams of each labelled sample are counted per language with
one aggregation (pivoted to one column per language), giving a table
``(gram, c_<lang>...)`` plus per-language totals.  The model is saved as a
table for reuse.

Score: every overlapping trigram of a text is looked up in the model, and
per-language log-likelihoods with add-one smoothing are summed per text key
(repeated texts share a key).  A softmax gives the
posterior; ties go to the alphabetically first language.  Grams that occur in
no training sample are ignored; a text with no letters or no known gram gets
no language.

The model has one row per distinct training trigram, so its size is bounded by
the labelled sample, not by the corpus; it is broadcast only below a checked
row count and joined by shuffle above it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from corpusmill.functions.text import collapse_whitespace, explode_values
from corpusmill.session import ship_package

LANGUAGES = ("de", "en", "es", "fr")
BROADCAST_MAX_GRAMS = 2_000_000


def prepared(text: Column) -> Column:
    """Lower-cased, whitespace-collapsed text padded with one space at each end."""
    return F.concat(F.lit(" "), F.lower(collapse_whitespace(text)), F.lit(" "))


def trigrams(text: Column) -> Column:
    """All overlapping 3-character grams, via a zero-width look-ahead match at each position."""
    return F.regexp_extract_all(prepared(text), F.lit("(?s)(?=(.{3}))"), 1)


@dataclass
class LanguageModel:
    grams: DataFrame  # gram string, c_<lang> bigint for each language
    totals: dict[str, int]  # grams seen per language
    docs: dict[str, int]  # training samples per language
    vocab: int  # distinct grams
    languages: tuple[str, ...] = LANGUAGES

    def log_prob(self, lang: str) -> Column:
        denom = float(self.totals.get(lang, 0) + self.vocab)
        return F.log((F.col(f"c_{lang}").cast("double") + F.lit(1.0)) / F.lit(denom))

    def log_prior(self, lang: str) -> float:
        n = sum(self.docs.values())
        return math.log((self.docs.get(lang, 0) + 1.0) / (n + len(self.languages)))

    def save(self, path: str) -> None:
        self.grams.write.mode("overwrite").parquet(os.path.join(path, "grams"))
        spark = self.grams.sparkSession
        meta = [(lang, int(self.totals.get(lang, 0)), int(self.docs.get(lang, 0)), int(self.vocab)) for lang in self.languages]
        spark.createDataFrame(meta, "lang string, total bigint, docs bigint, vocab bigint").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(path, "languages")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        meta = spark.read.parquet(os.path.join(path, "languages")).collect()
        langs = tuple(sorted(r.lang for r in meta))
        return cls(
            grams=spark.read.parquet(os.path.join(path, "grams")),
            totals={r.lang: r.total for r in meta},
            docs={r.lang: r.docs for r in meta},
            vocab=int(meta[0].vocab) if meta else 0,
            languages=langs,
        )


def clean_labels(samples: DataFrame, languages=LANGUAGES) -> DataFrame:
    """Samples whose trimmed, lower-cased label is a known language and whose text is not empty."""
    lang = F.lower(F.trim(F.col("lang")))
    return (
        samples.withColumn("lang", lang)
        .where(F.col("lang").isin(list(languages)) & F.col("text").isNotNull() & (F.length(F.trim(F.col("text"))) > 0))
    )


def fit_language_model(samples: DataFrame, languages=LANGUAGES) -> LanguageModel:
    """Count trigrams per language; one aggregation, pivoted over the fixed language list."""
    languages = tuple(sorted(languages))
    clean = clean_labels(samples, languages)
    grams = (
        clean.select("lang", explode_values(trigrams(F.col("text"))).alias("gram"))
        .where(F.col("gram").isNotNull())
        .groupBy("gram")
        .pivot("lang", list(languages))
        .count()
        .na.fill(0)
    )
    for lang in languages:
        grams = grams.withColumnRenamed(lang, f"c_{lang}")
    grams = grams.select("gram", *[F.col(f"c_{lang}").cast("bigint").alias(f"c_{lang}") for lang in languages])
    # The model table is small (bounded by the labelled sample) and read twice.
    grams = grams.cache()
    stats = grams.agg(F.count(F.lit(1)).alias("vocab"), *[F.sum(f"c_{lang}").alias(lang) for lang in languages]).collect()[0]
    docs = {r.lang: r["count"] for r in clean.groupBy("lang").count().collect()}
    return LanguageModel(
        grams=grams,
        totals={lang: int(stats[lang] or 0) for lang in languages},
        docs={lang: int(docs.get(lang, 0)) for lang in languages},
        vocab=int(stats["vocab"]),
        languages=languages,
    )


def _gram_keys(chars: np.ndarray) -> np.ndarray:
    """One number for each three characters in a row."""
    return chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:]


def _gram_sums(model: LanguageModel) -> Callable[[Column], Column]:
    """A function that sums a prepared text's log-probabilities per language; null when no gram is known."""
    ship_package()
    table = model.grams.select("gram", *[model.log_prob(lang).alias(lang) for lang in model.languages]).where("char_length(gram) = 3").toPandas()
    known = np.array([_gram_keys(_characters(g))[0] for g in table["gram"]], np.int64)
    order = np.argsort(known)
    shared = model.grams.sparkSession.sparkContext.broadcast((known[order], table[list(model.languages)].to_numpy(float)[order]))

    def sums(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else log_prob_sums(text, *shared.value))

    return pandas_udf(sums, "array<double>")


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def log_prob_sums(text: str, known: np.ndarray, logs: np.ndarray, size: int = 1 << 20) -> np.ndarray | None:
    """Sum of the rows of ``logs`` over all grams of a text that are in ``known`` (ascending), ``size`` characters at a time."""
    total, found = np.zeros(logs.shape[1]), 0
    for start in range(0, len(text) - 2 if len(known) else 0, size):
        grams = _gram_keys(_characters(text[start:start + size + 2]))
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        at = at[known[at] == grams]
        total += logs[at].sum(axis=0)
        found += len(at)
    return total if found else None


def score_texts(texts: DataFrame, model: LanguageModel, key_col=("text_sha256",), text_col: str = "text") -> DataFrame:
    """(key..., language, probability) for each distinct key whose text has a letter and a known gram.

    A model of up to ``BROADCAST_MAX_GRAMS`` grams is sent to all tasks, which
    sum the log-probabilities of each text's grams in place; only one short
    row per text is shuffled.  Grams are joined to a larger model.  Repeated
    texts share a key; the sums are divided by the key's number of rows.
    """
    langs = model.languages
    keys = [key_col] if isinstance(key_col, str) else list(key_col)
    docs = texts.where(F.col(text_col).rlike("\\p{L}")).select(*keys, text_col)
    if model.vocab <= BROADCAST_MAX_GRAMS:
        each = docs.select(*keys, _gram_sums(model)(prepared(F.col(text_col))).alias("_sums"))
        sums = each.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_copies"), *[F.sum(F.get("_sums", F.lit(k))).alias(f"t_{lang}") for k, lang in enumerate(langs)]
        ).where(F.col(f"t_{langs[0]}").isNotNull())
    else:
        copies = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
        grams = model.grams.select("gram", *[model.log_prob(lang).alias(f"lp_{lang}") for lang in langs])
        occurrences = docs.select(*keys, explode_values(trigrams(F.col(text_col))).alias("gram")).where(F.col("gram").isNotNull())
        sums = occurrences.join(grams, "gram", "inner").groupBy(*keys).agg(
            *[F.sum(f"lp_{lang}").alias(f"t_{lang}") for lang in langs]
        ).join(copies, keys, "inner")
    scored = sums.select(
        *keys,
        *[(F.col(f"t_{lang}") / F.col("_copies") + F.lit(model.log_prior(lang))).alias(f"s_{lang}") for lang in langs],
    )
    # Highest score first; among equal scores the alphabetically first language.
    ranked = F.sort_array(F.array(*[F.struct((-F.col(f"s_{lang}")).alias("neg"), F.lit(lang).alias("lang")) for lang in langs]))
    scored = scored.withColumn("_best", ranked[0])
    top = -F.col("_best.neg")
    denom = sum((F.exp(F.col(f"s_{lang}") - top) for lang in langs), F.lit(0.0))
    return scored.select(*keys, F.col("_best.lang").alias("language"), (F.lit(1.0) / denom).alias("probability"))


def detect_language(df: DataFrame, model: LanguageModel, text_col: str = "text", key_cols=None) -> DataFrame:
    """Add ``language`` and ``probability`` to every row (null when undetectable).

    ``key_cols`` names columns that identify a row's text (such as a record id);
    rows sharing a key must share the text.  Without it the text's hash is the
    key, which joins every copy of a hot text in one task.
    """
    if key_cols:
        keys = list(key_cols)
        return df.join(score_texts(df, model, key_col=keys, text_col=text_col), keys, "left")
    keyed = df.withColumn("_lang_key", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    scores = score_texts(keyed, model, key_col="_lang_key", text_col=text_col)
    return keyed.join(scores, "_lang_key", "left").drop("_lang_key")
