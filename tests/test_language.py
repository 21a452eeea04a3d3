"""The fitted language model labels held-out samples correctly."""

import numpy as np
from pyspark.sql import functions as F

from corpusmill.operators import language
from corpusmill.operators.language import clean_labels, detect_language, fit_language_model
from corpusmill.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    samples = clean_labels(read_table(spark, sf001, "lang_samples"))
    train = samples.where(F.col("sample_id") % 2 == 0)
    held = samples.where(F.col("sample_id") % 2 == 1).withColumnRenamed("lang", "label")
    model = fit_language_model(train)
    got = detect_language(held, model).select("label", "language", "probability").collect()
    assert got
    right = sum(1 for r in got if r.language == r.label)
    assert right / len(got) >= 0.95
    assert all(r.probability is None or 0 < r.probability <= 1 for r in got)


def test_ties_and_unknown(spark, sf001):
    model = fit_language_model(read_table(spark, sf001, "lang_samples"))
    df = spark.createDataFrame([(1, "1234 5678 !!"), (2, None), (3, "")], "record_id long, text string")
    got = {r.record_id: (r.language, r.probability) for r in detect_language(df, model).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None)}


def test_scores_without_a_row_per_gram(spark, sf001, monkeypatch):
    """Texts are scored in place, with the result of joining every gram to the model."""
    model = fit_language_model(read_table(spark, sf001, "lang_samples"))
    texts = [
        "The house is on the hill.", "Das Haus  steht\tauf dem Berg.", "la maison 😀 est là 😀", "🦊 the 🦊", "ab", "x", "", None, "1234", "ЖЩЖЩ",
        "el perro y el gato " * 300]
    rows = [(k % 9, t) for k, t in enumerate(texts * 2)]  # made up; two texts share most keys
    docs = spark.createDataFrame(rows, "key long, text string").repartition(3)
    in_place = language.score_texts(docs, model, key_col="key")
    assert "Generate" not in in_place._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(language, "BROADCAST_MAX_GRAMS", 0)
    joined = {r.key: r for r in language.score_texts(docs, model, key_col="key").collect()}
    got = {r.key: r for r in in_place.collect()}
    assert got.keys() == joined.keys() and len(got) > 4
    for key, row in got.items():
        assert row.language == joined[key].language
        assert abs(row.probability - joined[key].probability) < 1e-9


def test_a_text_longer_than_one_block():
    text = "abcabcab" * 5
    known, logs = language._gram_keys(language._characters("abca")), np.array([[1.0, 10.0], [2.0, 20.0]])
    whole = language.log_prob_sums(text, known, logs)
    assert whole.tolist() == [text.count("abc") + 2.0 * text.count("bca"), 10.0 * text.count("abc") + 20.0 * text.count("bca")]
    for size in (1, 3, 7):
        assert language.log_prob_sums(text, known, logs, size).tolist() == whole.tolist()
    assert language.log_prob_sums("zzzz", known, logs) is None
