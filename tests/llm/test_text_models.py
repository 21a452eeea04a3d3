import os
import random
import sys

import numpy as np
from pyspark.sql import functions as F
from texts import ODD, documents, made_up

from corpusmill.llm import language_id, quality

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

GREEK = str.maketrans("etaoinshrdlu", "ετανικσηρδλυ")


def test_quality_of_held_out_texts(spark):
    good = made_up(300, words=80)
    bad = [t.upper().replace(" ", "!! ") for t in made_up(100, 4)] + [" ".join([t.split()[0]] * 40) for t in made_up(100, 5)]
    texts = good + bad + ODD
    docs = documents(spark, texts)
    truth = [1] * 300 + [0] * 200
    labels = spark.createDataFrame([(k, v) for k, v in enumerate(truth) if k % 3] + [(1, None), (None, 1)], "doc_id long, label int")
    scored = {r.doc_id: r.score for r in quality.with_quality(docs, quality.fit_quality(docs, labels)).collect()}
    held = [k for k in range(500) if k % 3 == 0]
    assert sum((scored[k] >= 0.5) == truth[k] for k in held) > 0.97 * len(held)
    assert len(scored) == len(texts) and all(0 <= s <= 1 for s in scored.values())


def test_quality_without_labels(spark):
    docs = documents(spark, ["a b", None])
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in quality.with_quality(docs, quality.fit_quality(docs, none)).collect()] == [0.5, 0.5]
    assert quality.with_quality(docs.limit(0), quality.fit_quality(docs.limit(0), none)).count() == 0


def test_language_of_held_out_texts(spark):
    latin, greek = made_up(200, 1), [t.translate(GREEK) for t in made_up(200, 2)]
    backwards = ["".join(w[::-1] + "o" for w in t.split(" ")) for t in made_up(200, 3)]
    texts = latin + greek + backwards
    names = ["la"] * 200 + ["el"] * 200 + ["xx"] * 200
    order = random.Random(1).sample(range(600), 600)
    docs = documents(spark, [texts[k] for k in order] + ODD)
    names = [names[k] for k in order]
    labels = spark.createDataFrame([(k, n if k % 7 else None) for k, n in enumerate(names) if k % 3], "doc_id long, label string")
    model = language_id.fit_language(docs, labels)
    got = {r.doc_id: r for r in language_id.with_language(docs, model).collect()}
    held = [k for k in range(600) if k % 3 == 0]
    assert sum(got[k].lang_pred == names[k] for k in held) > 0.95 * len(held)
    assert (model.weights == 0).all(axis=1).mean() > 0.5
    for k, text in enumerate(ODD, 600):
        assert (got[k].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= got[k].score <= 1


def test_no_labelled_language(spark):
    docs = documents(spark, ["some words"])
    model = language_id.fit_language(docs, spark.createDataFrame([], "doc_id long, label string"))
    assert language_id.with_language(docs, model).first().lang_pred == "und"


def test_texts_in_no_learned_language_are_left_out(spark):
    latin = made_up(300, 1)
    backwards = ["".join(w[::-1] + "o" for w in t.split(" ")) for t in made_up(300, 3)]
    greek = [t.translate(GREEK) for t in made_up(40, 2)]
    docs = documents(spark, latin + backwards + greek + ["123 !", None])
    labels = spark.createDataFrame([(k, "la" if k < 300 else "xx") for k in range(600) if k % 2], "doc_id long, label string")
    kept = language_id.in_known_language(docs, language_id.fit_language(docs, labels))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(600)]


def test_all_documents_stay_when_no_language_is_labelled(spark):
    import corpus_pipeline

    docs = documents(spark, made_up(5)).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, "").count() == 5


def test_rare_language_is_learned_beside_a_common_one(spark):
    texts = made_up(3000, 1, words=12) + [t.translate(GREEK) for t in made_up(8, 2)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, "la" if k < 3000 else "el") for k in range(3004)], "doc_id long, label string")
    model = language_id.fit_language(docs, labels, rows=40)
    assert model.languages == ["el", "la"]
    got = language_id.with_language(docs.where("doc_id >= 2990"), model).collect()
    assert all(r.lang_pred == ("la" if r.doc_id < 3000 else "el") for r in got)


def test_rarity_is_counted_over_all_texts(spark):
    seen, texts = language_id.document_frequencies(documents(spark, ["ab ab", "b", "", None, "7"]))
    b = language_id.term_frequencies("b")[0]
    assert texts == 2 and 2 in seen[b] and seen.max() == 2


def test_word_vectors_come_from_every_text(spark):
    texts = ["one two three four", None, "", "two two two one", "x", " ".join(f"word{k % 97} ; word{k % 89}" for k in range(3000))] * 3
    random, known = quality.index_vectors(), quality._Numbers()
    want = np.zeros((quality.TOKENS, quality.SIZE))
    for text in texts:
        ids = [int(n) for block in quality.token_numbers(text, known) for n in block]
        for k, token in enumerate(ids):
            for near in (*range(max(0, k - quality.NEAR), k), *range(k + 1, min(len(ids), k + quality.NEAR + 1))):
                want[token] += random[ids[near]]
    docs = documents(spark, texts).repartition(18)
    got = quality.word_vectors(docs)
    assert np.allclose(got, want / np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-6), atol=1e-6)


def test_only_so_many_token_numbers_are_remembered():
    known = quality._Numbers()
    numbers = [known[b"%d" % k] for k in range(250_000)]
    assert len(known) <= quality.KNOWN == 100_000
    assert numbers[:100] == [known[b"%d" % k] for k in range(100)]
