"""Text rules against plain-Python statements over random strings of awkward characters."""

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.functions.patterns import WS
from corpusmill.operators import gates

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
ALPHABET = (
    list(WHITESPACE) + ["\x00", "\x01", "\x07", "\x7f", "\x80", "\u200b"] + list("‘’“”–—„«»−") + ["e\u0301", "\u0301", "é", "ß", "İ"]
    + list(",.!?;:()[]{}-_'\"") + list("abcXYZ019") + ["  ", "\r\n", "if x:\n    y()"]
)


def collapse(s):
    return " ".join(s.split())


def strip_controls(s):
    return re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]", "", s)


def fold(s):
    return s.translate(str.maketrans({"‘": "'", "’": "'", "“": '"', "”": '"', "–": "-", "—": "-"}))


def spacing(s):
    s = re.sub(r"([,.!?;:])([^\s)\]}])", r"\1 \2", s)
    s = re.sub(r"\s+([(\[{])", r"\1", s)
    return re.sub(r"([^\s(\[{])([,.!?;:)\]}])", r"\1 \2", s)


def normalize(s):
    return spacing(fold(strip_controls(collapse(unicodedata.normalize("NFC", s)))))


RULES = {
    "collapse": (tx.collapse_whitespace, collapse),
    "controls": (tx.strip_control_chars, strip_controls),
    "fold": (tx.fold_typography, fold),
    "spacing": (tx.space_punctuation, spacing),
    "nfc": (tx.normalize_unicode, lambda s: unicodedata.normalize("NFC", s)),
    "normalize": (tx.normalize_text, normalize),
}


@pytest.fixture(scope="module")
def samples(spark):
    rnd = random.Random(20260101)
    texts = ["", " ", "\n \n", "a\r\nb\rc\x00\n \n\n", "a  \n\n", " \n\t", "a \x01 b", "\x01 a", "a\x1cb", "Hello,world.", "pi is 3.14",
             "f(g(x))", "wait..."]
    texts += ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 40))) for _ in range(3000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(len(texts), None)]
    return spark.createDataFrame(rows, "id long, text string").repartition(4), dict(rows)


@pytest.mark.parametrize("rule", sorted(RULES))
def test_rule_matches_python(samples, rule):
    df, texts = samples
    spark_rule, python_rule = RULES[rule]
    got = {r.id: r.out for r in df.select("id", spark_rule(F.col("text")).alias("out")).collect()}
    for i, t in texts.items():
        want = None if t is None else python_rule(t)
        assert got[i] == want, (rule, repr(t), repr(got[i]), repr(want))


def test_documented_examples(spark):
    df = spark.createDataFrame([("a \x01 b",), ("\x01 a",), ("a\x1cb",), ("if x:\n    y()",)], "text string")
    assert [r[0] for r in df.select(tx.normalize_text(F.col("text"))).collect()] == ["a  b", " a", "a b", "if x : y()"]
    df = spark.createDataFrame([("Hello,world.",), ("pi is 3.14",), ("f(g(x))",), ("wait...",)], "text string")
    assert [r[0] for r in df.select(tx.space_punctuation(F.col("text"))).collect()] == [
        "Hello , world .", "pi is 3 . 14", "f(g(x ))", "wait . . ."]


def test_code_cleanup(spark, samples):
    worked = {"a\r\nb\rc\x00\n \n\n": "a\nb\nc", "a  \n\n": "a  ", " \n\t": "", "\n\na\n": "\n\na", "": "", None: None}
    df = spark.createDataFrame([(t,) for t in worked], "text string")
    assert {r.text: r.out for r in df.withColumn("out", tx.clean_code_text(F.col("text"))).collect()} == worked
    df, texts = samples
    visible = lambda s: re.sub(r"[\s\x00]", "", s)
    for r in df.where("text IS NOT NULL").withColumn("out", tx.clean_code_text(F.col("text"))).collect():
        assert "\r" not in r.out and "\x00" not in r.out and visible(r.out) == visible(r.text)
        assert r.out == "" or r.out.rsplit("\n", 1)[-1].strip()


def test_long_runs_of_white_space_are_passed_once(spark):
    run = 1_000_000
    df = spark.range(1).selectExpr(f"concat('a', repeat(' ', {run}), 'b') AS text")
    got = df.select(F.length(tx.space_punctuation(F.col("text"))), F.length(tx.clean_code_text(F.col("text")))).first()
    assert tuple(got) == (run + 2, run + 2)


def test_words_are_counted_as_split_and_once_per_text(spark, samples):
    df, by_id = samples
    got = {r.id: r.n for r in df.select("id", tx.word_count("text").alias("n")).collect()}
    assert got == {i: len((t or "").split()) for i, t in by_id.items()}
    signals = gates.content_signals(df.select("text"), ["bad"]).select("pii_density_raw", "prof_density_raw")
    plan = signals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f"[^{WS}]") == 1


def test_normalization_equals_its_rules_one_by_one(samples):
    steps = F.col("text")
    for rule in (tx.normalize_unicode, tx.collapse_whitespace, tx.strip_control_chars, tx.fold_typography, tx.space_punctuation):
        steps = rule(steps)
    assert samples[0].where(~tx.normalize_text("text").eqNullSafe(steps)).count() == 0
