"""Gates and corpus reports against plain-Python statements of their rules, over whole tables."""

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from compare import data_dir
from corpusmill.operators import gates
from corpusmill.plans import ingest as ig

SCALES = ["sf0.01", "odd"]


def by_key(df, key="record_id"):
    return Counter(tuple(sorted(r.asDict().items())) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_pii_density(spark, scale):
    d = data_dir(scale)
    want = Counter()
    for r in brute.table(d, "raw_docs"):
        hits = sum(brute.pii_counts(r["text"]).values())
        dens = hits / max(brute.words(r["text"]), 1)
        want[(r["record_id"], r["dataset"], hits, round(dens, 12), dens <= 0.01)] += 1
    got = Counter(
        (r.record_id, r.dataset, r.pii_hits, round(r.pii_density, 12), r.passed) for r in ig.gate_pii_density(spark, d).collect()
    )
    assert got == want


def test_pii_example_counts_twice(spark):
    df = spark.createDataFrame([("5551234567@example.com",)], "text string")
    assert df.select(gates.pii_hits()).first()[0] == 2


def test_long_unbroken_text_is_searched_quickly(spark):
    df = spark.createDataFrame([("%C3%A9" * 50_000,)], "text string")
    start = time.monotonic()
    assert df.select(gates.pii_hits()).first()[0] == 0 and time.monotonic() - start < 20


@pytest.mark.parametrize("scale", SCALES)
def test_profanity_density(spark, scale):
    d = data_dir(scale)
    rx = brute.blocklist_regex([r["word"] for r in brute.table(d, "blocked_words")])
    want = Counter()
    for r in brute.table(d, "raw_docs"):
        hits = len(rx.findall(r["text"] or ""))
        dens = hits / max(brute.words(r["text"]), 1)
        want[(r["record_id"], hits, round(dens, 12), dens <= 0.01)] += 1
    got = Counter((r.record_id, r.prof_hits, round(r.prof_density, 12), r.passed) for r in ig.gate_profanity_density(spark, d).collect())
    assert got == want


def test_profanity_words_boundaries(spark):
    df = spark.createDataFrame([("Darn it, DARN! darned undarn darn_x darn",)], "text string")
    assert df.select(gates.profanity_hits(["darn", "DARN"])).first()[0] == 3


@pytest.mark.parametrize("scale", SCALES)
def test_content_gate_order(spark, scale):
    d = data_dir(scale)
    rx = brute.blocklist_regex([r["word"] for r in brute.table(d, "blocked_words")])
    want = Counter()
    for r in brute.table(d, "raw_docs"):
        t = r["text"] or ""
        w = max(brute.words(t), 1)
        pii = sum(brute.pii_counts(t).values()) / w
        prof = len(rx.findall(t)) / w
        low = t.lower()
        if "copyright" in low or "all rights reserved" in low or "©" in t:
            reason = "copyright"
        elif pii > 0.01:
            reason = "pii"
        elif prof > 0.01:
            reason = "profanity"
        else:
            reason = None
        ok = reason is None
        want[(r["record_id"], ok, reason, round(pii, 12) if ok else None, round(prof, 12) if ok else None)] += 1
    got = Counter(
        (r.record_id, r.passed, r.reason, None if r.pii_density is None else round(r.pii_density, 12),
         None if r.profanity_density is None else round(r.profanity_density, 12))
        for r in ig.gate_content(spark, d).collect()
    )
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_pii_hits_by_pattern(spark, scale):
    d = data_dir(scale)
    want = Counter()
    datasets = set()
    for r in brute.table(d, "raw_docs"):
        datasets.add(r["dataset"])
        c = brute.pii_counts(r["text"])
        rejected = sum(c.values()) / max(brute.words(r["text"]), 1) > 0.01
        for k, n in c.items():
            want[(r["dataset"], k, "docs")] += int(n > 0)
            want[(r["dataset"], k, "matches")] += n
            want[(r["dataset"], k, "rejected")] += int(n > 0 and rejected)
    got = ig.pii_hits_by_pattern(spark, d).collect()
    assert len(got) == 4 * len(datasets)
    for r in got:
        assert (r.docs, r.matches, r.rejected_docs) == (
            want[(r.dataset, r.pattern, "docs")], want[(r.dataset, r.pattern, "matches")], want[(r.dataset, r.pattern, "rejected")]
        )


@pytest.mark.parametrize("scale", SCALES)
def test_blocked_word_hits(spark, scale):
    d = data_dir(scale)
    rx = brute.blocklist_regex([r["word"] for r in brute.table(d, "blocked_words")])
    hits, docs = Counter(), Counter()
    for r in brute.table(d, "raw_docs"):
        found = Counter(m.lower() for m in rx.findall(r["text"] or ""))
        for w, n in found.items():
            hits[(r["dataset"], w)] += n
            docs[(r["dataset"], w)] += 1
    got = {(r.dataset, r.word): (r.hits, r.docs) for r in ig.blocked_word_hits(spark, d).collect()}
    assert got == {k: (hits[k], docs[k]) for k in hits}


@pytest.mark.parametrize("scale", SCALES)
def test_lexicon_scores_and_gate(spark, scale):
    d = data_dir(scale)
    terms = [(r["category"], r["term"]) for r in brute.table(d, "domain_terms")]
    med = [r for r in brute.table(d, "raw_docs") if r["dataset"] == "med_abstracts"]
    want_scores = Counter()
    want_gate = Counter()
    for r in med:
        h = brute.lexicon_hits(r["text"], terms)
        for cat, n in h.items():
            want_scores[(r["record_id"], cat, n)] += 1
        wc = brute.lexicon_words(r["text"])
        total, cats = sum(h.values()), len(h)
        dens = total / wc if wc else None
        if wc == 0:
            reason = "no_words"
        elif total >= 3 and dens >= 0.05 and cats >= 2:
            reason = None
        else:
            reason = "low_domain_score"
        want_gate[(r["record_id"], wc, total, cats, None if dens is None else round(dens, 12), reason is None, reason)] += 1
    got_scores = Counter((r.record_id, r.category, r.hits) for r in ig.lexicon_scores(spark, d).collect())
    assert got_scores == want_scores
    got_gate = Counter(
        (r.record_id, r.word_count, r.total_medical_terms, r.category_score,
         None if r.medical_density is None else round(r.medical_density, 12), r.passed, r.reason)
        for r in ig.gate_domain_lexicon(spark, d).collect()
    )
    assert got_gate == want_gate


def test_lexicon_term_rules(spark):
    from corpusmill.operators import lexicon

    lex = {"a": ["analysis", "blood pressure", "meta-analysis"], "b": ["analysis"]}
    # Made-up sentences for the test.
    df = spark.createDataFrame(
        [(1, "A meta-analysis of Blood  pressure and blood pressure; analysis_x analysis.")], "record_id long, text string"
    )
    got = {r.category: r.hits for r in lexicon.lexicon_scores(df, lex).collect()}
    # Cleaning turns '_' into a space, so 'analysis' hits three times (inside meta-analysis, before
    # '_x' and alone); 'a' adds meta-analysis once and the single-spaced 'blood pressure' once.
    assert got == {"a": 5, "b": 3}


def test_code_features_worked_by_hand(spark):
    from corpusmill.operators import code

    cases = {
        # 28 characters, 2 of 3 lines indented; ( ) : = are punctuation; def and return are 2 of 7 tokens.
        "def f(x):\n  y = x\n  return y": (3, 2 / 3, 4 / 28, 2 / 7),
        # 28 characters; one tab is no indent, two are; #!/bin/sh, if and // are 3 of 6 tokens.
        "#!/bin/sh\r\n\tif x\n\t\tgo // c\n\n": (3, 1 / 3, 5 / 28, 3 / 6),
        # A blank indented line counts as indented, but not as a line of code.
        "    \nword": (1, 1.0, 0.0, 0.0),
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    for r in code.code_features(df).collect():
        got = (r.nonblank_lines, r.indent_ratio, r.punct_ratio, r.keyword_ratio)
        assert got == pytest.approx(cases[r.text]), r.text


def test_code_gate_reasons(spark):
    from corpusmill.operators import code

    cases = {
        None: "empty", "": "empty", "a;\n  b;": "too_few_lines", "a b\nc d\ne f": "no_code_prefix", "f(\n\tx\n)": "no_code_prefix",
        "def f(x):\n  y = x\n  return y": "low_code_score", "{\n  if (x) {\n    return;\n  }\n  }": None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r.text: r for r in code.code_gate(df).collect()}
    assert {t: r.reason for t, r in got.items()} == cases and all(r.passed == (r.reason is None) for r in got.values())
    assert round(got["def f(x):\n  y = x\n  return y"].score, 4) == 0.4143 and got[""].score is None


def test_language_gate_policies(spark):
    df = spark.createDataFrame([("en", 0.95), ("en", 0.5), ("fr", 0.9), ("fr", 0.5), (None, None)], "language string, probability double")
    lenient = [r[0] for r in df.select(gates.language_verdict(F.col("language"), F.col("probability"), "en", "lenient")).collect()]
    strict = [r[0] for r in df.select(gates.language_verdict(F.col("language"), F.col("probability"), "en", "strict")).collect()]
    assert lenient == [None, None, None, "wrong_language", "unknown_language"]
    assert strict == [None, "wrong_language", "wrong_language", "wrong_language", "unknown_language"]


def made_up_words(n):
    """Words that occur in no text: they only make a list long."""
    return [f"zq{k:x}{tail}" for k in range(n) for tail in ("", "-x", " y")]


@pytest.mark.parametrize("scale", SCALES)
def test_long_blocklist_counts_as_a_short_one(spark, scale):
    docs = ig.raw_docs(spark, data_dir(scale))
    given = [r["word"] for r in brute.table(data_dir(scale), "blocked_words")]
    rx = brute.blocklist_regex(given)
    long = gates.load_blocklist(spark.createDataFrame([(w,) for w in given + made_up_words(3000)], "word string"))
    got = Counter((r.record_id, r.hits) for r in docs.select("record_id", gates.profanity_hits(long).alias("hits")).collect())
    assert got == Counter((r["record_id"], len(rx.findall(r["text"] or ""))) for r in brute.table(data_dir(scale), "raw_docs"))


def test_blocked_words_ignore_case_in_lists_of_any_length(spark):
    entries = ["foo", "bar", "baz", "foo-bar", "x y", "Qux", "ÉTÉ", "sas", "ſa-x", "µm", "οδος", "a+b", "+"]
    texts = [
        "foo-bar foo bar", "FOO-BAR-baz", "x y foo", "x  y", None, "", "qux_foo qux", "été Été foo-barbaz",
        "foo-bar foo bar", "ſaſ SAS sa-x ſA-X sa", "μm µM ΜM", "ΟΔΟΣ οδοσ", "a+b + A+B ++"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    want = {i: n for i, n in enumerate([3, 2, 2, 0, 0, 0, 1, 3, 3, 4, 3, 2, 5])}
    rx = brute.blocklist_regex(entries)
    assert all(len(rx.findall(texts[i] or "")) == want[i] for i in range(9))
    for more in (0, 3000):
        words = gates.load_blocklist(spark.createDataFrame([(w,) for w in entries + made_up_words(more)], "word string"))
        assert {r.id: r.hits for r in df.select("id", gates.profanity_hits(words).alias("hits")).collect()} == want


def test_terms_of_long_lexicons(spark):
    from corpusmill.operators import lexicon

    terms = [
        ("a", "analysis"), ("b", "analysis"), ("a", "blood pressure"), ("a", "meta-analysis"), ("b", "blood"), ("c", "pressure drop"),
        ("c", "a b a"), ("b", "a"), ("c", "x,y"), ("a", "blood press"), ("b", "-x")]
    # Made-up sentences for the test.
    texts = [
        "A meta-analysis of Blood  pressure and blood pressure; analysis_x analysis.", "A meta-analysis of Blood  pressure and blood pressure; analysis_x analysis.",
        "Nothing here.", None, "blood pressure drop, a b a b a b a", "x,y -x --x a-x"]
    df = spark.createDataFrame(list(enumerate(texts)), "record_id int, text string")
    want = Counter((i, c, n) for i, t in enumerate(texts) for c, n in brute.lexicon_hits(t, terms).items())
    assert want[0, "a", 5] and want[4, "c", 3]
    for more in ([], [("d", w) for w in made_up_words(1000)]):
        listed = lexicon.load_lexicon(spark.createDataFrame(terms + more, "category string, term string"))
        got = Counter((r.record_id, r.category, r.hits) for r in lexicon.lexicon_scores(df, listed).collect())
        assert got == want
    signals = {r.record_id: (r.word_count, r.total_medical_terms, r.category_score) for r in lexicon.lexicon_signals(df, listed).collect()}
    assert signals[0] == signals[1] == (11, 11, 2) and signals[2] == (2, 0, 0) and signals[3] == (0, 0, 0)


def test_content_gate_tries_its_patterns_on_few_texts_and_misses_none(spark):
    # Made-up numbers, addresses and words.
    texts = ["call 555-123-4567 now", "id 123-45-6789", "id 123\u00a045\u00a06789", "٣٣٣-٣٣٣-٣٣٣٣", "mail a@b.co", "badİng", "a BADING b", "xbading", "b\u0131d", "ſour", "All Rights Reserved", "plain", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    words = ("bading", "bid", "sour")
    wanted = F.struct(gates.has_copyright(), gates.pii_hits(), gates.profanity_hits(words), gates.density(gates.pii_hits()))
    got = F.struct("copyright_hit", "pii_hits", "prof_hits", "pii_density_raw")
    found = gates.content_signals(rows, words).select("text", got.alias("got"), wanted.alias("wanted")).collect()
    assert len(found) == len(texts) and all(tuple(r.got) == tuple(r.wanted) for r in found)
    looks = {r.text: r.look for r in rows.select("text", gates.first_look(F.coalesce("text", F.lit("")), words).alias("look")).collect()}
    assert not any((looks["plain"].copyright, looks["plain"].pii, looks["plain"].blocked)) and looks["a BADING b"].blocked
    skipped = gates.content_signals(rows, words, applies=F.col("n") < 0)
    assert skipped.where("copyright_hit OR pii_hits + prof_hits > 0 OR content_reason IS NOT NULL").count() == 0
