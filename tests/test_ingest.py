"""The whole ingest job: every row is written or kept with a reason, and written text is normalized."""

import glob
import json
import os
from collections import Counter

import brute
from compare import data_dir
from corpusmill.config import DEFAULT_SOURCES
from corpusmill.plans import ingest as ig
from corpusmill.session import new_work_dir
from test_text_rules import normalize


def test_run_curation_accounts_for_every_row(spark, sf001):
    out = new_work_dir(spark, "ingest-test")
    res = ig.run_curation(spark, ig.raw_docs(spark, sf001), DEFAULT_SOURCES, ig.gate_inputs(spark, sf001), out)
    raw = [r for r in brute.table(sf001, "raw_docs") if r["dataset"] in {s.name for s in DEFAULT_SOURCES}]
    written = ig.curated_output(spark, res["corpus"]).collect()
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert all(r.failed_check and r.reason for r in rejected)
    # Nothing is capped at this scale, so written and rejected rows together are the input.
    assert Counter((r.record_id, r.dataset) for r in written) + Counter((r.record_id, r.dataset) for r in rejected) == Counter(
        (r["record_id"], r["dataset"]) for r in raw
    )
    by_id = {r["record_id"]: r for r in raw}
    for w in written:
        t = by_id[w.record_id]["text"]
        want = normalize(t.replace("\x00", "")) if w.dataset == "code_repos" else normalize(t)
        assert w.text == want
        assert w.length == len(t)
    with open(os.path.join(out, "summary.json").replace("file:", "", 1), encoding="utf-8") as fh:
        summary = {s["dataset"]: s for s in json.load(fh)["sources"]}
    counts = Counter(w.dataset for w in written)
    assert {k: v["accepted_rows"] for k, v in summary.items()} == dict(counts)
    files = glob.glob(os.path.join(res["corpus"].replace("file:", "", 1), "dataset=*", "run_id=*", "*.json"))
    assert files


def test_quality_funnel_counts_every_row(spark, sf001):
    funnel = ig.quality_funnel(spark, sf001).collect()
    raw = Counter(r["dataset"] for r in brute.table(sf001, "raw_docs"))
    got = Counter()
    for r in funnel:
        got[r.dataset] += r.rows
    assert got == raw


def test_verdict_treats_texts_seen_earlier_as_duplicates(spark, sf001):
    """Copies of a text listed as seen in an earlier increment are all duplicates; other first copies are unchanged."""
    from pyspark.sql import functions as F

    from corpusmill.operators.verdict import judge

    inputs = ig.gate_inputs(spark, sf001)
    raw = ig.raw_docs(spark, sf001)
    alone = judge(raw, DEFAULT_SOURCES, inputs).select("record_id", "dataset", "text_sha256", "failed_check").cache()
    firsts = [r for r in alone.where(F.col("failed_check") != "duplicates").orderBy("record_id").collect()]
    # Every third first copy counts as seen before; the seen list repeats keys and names an absent one.
    seen_rows = [(r.dataset, r.text_sha256) for r in firsts[::3]]
    seen = spark.createDataFrame(seen_rows + seen_rows[:5] + [("web_crawl", "0" * 64)], "dataset string, text_sha256 string")
    got = judge(raw, DEFAULT_SOURCES, inputs, prior_seen=seen).select("record_id", "dataset", "text_sha256", "failed_check")
    marked = set(seen_rows)
    want = Counter(
        (r.record_id, r.dataset, "duplicates" if (r.dataset, r.text_sha256) in marked else r.failed_check)
        for r in alone.collect()
    )
    assert Counter((r.record_id, r.dataset, r.failed_check) for r in got.collect()) == want
    alone.unpersist()


def test_strict_settings_only_reject_more(spark):
    d = data_dir("odd")
    got = ig.compare_quality_settings(spark, d).collect()
    judged = Counter((r.record_id, r.dataset, r.reason) for r in ig.quality_verdict(spark, d).collect())
    assert Counter((r.record_id, r.dataset, r.current_reason) for r in got) == judged
    allowed = {r.record_id for r in ig.gate_license(spark, d).where("passed").collect()}
    for r in got:
        assert r.changed == (r.current_reason != r.strict_reason)
        early = r.current_reason in ("duplicate", "too_short")
        if r.dataset == "code_repos" and not early:
            assert r.strict_reason == (r.current_reason if r.record_id in allowed else "license")
        elif early or r.dataset == "med_abstracts":
            assert not r.changed
        elif r.changed:
            assert (r.current_reason, r.strict_reason) == ("accepted", "wrong_language")
    assert {r.strict_reason for r in got if r.changed} == {"license", "wrong_language"}


def test_accepted_records_are_picked_from_written_verdicts(spark, sf0001):
    """Picking accepted records does not run the checks again."""
    plan = ig.quality_metadata(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan.lower() and "rlike" not in plan.lower()
