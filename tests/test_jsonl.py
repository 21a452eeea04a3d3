"""Curated-line scans, snapshot choice and the exact split, against plain-Python statements."""

import hashlib
import json
import math
from collections import Counter

import pytest

import brute
from compare import data_dir
from corpusmill.plans import export as ex
from corpusmill.sources import jsonl

SOURCES = ("med_abstracts", "web_crawl", "code_repos", "encyclopedia")


def tolerant_reference(lines):
    out = {}
    for r in lines:
        t = r["line"].strip()
        if not t:
            continue
        try:
            v = json.loads(t)
        except ValueError:
            continue
        if isinstance(v, dict) and isinstance(v.get("text"), str):
            out[r["line_id"]] = (r["file_name"], v["text"], "meta" in v)
    return out


def latest_reference(lines):
    files = {}
    for r in lines:
        files[r["file_name"]] = max(files.get(r["file_name"], r["written_at"]), r["written_at"])
    best = {}
    for f, t in files.items():
        src = next((s for s in SOURCES if f.startswith(s + "_")), None)
        if src is None or f.rsplit(".", 1)[0].endswith("_progress"):
            continue
        if src not in best or (t, f) > best[src]:
            best[src] = (t, f)
    return {s: f for s, (t, f) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tolerant_scan(spark, scale):
    d = data_dir(scale)
    want = tolerant_reference(brute.table(d, "export_lines"))
    got = {r.line_id: (r.file_name, r.text, r.meta_json is not None) for r in ex.scan_jsonl_tolerant(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_snapshot_and_inventory(spark, scale):
    d = data_dir(scale)
    lines = brute.table(d, "export_lines")
    latest = latest_reference(lines)
    got = Counter((r.source, r.file_name, r.line_id) for r in ex.scan_latest_snapshot(spark, d).collect())
    want = Counter((s, r["file_name"], r["line_id"]) for r in lines for s, f in latest.items() if r["file_name"] == f)
    assert got == want
    usable = Counter(f for f, _, _ in tolerant_reference(lines).values())
    inv = {r.file_name: r for r in ex.snapshot_inventory(spark, d).collect()}
    assert set(inv) == {r["file_name"] for r in lines}
    for f, r in inv.items():
        mine = [x for x in lines if x["file_name"] == f]
        blank = sum(1 for x in mine if not x["line"].strip())
        assert (r.lines, r.blank, r.usable, r.malformed) == (len(mine), blank, usable[f], len(mine) - blank - usable[f])
        assert r.is_latest == (latest.get(r.source) == f)


def test_split_is_exact_and_reproducible(spark, sf001):
    lines = brute.table(sf001, "export_lines")
    latest = set(latest_reference(lines).values())
    rows = {k: v for k, v in tolerant_reference(lines).items() if v[0] in latest}
    per_src = {}
    for line_id, (f, _, _) in rows.items():
        src = next(s for s in SOURCES if f.startswith(s + "_"))
        per_src.setdefault(src, []).append(line_id)
    want = {}
    for src, ids in per_src.items():
        ids.sort(key=lambda i: (hashlib.sha256(f"42:split:{i}".encode()).hexdigest(), i))
        n_train = math.floor(0.9 * len(ids) + 1e-9)
        for pos, i in enumerate(ids):
            want[i] = (src, "train" if pos < n_train else "validation")
    got = {r.line_id: (r.source, r.split) for r in ex.split_train_validation(spark, sf001).collect()}
    assert got == want


def test_split_counts_small(spark):
    from corpusmill.operators.ordering import split_train_validation

    for n, n_train in ((1, 0), (10, 9), (15, 13)):
        df = spark.createDataFrame([("s", i) for i in range(n)], "source string, line_id long")
        assert split_train_validation(df).where("split = 'train'").count() == n_train


def test_strict_scan_fails_on_malformed_line(spark):
    # Made-up curated lines for the test.
    rows = [(1, "a_1.jsonl", '{"text": "ok", "meta": {}}'), (2, "a_1.jsonl", "  "), (3, "a_1.jsonl", '{"text": 5}'),
            (4, "a_1.jsonl", '{"meta": {"k": 1}}'), (5, "a_1_progress.json", "not json")]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line string").withColumn("written_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    got = sorted(tuple(r) for r in jsonl.scan_strict(df).collect())
    assert got == [(1, "a_1.jsonl", "ok", True), (3, "a_1.jsonl", "5", False), (4, "a_1.jsonl", "", True)]
    bad = df.union(spark.createDataFrame([(6, "a_1.jsonl", '{"text": "cut')], "line_id long, file_name string, line string").withColumn(
        "written_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp()))
    with pytest.raises(Exception, match="malformed JSON line 6 in a_1.jsonl"):
        jsonl.scan_strict(bad).collect()


def curated(spark, lines):
    """Made-up curated lines: (file name, line), numbered in order."""
    rows = [(k, name, line) for k, (name, line) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_only_one_complete_object_per_line_is_read(spark):
    lines = [
        '{"text": "a"} trailing', '{"text": "a"} {"text": "b"}', '{"text": "a"}, {"text": "b"}', '{"text": "a"}] [{"text": "b"}', '{"text": "a"}, 1] [2',
        '[{"text": "a"}]', '{"text": "a", "text": "b"}', '{"text": "] [", "meta": {"k": 1, "k": 2}}', '{"text": "c", "meta": "x"}', "\u3000 ", '{"text": null}']
    got = {r.line_id: (r.text, r.meta_json and json.loads(r.meta_json)) for r in jsonl.scan_tolerant(curated(spark, [("a_1.jsonl", t) for t in lines])).collect()}
    assert got == {6: ("b", None), 7: ("] [", {"k": 2}), 8: ("c", "x")}


def test_very_long_texts_survive(spark, tmp_path):
    from corpusmill.plans import ingest as ig

    size = 25_000_000
    long = spark.range(1).selectExpr("'s' AS dataset", f"repeat('x', {size}) AS text", "named_struct('record_id', id) AS meta")
    line = long.selectExpr("0L AS line_id", "'a_1.jsonl' AS file_name", "concat('{\"text\": \"', text, '\"}') AS line")
    assert jsonl.scan_tolerant(line).selectExpr("length(text)").collect() == [(size,)]
    ig.write_jsonl(long, str(tmp_path / "out"), "r1")
    assert ig.read_jsonl(spark, str(tmp_path / "out")).selectExpr("length(text)").collect() == [(size,)]


def test_a_malformed_file_fails_alone(spark):
    lines = [("a_1.jsonl", '{"text": "ok", "meta": {}}'), ("a_1.jsonl", "cut"), ("a_1.jsonl", "cut again"), ("b_1.jsonl", '{"text": 5}'), ("b_1.jsonl", " "),
             ("b_1.jsonl", '{"meta": {"k": 1}}'), ("b_1_progress.json", "not json")]
    got = sorted(tuple(r) for r in jsonl.scan_strict_by_file(curated(spark, lines)).collect())
    assert got == [(1, "a_1.jsonl", True, None, None), (3, "b_1.jsonl", False, "5", False), (5, "b_1.jsonl", False, "", True)]


def test_strict_query_covers_every_data_file(spark, sf001):
    names = {r["file_name"] for r in brute.table(sf001, "export_lines") if r["file_name"].endswith(".jsonl") and r["line"].strip()}
    got = ex.scan_jsonl_strict(spark, sf001).select("file_name", "failed").distinct().collect()
    assert {r.file_name for r in got} == names and len(got) == len(names)
