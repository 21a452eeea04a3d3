"""Written outputs: JSONL round trip, shard files, index files and manifest checksums."""

import glob
import hashlib
import os
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from corpusmill.operators import layout as lay
from corpusmill.plans import export as ex
from corpusmill.plans import ingest as ig
from corpusmill.session import new_work_dir
from corpusmill.sources import sinks

ESCAPED_NON_ASCII = re.compile(r"\\u(00[89a-fA-F][0-9a-fA-F]|0[1-9a-fA-F][0-9a-fA-F]{2}|[1-9a-fA-F][0-9a-fA-F]{3})")


def local(path: str) -> str:
    return path.replace("file:", "", 1)


def test_jsonl_round_trip_keeps_text_and_non_ascii(spark, sf001):
    got = Counter(tuple(r) for r in ig.sink_jsonl(spark, sf001).collect())
    want = Counter((r["dataset"], r["text"], r["record_id"]) for r in brute.table(sf001, "raw_docs") if r["text"] is not None)
    assert got == want


def test_jsonl_files_have_no_escaped_non_ascii(spark, sf001):
    out = new_work_dir(spark, "jsonl-test")
    raw = ig.raw_docs(spark, sf001).where(F.col("text").isNotNull())
    ig.write_jsonl(raw.select("dataset", "text", F.struct("record_id").alias("meta")), out, "20260101_000000")
    files = glob.glob(os.path.join(local(out), "dataset=*", "run_id=20260101_000000", "*.json"))
    assert files
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert not ESCAPED_NON_ASCII.search(text)
    assert any(ord(ch) > 127 for ch in text)


def test_shards_index_and_manifest(spark, sf001):
    enc = ex.encoded_docs(spark, sf001)
    placed = lay.layout(enc)
    rows = placed.join(enc.select("doc_id", "text", "tokens"), "doc_id")
    out = new_work_dir(spark, "shards-test")
    paths = ex.write_export_files(spark, rows, out, 42)
    expected = {(r.source, r.bucket, r.shard, r.idx): r.doc_id for r in placed.collect()}
    texts = {r.doc_id: (r.text, list(r.tokens)) for r in enc.collect()}
    files = glob.glob(os.path.join(local(paths["shards"]), "source=*", "bucket=*", "shard=*", "*.parquet"))
    keys = [re.search(r"source=([^/]+)/bucket=(\d+)/shard=(\d+)/", f).groups() for f in files]
    assert len(keys) == len(set(keys)), "one file per shard"
    seen = 0
    for f, (src, b, s) in zip(files, keys):
        t = pq.ParquetFile(f).read().to_pylist()
        assert set(t[0]) == {"text", "tokens", "meta"}
        for idx, row in enumerate(t):
            doc = expected[(src, int(b), int(s), idx)]
            assert (row["text"], row["tokens"], row["meta"]["token_count"]) == (texts[doc][0], texts[doc][1], len(texts[doc][1]))
            seen += 1
    assert seen == len(expected)
    index = sinks.read_index(spark, paths["index"]).collect()
    assert len(index) == len(expected)
    for r in index:
        text, toks = texts[expected[(r.source, r.bucket, r.shard, r.idx)]]
        assert (r.length, r.token_sum, r.sha256) == (len(toks), sum(toks), hashlib.sha256(text.encode()).hexdigest())
    manifest = spark.read.schema(ex.MANIFEST_SCHEMA).json(paths["manifest"]).collect()
    assert len(manifest) == len(files)
    for m in manifest:
        with open(local(m.file), "rb") as fh:
            assert m.file_sha256 == hashlib.sha256(fh.read()).hexdigest()
        assert m.num_records == pq.read_metadata(local(m.file)).num_rows
        assert m.shard_id == f"shard_b{m.bucket}_s{re.search(r'shard=(\d+)/', m.file).group(1)}" and m.seed == 42


def test_small_files_through_the_hadoop_file_system(spark):
    """A path with a scheme is written and read through Hadoop; a plain path with file calls."""
    work = local(new_work_dir(spark, "small-files"))
    text = "{\"a\": \"é ✓\"}\nsecond line\n"
    uri = "file://" + os.path.join(work, "nested", "model.json")
    sinks.write_text_file(spark, uri, text)
    with open(os.path.join(work, "nested", "model.json"), encoding="utf-8") as fh:
        assert fh.read() == text
    assert sinks.read_text_file(spark, uri) == text
    plain = os.path.join(work, "plain", "summary.json")
    sinks.write_text_file(spark, plain, text)
    assert sinks.read_text_file(spark, plain) == text
    assert sinks.path_exists(spark, uri) and sinks.path_exists(spark, plain)
    assert not sinks.path_exists(spark, "file://" + os.path.join(work, "absent"))
    assert not sinks.path_exists(spark, os.path.join(work, "absent"))


def test_mixture_plan_is_one_json_document(spark, tmp_path):
    import json

    from corpusmill.sources import sinks

    mix = spark.createDataFrame([("p1", "a", 0.5, ["x"]), ("p1", "b", 0.5, []), ("p2", "a", 1.0, ["x"])], "phase string, source string, weight double, shards array<string>")
    sinks.write_mixture_plan(mix, str(tmp_path / "plan"))
    assert json.loads(sinks.read_text_file(spark, str(tmp_path / "plan"))) == {
        "p1": [{"source": "a", "weight": 0.5, "shards": ["x"]}, {"source": "b", "weight": 0.5, "shards": []}], "p2": [{"source": "a", "weight": 1.0, "shards": ["x"]}]}


def test_configured_sources_get_tokenizers(spark, tmp_path):
    """A source outside the standard ones is trained on its own lines; the others need no file."""
    from corpusmill.plans import export as ex

    # Made-up curated lines of one source.
    lines = spark.range(40).selectExpr(
        "id AS line_id", "'news_20260101_000000.jsonl' AS file_name", "concat('{\"text\": \"market news again and again ', id, '\"}') AS line", "timestamp'2026-01-01' AS written_at")
    merges = ex.fit_tokenizers(spark, lines, str(tmp_path / "news"), vocab_sizes={"news": 300})
    assert {r.source for r in merges.select("source").distinct().collect()} == {"news"} and merges.count() > 10
