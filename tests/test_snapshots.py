"""Nightly exports, tokenizer comparison and onboarding on small made-up corpora."""

import datetime as dt
import json

from pyspark.sql import functions as F

from corpusmill.functions.text import collapse_whitespace
from corpusmill.plans import snapshots


def snapshot(name, day, texts, first_id):
    at = dt.datetime(2026, 1, day, 3, tzinfo=dt.timezone.utc)
    return [(first_id + k, name, json.dumps({"text": t, "meta": {}}) if t is not None else "broken", at) for k, t in enumerate(texts)]


def test_tokenizers_are_trained_only_for_changed_texts(spark, tmp_path):
    news, blog = [f"news of day {k}" for k in range(12)], [f"blog  post {k}" for k in range(12)]
    rows = [
        *snapshot("news_1.jsonl", 1, news, 0), *snapshot("blog_1.jsonl", 2, blog, 100), *snapshot("news_2.jsonl", 2, [None, *news[::-1]], 200),
        *snapshot("news_3.jsonl", 4, [*news, news[0]], 300), *snapshot("blog_2.jsonl", 5, [None], 400), *snapshot("news_3_progress.json", 9, ["x"], 500)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line string, written_at timestamp")
    sizes = {"news": 280, "blog": 280, "wiki": 280}

    def replay(name):
        found = snapshots.replay_exports(spark, lines, str(tmp_path / name), str(tmp_path / "store"), vocab_sizes=sizes).collect()
        assert all(r.tokens >= r.docs for r in found)
        return {(r.run_date.day, r.source): (r.file_name, r.trained, r.tokenizer_file, r.docs) for r in found}

    assert replay("a") == {
        (1, "news"): ("news_1.jsonl", True, "news_1.jsonl", 12),
        (2, "news"): ("news_2.jsonl", False, "news_1.jsonl", 12), (2, "blog"): ("blog_1.jsonl", True, "blog_1.jsonl", 12),
        (4, "news"): ("news_3.jsonl", True, "news_3.jsonl", 13), (4, "blog"): ("blog_1.jsonl", False, "blog_1.jsonl", 12),
        (5, "news"): ("news_3.jsonl", False, "news_3.jsonl", 13), (5, "blog"): ("blog_2.jsonl", True, "blog_2.jsonl", 0)}
    whole = spark.read.json(str(tmp_path / "a" / "run_date=2026-01-04" / "whole-manifest")).groupBy("source").agg(F.sum("num_records")).collect()
    assert sorted(map(tuple, whole)) == [("blog", 12), ("news", 13)]
    # Another run finds the blog's tokenizer where this one saved it.
    assert replay("b")[2, "blog"] == ("blog_1.jsonl", False, "blog_1.jsonl", 12)
