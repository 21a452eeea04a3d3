"""Declared input schemas fail the job on a missing or mistyped column."""

import os

import pytest
from pyspark.sql import functions as F

from corpusmill.plans import ingest as ig
from corpusmill.session import new_work_dir
from corpusmill.sources.tables import SchemaMismatch, read_table


def test_scan_rejects_wrong_schema(spark, sf001):
    raw = read_table(spark, sf001, "raw_docs")
    for name, bad in {
        "missing": raw.drop("metadata"),
        "retyped": raw.withColumn("record_id", F.col("record_id").cast("string")),
    }.items():
        folder = new_work_dir(spark, f"schema-{name}")
        bad.write.parquet(os.path.join(folder, "raw_docs.parquet"))
        with pytest.raises(SchemaMismatch):
            ig.scan_corpus(spark, folder)


def test_scan_keeps_values(spark, sf001):
    got = ig.scan_corpus(spark, sf001)
    assert got.columns == ["record_id", "dataset", "text", "subset", "license", "fetched_at"]
    assert got.count() == spark.read.parquet(os.path.join(sf001, "raw_docs.parquet")).count()
