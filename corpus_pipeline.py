"""From raw documents to encoded training text: each stage takes what the one before it kept.

``run`` writes every stage's result to shared storage before the next one
reads it, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm import bpe, language_id, mixing, quality, simhash
from corpusmill.llm.common import read, saved, with_order


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the classifier, trained on the labelled ones, finds bad."""
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels), "_quality")
    return scored.where(F.col("_quality") >= quality.REJECTED_BELOW).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in none of the languages that labelled documents are in; without labels, all stay."""
    model = language_id.fit_language(docs, docs.select("doc_id", F.col("lang").alias("label")))
    return language_id.in_known_language(docs, model)


def one_per_near_duplicate_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose SimHashes over three words differ in two bits at most."""
    return simhash.one_per_group(docs, shingle=3, distance=2)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and leaves out documents until sources meet their weights, in training order."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document; ``position`` rises in training order."""
    tokens = bpe.with_tokens(with_order(docs, "position").select("position", "doc_id", "source", "text"), bpe.vocabulary())
    return tokens.select("position", "doc_id", "source", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_per_near_duplicate_group),
    ("source mixing", mixed_by_source),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "pipeline")
    return docs
