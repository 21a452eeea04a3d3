"""The ingest job over a stream of raw records, resumable without loss or duplication.

Each micro-batch runs the same verdict and size cap as the batch job, with two
pieces of durable state written next to the output, one folder per batch id:

- ``state/seen``: (dataset, text hash) of every subset-filtered row of the
  batch, accepted or not, so copies in later batches are duplicates;
- ``state/blocks``: bytes per (dataset, block) of accepted rows, so the size
  cap counts bytes already numbered in earlier batches;
- ``state/verdicts``: the batch's verdicts, written once and read by the
  other outputs of the batch.

A batch reads only the state of lower batch ids and overwrites its own
folders, so a batch replayed after a restart produces the same files once.
Progress is Spark's checkpoint: the offsets of each committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.config import DEFAULT_EXPORT, validate_sources
from corpusmill.operators.ordering import limit_by_size
from corpusmill.operators.verdict import GateInputs, judge
from corpusmill.plans.ingest import _meta_struct, caps, curated_rows, read_jsonl
from corpusmill.session import materialize
from corpusmill.sources.sinks import path_exists
from corpusmill.sources.tables import RAW_DOCS


def _prior(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    df = spark.read.schema(schema + ", batch bigint").parquet(path)
    return df.where(F.col("batch") < batch_id).drop("batch")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, sources, inputs: GateInputs) -> None:
    spark = batch.sparkSession
    seen_dir = os.path.join(out_dir, "state", "seen")
    blocks_dir = os.path.join(out_dir, "state", "blocks")
    prior_seen = _prior(spark, seen_dir, batch_id, "dataset string, text_sha256 string")
    prior_blocks = _prior(spark, blocks_dir, batch_id, "dataset string, block bigint, bytes bigint, rows bigint")
    batch_dir = f"batch={batch_id}"
    # The verdicts are written once per batch and read back, so the outputs below
    # do not each recompute the gates and the language scoring.
    verdict_dir = os.path.join(out_dir, "state", "verdicts", batch_dir)
    judge(batch, sources, inputs, prior_seen=prior_seen).drop("meta").write.mode("overwrite").parquet(verdict_dir)
    judged = spark.read.parquet(verdict_dir)
    # Rows not labelled duplicates are the first copies of texts no earlier batch held, one per
    # (dataset, hash): the seen table gains one row per new text and needs no distinct.
    firsts = judged.where(F.col("failed_check") != "duplicates").select("dataset", "text_sha256")
    firsts.write.mode("overwrite").parquet(os.path.join(seen_dir, batch_dir))
    curated = materialize(curated_rows(judged), os.path.join(out_dir, "state", "curated", batch_dir))
    prior_rows = None
    if prior_blocks is not None:
        prior_rows = prior_blocks.groupBy("dataset").agg(F.sum("rows").alias("rows"))
    kept = limit_by_size(
        curated, caps(sources), block_rows=DEFAULT_EXPORT.block_rows, prior_rows=prior_rows,
        prior_blocks=prior_blocks.select("dataset", "block", "bytes") if prior_blocks is not None else None,
    )
    # Block totals of this batch's accepted rows (before the cap), for later batches.
    numbered = limit_by_size(
        curated, {s.name: float("inf") for s in sources}, block_rows=DEFAULT_EXPORT.block_rows, prior_rows=prior_rows,
        prior_blocks=None,
    )
    numbered.groupBy("dataset", "block").agg(F.sum("size_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")).write.mode(
        "overwrite"
    ).parquet(os.path.join(blocks_dir, batch_dir))
    rows = kept.select("dataset", "record_id", "text", _meta_struct().alias("meta"), "metadata")
    rows.write.mode("overwrite").partitionBy("dataset").option("compression", "none").json(os.path.join(out_dir, "corpus", batch_dir))


def run_ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, sources, inputs: GateInputs,
                      files_per_batch: int = 1) -> None:
    """Process every file now in ``landing_dir`` in record order, then stop; rerun to resume."""
    sources = validate_sources(sources)
    stream = spark.readStream.schema(RAW_DOCS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    q = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_dir, sources, inputs))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written corpus of all batches, in the columns of the batch job's output."""
    back = read_jsonl(spark, os.path.join(out_dir, "corpus"))
    return back.select(
        "record_id", "dataset", "text",
        F.col("meta.domain").alias("domain"), F.col("meta.length").alias("length"),
        F.col("meta.pii_density").alias("pii_density"), F.col("meta.profanity_density").alias("profanity_density"),
        F.col("meta.language").alias("language"),
    )
