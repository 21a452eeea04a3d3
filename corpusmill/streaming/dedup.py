"""Exact dedup of a raw-record stream, remembering every text seen.

``dropDuplicates`` on (dataset, text hash) without a watermark keeps every key
in the state store, so a text is never forgotten; the checkpoint carries that
state across restarts.  Within one micro-batch the surviving copy is
arbitrary; across batches the earlier batch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.text import sha256_hex
from corpusmill.sources.tables import RAW_DOCS


def dedup_stream(stream: DataFrame) -> DataFrame:
    """(dataset, text_sha256, text) with one row per distinct pair; null text counts as empty."""
    rows = stream.select("dataset", sha256_hex("text").alias("text_sha256"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.dropDuplicates(["dataset", "text_sha256"])


def run_dedup_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Process every file now in ``landing_dir`` (in batches), then stop; rerun to pick up new files."""
    stream = spark.readStream.schema(RAW_DOCS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    q = (
        dedup_stream(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )
    q.awaitTermination()
