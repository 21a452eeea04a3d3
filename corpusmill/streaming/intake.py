"""Daily intake totals over a stream of raw records, with late and repeated records counted right at any time.

The stream keeps one small row of state per record: its day, its outcome and
how often it was delivered.  Spark adds a batch's deliveries up per record
before they meet that state, so a record delivered again and again in one
batch doesn't pile up in a task.  Each batch writes the records it touched to a
folder of its own, which a replay after a restart overwrites with the same
rows; no earlier batch is read.  The report takes each record's last count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.config import DEFAULT_SOURCES
from corpusmill.functions.text import char_length
from corpusmill.operators import gates
from corpusmill.sources.tables import RAW_DOCS

OUTCOMES = ("too_short", "copyright", "pii", "profanity", "passed")
DELIVERED = "dataset string, day date, record_id bigint, outcome string, chars bigint, deliveries bigint"


def deliveries(records: DataFrame, blocklist: gates.Blocklist, sources=DEFAULT_SOURCES) -> DataFrame:
    """One row per record of a stream or table: its UTC day, first failed gate, length and number of deliveries."""
    judged = gates.content_signals(gates.min_length(records, sources), blocklist)
    outcome = F.when(~F.col("passed"), "too_short").otherwise(F.coalesce("content_reason", F.lit("passed")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    rows = judged.select("dataset", day.alias("day"), "record_id", outcome.alias("outcome"), char_length("text").cast("bigint").alias("chars"))
    return rows.groupBy("dataset", "day", "record_id", "outcome", "chars").agg(F.count("*").alias("deliveries"))


def run_intake_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, blocklist: gates.Blocklist, sources=DEFAULT_SOURCES, files_per_batch: int = 1) -> None:
    """Process every file now in ``landing_dir``, then stop; rerun to go on from there."""
    stream = spark.readStream.schema(RAW_DOCS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    write = lambda batch, number: batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={number}"))
    query = (
        deliveries(stream, blocklist, sources).writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def daily_intake(delivered: DataFrame) -> DataFrame:
    """Per dataset and day: records, redeliveries, records by outcome, and characters."""
    records = delivered.groupBy("dataset", "day", "record_id", "outcome", "chars").agg(F.max("deliveries").alias("deliveries"))
    return records.groupBy("dataset", "day").agg(
        F.count("*").alias("records"), (F.sum("deliveries") - F.count("*")).alias("redelivered"),
        *(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES), F.sum("chars").alias("chars"))


def read_daily_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report over all that the stream has written so far."""
    return daily_intake(spark.read.schema(DELIVERED).parquet(out_dir))
