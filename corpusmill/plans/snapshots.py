"""Jobs over all recorded snapshots of curated text: merging them, resuming, auditing, and exporting them night by night."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.config import DEFAULT_EXPORT, ExportSpec
from corpusmill.functions.text import collapse_whitespace, sha256_hex, utf8_bytes
from corpusmill.operators import bpe, reports
from corpusmill.plans import export as ex
from corpusmill.plans import tokenizer_store
from corpusmill.session import materialize, new_work_dir
from corpusmill.sources import jsonl, sinks
from corpusmill.sources.tables import read_table


def _data_files(lines: DataFrame, sources: tuple[str, ...] = ex.SOURCE_NAMES) -> DataFrame:
    """``file_name``, ``source`` and ``last_written`` of every curated file that belongs to a source."""
    return jsonl.file_table(lines, sources).where(F.col("source").isNotNull() & ~jsonl.is_progress_file()).select("file_name", "source", "last_written")


# ---------------------------------------------------------------- merging snapshots

def merged_snapshots(lines: DataFrame, sources: tuple[str, ...] = ex.SOURCE_NAMES) -> DataFrame:
    """Every text of each source once, over all its files, with the newest copy's ``meta_json`` and where it was found.

    Copies are added up per file before texts are shuffled by their hash.
    """
    rows = jsonl.scan_tolerant(lines).join(_data_files(lines, sources), "file_name").withColumn("text_sha256", sha256_hex("text"))
    per_file = rows.groupBy("source", "text_sha256", "last_written", "file_name").agg(
        F.count("*").alias("copies"), F.first("text").alias("text"), F.max_by("meta_json", "line_id").alias("meta_json"))
    file = F.struct("last_written", "file_name")
    merged = per_file.groupBy("source", "text_sha256").agg(
        F.first("text").alias("text"), F.sum("copies").alias("copies"), F.count("*").alias("files"),
        F.min(file)["file_name"].alias("first_file"), F.max(file)["file_name"].alias("last_file"), F.max_by("meta_json", file).alias("meta_json"))
    return merged


def _string_member(json: str, member: str) -> Column:
    """A member of a JSON object if it is a string, else null."""
    value = f"variant_get(try_parse_json({json}), '$.{member}')"
    return F.when(F.expr(f"schema_of_variant({value})") == "STRING", F.expr(f"cast({value} as string)"))


def merge_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All curated runs of each source as one corpus without repeated texts, also written as JSONL per source."""
    out = new_work_dir(spark, "merged")
    merged = materialize(merged_snapshots(ex.export_lines(spark, tables_dir)), os.path.join(out, "texts"))
    # The metadata is put into the line as it was written, so no member of it is lost.
    line = F.concat(F.regexp_replace(F.to_json(F.struct("text")), r"\}$", ""), F.lit(',"meta":'), F.coalesce("meta_json", F.lit("{}")), F.lit("}"))
    merged.select("source", line.alias("value")).write.partitionBy("source").text(os.path.join(out, "corpus"))
    return merged.select("source", "text_sha256", "text", "copies", "files", "first_file", "last_file", _string_member("meta_json", "domain").alias("domain"))


# ---------------------------------------------------------------- changes between snapshots

def changed_texts(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Every text of a run or of the one before it, once: whether it was 'added', 'kept' or 'dropped'.

    ``runs`` has ``file_name``, ``source`` and ``run``, the place of the file in
    its source.  A text is sent to its own run and to the next one, where the
    two meet under one key; there is no join between whole snapshots.
    """
    found = jsonl.scan_tolerant(lines).join(runs, "file_name").groupBy("source", "run", sha256_hex("text").alias("text_sha256")).agg(F.first("text").alias("text"))
    seen = F.array(*(F.struct((F.col("run") + later).alias("run"), F.lit(later == 0).alias("now")) for later in (0, 1)))
    met = found.select("source", "text_sha256", "text", F.inline(seen)).groupBy("source", "run", "text_sha256").agg(
        F.max("now").alias("now"), F.count("*").alias("times"), F.first("text").alias("text"))
    change = F.when(F.col("times") == 2, "kept").when(F.col("now"), "added").otherwise("dropped")
    return met.join(runs, ["source", "run"]).select("source", "file_name", change.alias("change"), "text_sha256", F.when(F.col("times") == 1, F.col("text")).alias("text"))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each curated run added, dropped and kept against its source's previous one; the texts themselves are written."""
    lines, out = ex.export_lines(spark, tables_dir), new_work_dir(spark, "changes")
    # One row per file.
    order = Window.partitionBy("source").orderBy("last_written", "file_name")
    runs = _data_files(lines).withColumn("run", F.row_number().over(order)).withColumn("previous_file", F.lag("file_name").over(order))
    runs = materialize(runs.drop("last_written"), os.path.join(out, "runs"))
    changes = materialize(changed_texts(lines, runs.drop("previous_file")), os.path.join(out, "texts"))
    counts = changes.groupBy("file_name").agg(*(F.count_if(F.col("change") == c).alias(c) for c in ("added", "kept", "dropped")))
    found = runs.join(counts, "file_name", "left").fillna(0, ["added", "kept", "dropped"])
    return found.select("source", "file_name", "previous_file", (F.col("added") + F.col("kept")).alias("texts"), "added", "kept", "dropped")


# ---------------------------------------------------------------- restarting an ingest

def resume_decisions(lines: DataFrame) -> DataFrame:
    """Per progress file, whether its ingest can go on: 'resume', 'restart', 'missing' or 'new'.

    Only the last line of a progress file is its state.  The curated file that
    it names must hold at least as many lines as were recorded.
    """
    states = lines.where(F.col("file_name").endswith("_progress.json")).groupBy("file_name").agg(F.max("line_id").alias("line_id"), F.max_by("line", "line_id").alias("line"))
    parsed = jsonl.parsed_objects(states)
    kind = lambda member: F.expr(f"schema_of_variant(variant_get(_v, '$.{member}'))")
    number = F.expr("try_variant_get(_v, '$.record_count', 'double')")
    count = F.when((kind("record_count") == "BIGINT") | (kind("record_count").rlike("^(DECIMAL|DOUBLE|FLOAT)") & (number == F.floor(number))), F.expr("try_variant_get(_v, '$.record_count', 'bigint')"))
    file = F.when(kind("output_file") == "STRING", F.expr("try_variant_get(_v, '$.output_file', 'string')"))
    usable = parsed.select("file_name", file.alias("output_file"), count.alias("record_count")).where("output_file != '' AND record_count > 0")
    found = lines.groupBy(F.col("file_name").alias("output_file")).agg(F.count("*").alias("found"))
    known = usable.join(found, "output_file", "left").withColumn("found_lines", F.coalesce("found", F.lit(0)).cast("bigint"))
    action = F.when(F.col("output_file").isNull(), "new").when(F.col("found_lines") == 0, "missing").when(F.col("found_lines") < F.col("record_count"), "restart").otherwise("resume")
    return states.select("file_name").join(known, "file_name", "left").select(
        F.col("file_name").alias("progress_file"), "output_file", "record_count", "found_lines", action.alias("action"))


def resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each interrupted ingest can be resumed or has to start over."""
    return resume_decisions(ex.export_lines(spark, tables_dir))


# ---------------------------------------------------------------- stored shards

def shard_checksums_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored shard file's bytes against the manifest entry that is valid now: damaged, missing and unrecorded files."""
    return reports.checksum_audit(read_table(spark, tables_dir, "stored_files"), read_table(spark, tables_dir, "stored_manifest"))


# ---------------------------------------------------------------- comparing tokenizers

def evaluate_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every source's tokenizer needs for the held-out texts of every source."""
    out = new_work_dir(spark, "evaluation")
    rows = materialize(ex.split_rows(ex.export_lines(spark, tables_dir)), os.path.join(out, "rows"))
    merges = tokenizer_store.fit(spark, rows.where("split = 'train'").select("source", "text"), out, DEFAULT_EXPORT.min_pair_freq, ex.VOCAB_SIZES)
    held_out = rows.where("split = 'validation'").select("source", collapse_whitespace("text").alias("text"))
    return tokenizer_comparison(held_out, merges, ex.SOURCE_NAMES)


def tokenizer_comparison(texts: DataFrame, merges: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """One row per pair of a tokenizer and a source of ``texts``; each distinct piece of text is encoded once per tokenizer."""
    spark = texts.sparkSession
    sizes = texts.groupBy("source").agg(F.count("*").alias("docs"), F.sum(utf8_bytes("text")).alias("bytes")).withColumnRenamed("source", "text_source")
    pieces = bpe.pretoken_counts(texts).groupBy("piece").agg(F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts"))
    tokens = bpe.token_totals(pieces, bpe.collect_models(merges), sources).groupBy("tokenizer_source", "text_source").agg(F.sum("tokens").alias("tokens"))
    pairs = spark.createDataFrame([(a, b) for a in sources for b in sources], "tokenizer_source string, text_source string")
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    found = pairs.join(sizes, "text_source", "left").join(tokens, ["tokenizer_source", "text_source"], "left").select(
        "tokenizer_source", "text_source", total("docs").alias("docs"), total("bytes").alias("bytes"), total("tokens").alias("tokens"))
    # A few rows: one per tokenizer and text source.
    fewest = found.groupBy("text_source").agg(F.min("tokens").alias("fewest"))
    return found.join(fewest, "text_source").select(
        "tokenizer_source", "text_source", "docs", "bytes", "tokens", F.when(F.col("tokens") > 0, F.col("bytes") / F.col("tokens")).alias("bytes_per_token"),
        (F.col("tokens") == F.col("fewest")).alias("best"))


# ---------------------------------------------------------------- nightly exports

NIGHTS = "run_date date, source string, file_name string, trained boolean, tokenizer_file string, docs bigint, tokens bigint"


def replay_exports(spark: SparkSession, lines: DataFrame, out_dir: str, store: str, spec: ExportSpec = DEFAULT_EXPORT,
                   vocab_sizes: dict[str, int] = ex.VOCAB_SIZES) -> DataFrame:
    """Export each day on which a snapshot was written: every source's newest file so far, one row per day and source.

    Only files that are new on a day are read, encoded and laid out; the day's
    manifest lists their shards and the standing ones of the other sources.
    Tokenizers are kept in ``store`` and trained anew only for changed texts.
    """
    # One row per snapshot file.
    files = _data_files(lines, tuple(vocab_sizes)).withColumn("day", F.to_date("last_written")).orderBy("last_written", "file_name").collect()
    standing: dict[str, dict] = {}
    nights = []
    for day in sorted({f.day for f in files}):
        new = {f.source: f.file_name for f in files if f.day == day}
        night = os.path.join(out_dir, f"run_date={day}")
        for source in standing:
            standing[source]["trained"] = False
        rows = jsonl.scan_tolerant(lines.where(F.col("file_name").isin(list(new.values())))).withColumn("source", jsonl.source_of("file_name", tuple(vocab_sizes)))
        done = ex.export_rows(spark, rows.select("source", "line_id", "text", "meta_json"), night, store, spec, vocab_sizes, new)
        totals = {r.source: r for r in done["encoded"].groupBy("source").agg(F.count("*").alias("docs"), F.sum("token_count").alias("tokens")).collect()}
        for source, file in new.items():
            tokenizer = done["tokenizers"].get(source)
            if tokenizer:
                standing[source] = {"trained": tokenizer.new, "tokenizer": tokenizer.trained_from, "docs": totals[source].docs, "tokens": totals[source].tokens}
            else:  # no usable line, so nothing to train from
                before = standing.get(source, {"docs": None})
                standing[source] = {"trained": before["docs"] != 0, "tokenizer": before["tokenizer"] if before["docs"] == 0 else file, "docs": 0, "tokens": 0}
            standing[source] |= {"file": file, "manifest": done["manifest"]}
        nights += [(day, s, now["file"], now["trained"], now["tokenizer"], now["docs"], now["tokens"]) for s, now in standing.items()]
        listed = spark.createDataFrame([(s, now["manifest"]) for s, now in standing.items()], "source string, manifest string")
        manifests = spark.read.schema(ex.MANIFEST_SCHEMA).json(sorted({now["manifest"] for now in standing.values()}))
        written = manifests.withColumn("manifest", F.regexp_extract("_metadata.file_path", "/(run_date=[^/]+)/", 1))
        listed = listed.withColumn("manifest", F.regexp_extract("manifest", "/(run_date=[^/]+)/", 1))
        sinks.write_json_document(written.join(listed, ["source", "manifest"], "left_semi").drop("manifest"), os.path.join(night, "whole-manifest"))
    return spark.createDataFrame(nights, NIGHTS)


def nightly_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled export replayed over all recorded snapshots, with the tokenizers that each night used again or trained."""
    out = new_work_dir(spark, "nightly")
    return replay_exports(spark, ex.export_lines(spark, tables_dir), out, os.path.join(out, "tokenizers"))
