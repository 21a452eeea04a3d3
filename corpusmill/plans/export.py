"""Export-side jobs over a folder of input tables.

``export_lines`` holds the lines of curated JSONL files; ``encoded_docs`` holds
already-encoded documents; ``shard_manifest``, ``shard_index`` and
``mix_schedule`` describe earlier exports and the curriculum.  ``run_export``
is the whole export job: latest snapshot, tolerant read, exact 90/10 split,
tokenizer training, encoding of every row, bucketing, shuffling, packing,
shard files, index files, checksums, manifest and mixture plan.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.config import DEFAULT_EXPORT, DEFAULT_SOURCES, ExportSpec
from corpusmill.functions.text import collapse_whitespace
from corpusmill.operators import bpe, layout as lay, reports
from corpusmill.operators.ordering import split_train_validation as _split
from corpusmill.plans import tokenizer_store
from corpusmill.session import materialize, new_work_dir
from corpusmill.sources import jsonl, sinks
from corpusmill.sources.tables import read_table

VOCAB_SIZES = {s.name: s.vocab_size for s in DEFAULT_SOURCES}
SOURCE_NAMES = tuple(s.name for s in DEFAULT_SOURCES)


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the curated JSONL files with their declared schema checked."""
    return read_table(spark, tables_dir, "export_lines")


# ---------------------------------------------------------------- JSONL reading

def scan_jsonl_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated lines holding a JSON object with a string text; everything else is skipped."""
    return jsonl.scan_tolerant(export_lines(spark, tables_dir))


def scan_jsonl_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every curated data file read strictly: all its rows, or one row naming its first malformed line."""
    return jsonl.scan_strict_by_file(export_lines(spark, tables_dir))


def scan_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each source's newest curated file."""
    return jsonl.scan_latest_snapshot(export_lines(spark, tables_dir), SOURCE_NAMES)


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable, blank and malformed lines per curated file, and which file is each source's latest."""
    return jsonl.snapshot_inventory(export_lines(spark, tables_dir), SOURCE_NAMES)


def snapshot_rows(lines: DataFrame, sources=SOURCE_NAMES) -> DataFrame:
    """(source, line_id, text, meta_json) of the tolerant scan of each source's latest file."""
    # One row per source; older files are left out before their lines are parsed.
    latest = F.broadcast(jsonl.latest_files(lines, sources))
    newest = lines.join(latest, "file_name", "left_semi")
    return jsonl.scan_tolerant(newest).join(latest, "file_name", "inner").select("source", "line_id", "text", "meta_json")


def split_rows(lines: DataFrame, spec: ExportSpec = DEFAULT_EXPORT, sources=SOURCE_NAMES) -> DataFrame:
    """Rows of each source's latest snapshot with their exact train or validation split."""
    return _split(snapshot_rows(lines, sources), "source", "line_id", spec)


def split_train_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact split; train and validation texts are also written per source."""
    rows = split_rows(export_lines(spark, tables_dir))
    out = new_work_dir(spark, "split")
    rows.select("source", "split", "text").write.mode("overwrite").partitionBy("source", "split").text(out)
    return rows.select("source", "line_id", "split")


# ---------------------------------------------------------------- tokenizer

def train_texts(lines: DataFrame, spec: ExportSpec = DEFAULT_EXPORT, sources=SOURCE_NAMES) -> DataFrame:
    """Texts of each source's training split."""
    return split_rows(lines, spec, sources).where(F.col("split") == "train").select("source", "text")


def pretoken_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each pre-token in each source's training split."""
    return bpe.pretoken_counts(train_texts(export_lines(spark, tables_dir)))


def bpe_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted adjacent byte-pair counts over the pre-tokens, from which the first merge is chosen."""
    return bpe.pair_counts(bpe.pretoken_counts(train_texts(export_lines(spark, tables_dir))))


def fit_tokenizers(spark: SparkSession, lines: DataFrame, out_dir: str, spec: ExportSpec = DEFAULT_EXPORT, vocab_sizes: dict[str, int] = VOCAB_SIZES) -> DataFrame:
    """Train each source named in ``vocab_sizes``, save merges as a table and each model in the two-file form with its fingerprint."""
    return tokenizer_store.fit(spark, train_texts(lines, spec, tuple(vocab_sizes)), out_dir, spec.min_pair_freq, vocab_sizes)


def train_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered merges learned per source; the models are saved in the two-file form with fingerprints."""
    out = new_work_dir(spark, "tokenizers")
    merges = fit_tokenizers(spark, export_lines(spark, tables_dir), out)
    return merges.select("source", "rank", "left", "right")


def encode_rows(rows: DataFrame, merges: DataFrame, with_offsets: bool = False, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Collapse whitespace, then encode with each source's merges; columns in ``keep`` come along."""
    models = bpe.collect_models(merges)
    prepared = rows.withColumn("text", collapse_whitespace(F.coalesce(F.col("text"), F.lit(""))))
    enc = bpe.encode(prepared, models, keep=keep, with_offsets=with_offsets)
    return enc


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids and counts of every row of each source's latest snapshot, with that source's trained model."""
    lines = export_lines(spark, tables_dir)
    out = new_work_dir(spark, "tokenize")
    merges = fit_tokenizers(spark, lines, out)
    enc = encode_rows(snapshot_rows(lines), merges)
    return enc.select("source", "line_id", "tokens", "token_count")


def tokenize_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids with the character span each token covers in the whitespace-collapsed text.

    Spans let a reader map tokens back to text (for highlighting, alignment or
    checking a tokenizer); a character split across tokens is covered by each
    of them.
    """
    lines = export_lines(spark, tables_dir)
    out = new_work_dir(spark, "tokenize_offsets")
    merges = fit_tokenizers(spark, lines, out)
    enc = encode_rows(snapshot_rows(lines), merges, with_offsets=True)
    return enc.select("source", "line_id", "tokens", "offsets", "token_count")


def tokenizer_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, whether the tokenizer saved by the last export serves its newest snapshot or a new one has to be trained.

    The last export is made again from the snapshots that came before the
    newest ones; a source with one snapshot has no saved tokenizer yet.
    """
    lines = export_lines(spark, tables_dir)
    store = new_work_dir(spark, "registry")
    newest = jsonl.latest_files(lines, SOURCE_NAMES)
    before = lines.join(newest, "file_name", "left_anti")
    earlier = tuple(r.source for r in jsonl.latest_files(before, SOURCE_NAMES, require_all=False).collect())
    if earlier:
        tokenizer_store.current_tokenizers(spark, materialize(split_rows(before, sources=earlier), os.path.join(store, "rows")), os.path.join(store, "saved"), DEFAULT_EXPORT, VOCAB_SIZES)
    current = tokenizer_store.corpus_digests(snapshot_rows(lines), DEFAULT_EXPORT, VOCAB_SIZES)
    return tokenizer_store.decisions(current, tokenizer_store.saved_entries(spark, os.path.join(store, "saved"))).select(
        "source", "docs", "texts_digest", "settings_digest", "fingerprint", "decision")


# ---------------------------------------------------------------- layout over encoded documents

def encoded_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded documents with their declared schema checked."""
    return read_table(spark, tables_dir, "encoded_docs")


def bucket_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each encoded document's token count and length bucket."""
    return lay.bucket_by_length(encoded_docs(spark, tables_dir)).select("doc_id", "source", "token_count", "bucket")


def _bucketed(spark, tables_dir):
    return lay.bucket_by_length(encoded_docs(spark, tables_dir)).select("source", "doc_id", "token_count", "bucket")


def shuffle_in_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bucketed document's position in its bucket's seeded order."""
    return lay.shuffle_in_bucket(_bucketed(spark, tables_dir)).select("source", "bucket", "doc_id", "pos")


def pack_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bucketed document's shard under next-fit packing, before the tail fold."""
    pos = lay.shuffle_in_bucket(_bucketed(spark, tables_dir))
    return lay.pack_shards(pos, DEFAULT_EXPORT.shard_bytes, DEFAULT_EXPORT.bytes_per_token).drop("token_count")


def merge_tail_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard after a too-small last shard is folded into the one before it."""
    pos = lay.shuffle_in_bucket(_bucketed(spark, tables_dir))
    return lay.merge_tail_shard(lay.pack_shards(pos, DEFAULT_EXPORT.shard_bytes, DEFAULT_EXPORT.bytes_per_token)).drop("token_count")


def shuffle_in_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's position idx within its shard."""
    return lay.layout(encoded_docs(spark, tables_dir)).select("source", "bucket", "shard", "doc_id", "idx")


def _shard_rows(spark, tables_dir) -> DataFrame:
    enc = encoded_docs(spark, tables_dir)
    placed = lay.layout(enc)
    return placed.join(enc.select("doc_id", "text", "tokens"), "doc_id", "inner")


def write_export_files(spark: SparkSession, rows: DataFrame, out_dir: str, seed: int) -> dict:
    """Shards, index files, then the manifest (last, as the completion marker)."""
    shards_dir = os.path.join(out_dir, "shards")
    index_dir = os.path.join(out_dir, "index")
    sinks.write_shards(rows, shards_dir)
    sinks.write_index(rows, index_dir)
    manifest = sinks.shard_manifest(spark, shards_dir, seed)
    manifest_dir = os.path.join(out_dir, "manifest")
    sinks.write_json_document(manifest.orderBy("source", "bucket", "shard_id"), manifest_dir)
    return {"shards": shards_dir, "index": index_dir, "manifest": manifest_dir}


def sink_parquet_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard rows read back from the written Parquet files, one file per shard in idx order."""
    out = new_work_dir(spark, "shards")
    sinks.write_shards(_shard_rows(spark, tables_dir), out)
    return sinks.read_shards(spark, out).select("source", "bucket", "shard", "idx", "text", "token_count")


def sink_shard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index rows read back from the written tab-separated files, one per shard."""
    out = new_work_dir(spark, "index")
    sinks.write_index(_shard_rows(spark, tables_dir), out)
    return sinks.read_index(spark, out)


def shard_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of each written shard file's bytes."""
    out = new_work_dir(spark, "shards")
    sinks.write_shards(_shard_rows(spark, tables_dir), out)
    return sinks.shard_checksums(spark, out)


MANIFEST_SCHEMA = "shard_id string, file string, num_records bigint, bucket int, source string, file_sha256 string, seed bigint"


def shard_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest written after all shards: one entry per shard with its file, count and checksum."""
    out = new_work_dir(spark, "export")
    paths = write_export_files(spark, _shard_rows(spark, tables_dir), out, DEFAULT_EXPORT.seed)
    return spark.read.schema(MANIFEST_SCHEMA).json(paths["manifest"])


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens before bucketing, records after, configured buckets and shards per source."""
    enc = encoded_docs(spark, tables_dir)
    bucketed = lay.bucket_by_length(enc)
    placed = lay.layout(enc)
    return reports.export_summary(enc, bucketed, placed, len(DEFAULT_EXPORT.buckets))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens per source and length bucket, to plan bucket ranges."""
    return reports.token_length_histogram(_bucketed(spark, tables_dir))


def approx_token_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile token counts per source."""
    return reports.approx_token_quantiles(encoded_docs(spark, tables_dir))


# ---------------------------------------------------------------- manifests, mixtures and audits

def curriculum_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schedule row with its source's shard files and records; the plan is written as JSON."""
    mix = reports.curriculum_mixtures(read_table(spark, tables_dir, "mix_schedule"), read_table(spark, tables_dir, "shard_manifest"))
    out = new_work_dir(spark, "mixtures")
    sinks.write_mixture_plan(mix, out)
    return mix


def verify_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded manifests audited against the index rows found: missing, short, extra and unlisted files."""
    return reports.verify_outputs(read_table(spark, tables_dir, "shard_manifest"), read_table(spark, tables_dir, "shard_index"))


def mixture_token_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens available per source and the largest phase size each source can supply at its weight."""
    return reports.mixture_token_budget(
        read_table(spark, tables_dir, "mix_schedule"), read_table(spark, tables_dir, "shard_manifest"), read_table(spark, tables_dir, "shard_index")
    )


def shard_fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full recorded shards are relative to the cap, per source and bucket."""
    return reports.shard_fill_report(read_table(spark, tables_dir, "shard_manifest"), read_table(spark, tables_dir, "shard_index"))


# ---------------------------------------------------------------- the whole export job

def export_rows(spark: SparkSession, rows: DataFrame, out_dir: str, store: str, spec: ExportSpec = DEFAULT_EXPORT, vocab_sizes: dict[str, int] = VOCAB_SIZES,
                files: dict[str, str] | None = None) -> dict:
    """Export curated ``rows`` (source, line_id, text, meta_json): tokenizers, shards with metadata, index and manifest.

    Every source found in the rows is exported.  Tokenizers come from ``store``
    where a source hasn't changed; new ones are saved there for later exports.
    """
    # Parsed rows, with their split, and encoded rows are written once; all later steps read them.
    rows = materialize(_split(rows, "source", "line_id", spec), os.path.join(out_dir, "rows"))
    merges, tokenizers = tokenizer_store.current_tokenizers(spark, rows, store, spec, vocab_sizes, files)
    encoded = encode_rows(rows, merges, keep=("line_id", "text", "meta_json")).withColumnRenamed("line_id", "doc_id")
    encoded = materialize(encoded, os.path.join(out_dir, "encoded"))
    placed = materialize(lay.layout(encoded.select("source", "doc_id", "tokens"), spec), os.path.join(out_dir, "layout"))
    paths = write_export_files(spark, placed.join(encoded.select("doc_id", "text", "tokens", "meta_json"), "doc_id"), out_dir, spec.seed)
    return {**paths, "rows": rows, "merges": merges, "tokenizers": tokenizers, "encoded": encoded, "layout": placed, "out_dir": out_dir}


def run_export(spark: SparkSession, lines: DataFrame, schedule: DataFrame, out_dir: str, spec: ExportSpec = DEFAULT_EXPORT,
               sources=DEFAULT_SOURCES, store: str | None = None) -> dict:
    """The export job over each source's newest snapshot, with the mixture plan and a summary, under ``out_dir``.

    ``store`` is the folder of saved tokenizers that exports share; by default
    each export has its own.
    """
    sizes = {s.name: s.vocab_size for s in sources}
    done = export_rows(spark, snapshot_rows(lines, tuple(sizes)), out_dir, store or os.path.join(out_dir, "saved-tokenizers"), spec, sizes)
    mixtures = reports.curriculum_mixtures(schedule, spark.read.schema(MANIFEST_SCHEMA).json(done["manifest"]))
    mix_dir = os.path.join(out_dir, "mixtures")
    sinks.write_mixture_plan(mixtures, mix_dir)
    summary = reports.export_summary(done["encoded"], lay.bucket_by_length(done["encoded"]), done["layout"], len(spec.buckets))
    summary_rows = [r.asDict() for r in summary.orderBy("source").collect()]
    sinks.write_text_file(spark, os.path.join(out_dir, "summary.json"), json.dumps(summary_rows, indent=2))
    return {**done, "mixtures": mix_dir, "summary": summary_rows}


def export_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole export over ``export_lines`` and return the manifest it wrote."""
    out = new_work_dir(spark, "export")
    res = run_export(spark, export_lines(spark, tables_dir), read_table(spark, tables_dir, "mix_schedule"), out)
    return spark.read.schema(MANIFEST_SCHEMA).json(res["manifest"])
