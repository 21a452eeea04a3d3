"""Ingest-side jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` holds ``raw_docs``, ``lang_samples``, ``blocked_words`` and
``domain_terms`` as Parquet.  ``curate_corpus`` is the whole ingest job: it
writes the accepted corpus as JSONL per source and run, the rejected rows with
their verdicts and a per-source summary, under a fresh folder in the shared
checkpoint location.
"""

from __future__ import annotations

import datetime as _dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.config import CODE, DEFAULT_EXPORT, DEFAULT_SOURCES, LANGUAGE_POLICIES, STRICT_SOURCES, validate_sources
from corpusmill.functions import text as tx
from corpusmill.functions.text import char_length, sha256_hex, utf8_bytes
from corpusmill.operators import code as code_ops
from corpusmill.operators import gates
from corpusmill.operators import lexicon as lex_ops
from corpusmill.operators import reports
from corpusmill.operators.dedup import duplicate_clusters as _clusters
from corpusmill.operators.dedup import hot_texts, mark_duplicates, shared_texts
from corpusmill.operators.dedup import license_conflicts as _conflicts
from corpusmill.operators.language import LanguageModel, detect_language as _detect, fit_language_model
from corpusmill.operators.ordering import limit_by_size as _limit
from corpusmill.operators.verdict import METADATA_COLUMNS, GateInputs, compare_settings, domain_gate, judge, with_metadata
from corpusmill.session import materialize, new_work_dir
from corpusmill.sources import sinks
from corpusmill.sources.jsonl import LONG_STRINGS
from corpusmill.sources.tables import read_table

# Columns that identify a raw record; repeated deliveries of a record are identical.
RECORD = ("dataset", "record_id")

OUTPUT_COLUMNS = ("record_id", "dataset", "text", "domain", "length", "pii_density", "profanity_density", "language")


# ---------------------------------------------------------------- inputs

def raw_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw source records with their declared schema checked."""
    return read_table(spark, tables_dir, "raw_docs")


def fit_language(spark: SparkSession, tables_dir: str, save: bool = True) -> LanguageModel:
    """Fit the language model on ``lang_samples`` and save it as a table for reuse."""
    model = fit_language_model(read_table(spark, tables_dir, "lang_samples"))
    if save:
        # Later jobs read the saved table, so a lost executor recomputes from it rather than from the fit.
        path = new_work_dir(spark, "language_model")
        model.save(path)
        model.grams.unpersist()
        model = LanguageModel.load(spark, path)
    return model


def gate_inputs(spark: SparkSession, tables_dir: str, with_language: bool = True) -> GateInputs:
    """The fixed lists and fitted model the gates need: blocklist, lexicon and language model."""
    return GateInputs(
        blocklist=gates.load_blocklist(read_table(spark, tables_dir, "blocked_words")),
        lexicon=lex_ops.load_lexicon(read_table(spark, tables_dir, "domain_terms")),
        language=fit_language(spark, tables_dir) if with_language else None,
    )


# ---------------------------------------------------------------- scan and sink

def scan_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with the declared schema (validated), flattened for ingest."""
    return raw_docs(spark, tables_dir).select(
        "record_id", "dataset", "text",
        F.col("meta.pile_set_name").alias("subset"),
        F.col("metadata").getItem("license").alias("license"),
        "fetched_at",
    )


CURATED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("meta", T.StructType([
        T.StructField("domain", T.StringType()),
        T.StructField("exact_duplicate", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("pii_density", T.DoubleType()),
        T.StructField("profanity_density", T.DoubleType()),
        T.StructField("copyright", T.BooleanType()),
        T.StructField("medical_density", T.DoubleType()),
        T.StructField("total_medical_terms", T.LongType()),
        T.StructField("category_score", T.LongType()),
        T.StructField("word_count", T.LongType()),
        T.StructField("indent_ratio", T.DoubleType()),
        T.StructField("punct_ratio", T.DoubleType()),
        T.StructField("keyword_ratio", T.DoubleType()),
        T.StructField("language", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("source_subset", T.StringType()),
        T.StructField("record_id", T.LongType()),
    ])),
])


def run_id_now() -> str:
    """A run id from the current UTC time, as used in snapshot file names."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def write_jsonl(df: DataFrame, out_dir: str, run_id: str, partition_col: str = "dataset") -> None:
    """JSON Lines per source and run; Spark's writer leaves non-ASCII characters unescaped."""
    (
        df.withColumn("run_id", F.lit(run_id))
        .write.mode("append")
        .partitionBy(partition_col, "run_id")
        .option("compression", "none")
        .json(out_dir)
    )


def read_jsonl(spark: SparkSession, out_dir: str, schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """Curated JSONL files read back with the curated-record schema, texts of any length; an unreadable line is an error."""
    return spark.read.schema(schema).options(mode="FAILFAST", **LONG_STRINGS).json(out_dir)


def sink_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw texts as JSONL per source and run, then read the files back."""
    raw = raw_docs(spark, tables_dir).where(F.col("text").isNotNull())
    out = new_work_dir(spark, "sink_jsonl")
    rows = raw.select("dataset", "text", F.struct(F.col("record_id")).alias("meta"))
    write_jsonl(rows, out, run_id_now())
    back = read_jsonl(spark, out, T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("meta", T.StructType([T.StructField("record_id", T.LongType())])),
    ]))
    return back.select("dataset", "text", F.col("meta.record_id").alias("record_id"))


# ---------------------------------------------------------------- gates

def filter_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose upstream subset label matches their source's configured subset."""
    return gates.filter_subset(raw_docs(spark, tables_dir), DEFAULT_SOURCES).select(
        "record_id", "dataset", F.col("meta.pile_set_name").alias("subset")
    )


def gate_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether text and metadata are present and non-empty, naming the first missing field."""
    return gates.required_fields(raw_docs(spark, tables_dir), ("text", "metadata")).select("record_id", "dataset", "passed", "missing")


def gate_min_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's length in code points against its source's minimum."""
    return gates.min_length(raw_docs(spark, tables_dir), DEFAULT_SOURCES).select("record_id", "dataset", "length", "passed")


def gate_copyright(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each text is free of copyright markers."""
    return raw_docs(spark, tables_dir).select("record_id", "dataset", (~gates.has_copyright()).alias("passed"))


def gate_pii_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal-data hits per text and their density per word, against one hit per hundred words."""
    df = raw_docs(spark, tables_dir).select("record_id", "dataset", "text")
    df = df.withColumn("pii_hits", gates.pii_hits()).withColumn("pii_density", gates.density(F.col("pii_hits")))
    return df.select("record_id", "dataset", "pii_hits", "pii_density", (F.col("pii_density") <= 0.01).alias("passed"))


def gate_profanity_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-word blocklist hits per text and their density per word, against one per hundred words."""
    words = gates.load_blocklist(read_table(spark, tables_dir, "blocked_words"))
    df = raw_docs(spark, tables_dir).select("record_id", "dataset", "text")
    df = df.withColumn("prof_hits", gates.profanity_hits(words)).withColumn("prof_density", gates.density(F.col("prof_hits")))
    return df.select("record_id", "dataset", "prof_hits", "prof_density", (F.col("prof_density") <= 0.01).alias("passed"))


def gate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failing content check (copyright, personal data, profanity), or both densities when all pass."""
    words = gates.load_blocklist(read_table(spark, tables_dir, "blocked_words"))
    df = gates.content_signals(raw_docs(spark, tables_dir), words)
    ok = F.col("content_reason").isNull()
    return df.select(
        "record_id", "dataset", ok.alias("passed"), F.col("content_reason").alias("reason"),
        F.when(ok, F.col("pii_density_raw")).alias("pii_density"),
        F.when(ok, F.col("prof_density_raw")).alias("profanity_density"),
    )


def gate_required_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the url and license metadata keys hold non-empty values."""
    return gates.required_metadata(raw_docs(spark, tables_dir), ("url", "license")).select("record_id", "dataset", "passed", "reason")


def gate_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each record's declared license is on the allow-list."""
    return gates.license_gate(raw_docs(spark, tables_dir)).select("record_id", "dataset", "license", "passed", "reason")


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top language and its probability for every raw record, from a model fitted on the labelled samples."""
    model = fit_language(spark, tables_dir)
    return _detect(raw_docs(spark, tables_dir), model, key_cols=RECORD).select("record_id", "dataset", "language", "probability")


def gate_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language verdicts of the prose sources under the lenient and the strict policy."""
    model = fit_language(spark, tables_dir)
    rows = raw_docs(spark, tables_dir).where(F.col("dataset").isin("web_crawl", "encyclopedia"))
    verdict = lambda policy: gates.language_verdict(F.col("language"), F.col("probability"), "en", policy)
    policies = F.array(*(F.struct(F.lit(p).alias("policy"), verdict(p).isNull().alias("passed"), verdict(p).alias("reason")) for p in LANGUAGE_POLICIES))
    return _detect(rows, model, key_cols=RECORD).select("record_id", "dataset", F.inline(policies))


def _medical_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_docs(spark, tables_dir).where(F.col("dataset") == "med_abstracts")


def lexicon_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon hits per medical document and category, to explain the medical gate."""
    lexicon = lex_ops.load_lexicon(read_table(spark, tables_dir, "domain_terms"))
    return lex_ops.lexicon_scores(_medical_rows(spark, tables_dir), lexicon)


def _lexicon_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon = lex_ops.load_lexicon(read_table(spark, tables_dir, "domain_terms"))
    sig = lex_ops.lexicon_signals(_medical_rows(spark, tables_dir), lexicon)
    reason = lex_ops.domain_lexicon_verdict()
    return sig.withColumn("reason", reason).withColumn("passed", F.col("reason").isNull())


def gate_domain_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medical gate: lexicon hits, density and categories of each medical document."""
    return _lexicon_gate(spark, tables_dir).select(
        "record_id", "word_count", "total_medical_terms", "category_score", "medical_density", "passed", "reason"
    )


def domain_density_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medical documents by lexicon density bin, to tune the density threshold."""
    return reports.domain_density_histogram(_lexicon_gate(spark, tables_dir))


def _code_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_docs(spark, tables_dir).where(F.col("dataset") == "code_repos")


def code_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indentation, punctuation and keyword ratios of each non-empty code document."""
    rows = _code_rows(spark, tables_dir).where(F.col("text").isNotNull() & (F.col("text") != ""))
    return code_ops.code_features(rows).select("record_id", "nonblank_lines", "indent_ratio", "punct_ratio", "keyword_ratio")


def gate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code gate: early rejections, then the weighted code score of each code document."""
    return code_ops.code_gate(_code_rows(spark, tables_dir)).select("record_id", "score", "passed", "reason")


def gate_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record routed to its source's domain gate (lexicon, code score or language)."""
    inputs = gate_inputs(spark, tables_dir)
    return domain_gate(raw_docs(spark, tables_dir), DEFAULT_SOURCES, inputs)


# ---------------------------------------------------------------- dedup and duplicates

def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its text hash and whether it is a later copy within its source."""
    return mark_duplicates(raw_docs(spark, tables_dir), scope=["dataset"]).select("record_id", "dataset", "text_sha256", "is_duplicate")


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated raw texts per source with their copies and first and last arrival."""
    return _clusters(raw_docs(spark, tables_dir), scope=["dataset"])


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that each two sources share; copies are only removed within a source, so training sees them repeatedly."""
    return shared_texts(raw_docs(spark, tables_dir))


def license_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts delivered under different licenses, of which deduplication keeps only the first one."""
    return _conflicts(raw_docs(spark, tables_dir))


def hot_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten texts delivered most often across all sources, to find boilerplate."""
    return hot_texts(raw_docs(spark, tables_dir), top=10)


# ---------------------------------------------------------------- text rules

def _text_rule(spark, tables_dir, fn, out_col, where=None) -> DataFrame:
    df = raw_docs(spark, tables_dir)
    if where is not None:
        df = df.where(where)
    return df.select("record_id", fn(F.col("text")).alias(out_col))


def normalize_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw text composed to NFC."""
    return _text_rule(spark, tables_dir, tx.normalize_unicode, "text_nfc")


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw text with whitespace runs collapsed to one space and trimmed."""
    return _text_rule(spark, tables_dir, tx.collapse_whitespace, "text_ws")


def strip_control_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw text without ASCII controls other than tab, LF and CR."""
    return _text_rule(spark, tables_dir, tx.strip_control_chars, "text_clean")


def fold_typography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw text with curly quotes and long dashes folded to ASCII."""
    return _text_rule(spark, tables_dir, tx.fold_typography, "text_ascii")


def space_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw text after the three punctuation-spacing rewrites."""
    return _text_rule(spark, tables_dir, tx.space_punctuation, "text_spaced")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw text after the full prose normalization, in order."""
    return _text_rule(spark, tables_dir, tx.normalize_text, "text_norm")


def clean_code_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code text with unified line ends, no NUL and no trailing blank lines."""
    return _text_rule(spark, tables_dir, tx.clean_code_text, "text_code", where=F.col("dataset") == "code_repos")


# ---------------------------------------------------------------- verdicts and curation

def quality_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subset-filtered record's first failed check and reason, in the ingest order."""
    inputs = gate_inputs(spark, tables_dir)
    return judge(raw_docs(spark, tables_dir), DEFAULT_SOURCES, inputs).select("record_id", "dataset", "failed_check", "reason")


def compare_quality_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subset-filtered record's reason under the default and the strict settings, with a written summary of both."""
    compared = compare_settings(raw_docs(spark, tables_dir), DEFAULT_SOURCES, STRICT_SOURCES, gate_inputs(spark, tables_dir))
    out = new_work_dir(spark, "settings")
    rows = materialize(compared.select("record_id", "dataset", "current_reason", "strict_reason", "changed", "length"), os.path.join(out, "rows"))
    summary = rows.groupBy("dataset", "current_reason", "strict_reason").agg(F.count("*").alias("records"), F.sum("length").alias("chars"))
    summary.write.parquet(os.path.join(out, "summary"))
    return rows.drop("length")


def written_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subset-filtered record with its verdict and signals, read back from a table.

    Spark would repeat all checks in a filter on verdicts that are still to be worked out.
    """
    judged = judge(raw_docs(spark, tables_dir), DEFAULT_SOURCES, gate_inputs(spark, tables_dir))
    return materialize(judged.drop("meta"), new_work_dir(spark, "verdicts"))


def quality_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The domain and every gate signal of each accepted record."""
    return with_metadata(written_verdicts(spark, tables_dir)).select(*METADATA_COLUMNS)


def quality_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source, failed check and reason, to explain why documents were dropped."""
    inputs = gate_inputs(spark, tables_dir)
    raw = raw_docs(spark, tables_dir)
    judged = judge(raw, DEFAULT_SOURCES, inputs)
    dropped = raw.where(~gates.subset_condition(DEFAULT_SOURCES) & F.col("dataset").isin([s.name for s in DEFAULT_SOURCES]))
    return reports.quality_funnel(judged, dropped)


def curated_rows(judged: DataFrame) -> DataFrame:
    """Accepted rows with code cleanup (code sources), prose normalization and their UTF-8 size."""
    acc = with_metadata(judged)
    text = F.when(F.col("domain") == CODE, tx.clean_code_text(F.col("text"))).otherwise(F.col("text"))
    acc = acc.withColumn("text", tx.normalize_text(text))
    return acc.withColumn("size_bytes", utf8_bytes("text"))


def caps(sources) -> dict[str, float]:
    """Output cap in MiB per source."""
    return {s.name: s.cap_mib for s in sources}


def limit_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted records each source's size cap keeps, with their block of 1,000 rows."""
    curated = materialize(curated_rows(written_verdicts(spark, tables_dir)), new_work_dir(spark, "curated"))
    kept = _limit(curated, caps(DEFAULT_SOURCES), block_rows=DEFAULT_EXPORT.block_rows)
    return kept.select("record_id", "dataset", "block")


def _meta_struct() -> F.Column:
    names = [f.name for f in CURATED_SCHEMA["meta"].dataType.fields if f.name != "record_id"]
    return F.struct(*[F.col(n) for n in names])


def run_curation(spark: SparkSession, raw: DataFrame, sources, inputs: GateInputs, out_dir: str, run_id: str | None = None) -> dict:
    """The whole ingest job.  Writes under ``out_dir``:

    - ``verdicts/``: every subset-filtered row's verdict and signals (Parquet),
      written once so the later outputs do not recompute the gates;
    - ``corpus/dataset=<source>/run_id=<run>/``: accepted rows as JSONL;
    - ``rejected/``: rejected rows with failed_check and reason (Parquet);
    - ``summary.json``: accepted rows and MiB per source.
    """
    sources = validate_sources(sources)
    run_id = run_id or run_id_now()
    judged = judge(raw, sources, inputs)
    verdict_dir = os.path.join(out_dir, "verdicts")
    judged.drop("meta").write.mode("overwrite").parquet(verdict_dir)
    judged = spark.read.parquet(verdict_dir)
    curated = materialize(curated_rows(judged), os.path.join(out_dir, "curated"))
    kept = _limit(curated, caps(sources), block_rows=DEFAULT_EXPORT.block_rows)
    corpus_dir = os.path.join(out_dir, "corpus")
    write_jsonl(kept.select("dataset", "record_id", "text", _meta_struct().alias("meta"), "metadata"), corpus_dir, run_id)
    # Every row of a configured source that is not written is kept with its reason,
    # including rows the subset filter drops before the verdict.
    named = raw.where(F.col("dataset").isin([s.name for s in sources]))
    subset_dropped = named.where(~gates.subset_condition(sources)).select(
        "record_id", "dataset", F.lit("subset").alias("failed_check"), F.lit("subset").alias("reason")
    )
    rejected = judged.where(F.col("failed_check") != "accepted").select("record_id", "dataset", "failed_check", "reason")
    rejected.unionByName(subset_dropped).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))
    curated = curated_output(spark, corpus_dir)
    summary = [r.asDict() for r in reports.ingest_summary(curated).orderBy("dataset").collect()]
    sinks.write_text_file(spark, os.path.join(out_dir, "summary.json"), json.dumps({"run_id": run_id, "sources": summary}, indent=2))
    return {"run_id": run_id, "out_dir": out_dir, "corpus": corpus_dir, "summary": summary}


def curated_output(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The curated corpus read back from its JSONL files, one row per record."""
    back = read_jsonl(spark, corpus_dir)
    return back.select(
        "record_id", "dataset", "text",
        F.col("meta.domain").alias("domain"), F.col("meta.length").alias("length"),
        F.col("meta.pii_density").alias("pii_density"), F.col("meta.profanity_density").alias("profanity_density"),
        F.col("meta.language").alias("language"),
    )


def curate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job over the four standard sources; settings are validated before any table is read."""
    validate_sources(DEFAULT_SOURCES)
    inputs = gate_inputs(spark, tables_dir)
    out = new_work_dir(spark, "curate")
    res = run_curation(spark, raw_docs(spark, tables_dir), DEFAULT_SOURCES, inputs, out)
    return curated_output(spark, res["corpus"])


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows and output MiB per source of a fresh ingest run, read from the written files."""
    validate_sources(DEFAULT_SOURCES)
    inputs = gate_inputs(spark, tables_dir)
    out = new_work_dir(spark, "curate")
    res = run_curation(spark, raw_docs(spark, tables_dir), DEFAULT_SOURCES, inputs, out)
    return reports.ingest_summary(curated_output(spark, res["corpus"]))


# ---------------------------------------------------------------- corpus reports

def pii_hits_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, matches and rejected documents per source and personal-data pattern."""
    return reports.pii_hits_by_pattern(raw_docs(spark, tables_dir))


def blocked_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and documents per source and blocked word."""
    words = gates.load_blocklist(read_table(spark, tables_dir, "blocked_words"))
    return reports.blocked_word_hits(raw_docs(spark, tables_dir), words)


def license_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per source and declared license, to set the allow-list."""
    return reports.license_mix(raw_docs(spark, tables_dir))


def source_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, repeated deliveries, missing or blank texts and text sizes per source, before any gate."""
    return reports.source_length_stats(raw_docs(spark, tables_dir))


def approx_distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an estimate of distinct texts per source, to size the dedup state."""
    return reports.approx_distinct_texts(raw_docs(spark, tables_dir))


def language_mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copies per source and detected language, with the mean probability."""
    model = fit_language(spark, tables_dir)
    firsts = mark_duplicates(raw_docs(spark, tables_dir), scope=["dataset"]).where(~F.col("is_duplicate"))
    return reports.language_mix(_detect(firsts, model, key_cols=RECORD))
