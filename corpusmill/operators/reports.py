"""Audit and planning reports.  Each is one or two aggregations over a corpus
table; partial aggregation keeps the shuffle to one row per group per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.patterns import PII_PATTERNS
from corpusmill.functions.text import char_length, explode_values, is_blank, sha256_hex, utf8_bytes, word_count
from corpusmill.operators import gates


def quality_funnel(judged: DataFrame, subset_dropped: DataFrame | None = None) -> DataFrame:
    """Rows per (dataset, failed_check, reason); rows dropped by the subset filter count as 'subset'."""
    counts = judged.groupBy("dataset", "failed_check", "reason").agg(F.count(F.lit(1)).alias("rows"))
    if subset_dropped is not None:
        dropped = subset_dropped.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows")).select(
            "dataset", F.lit("subset").alias("failed_check"), F.lit("subset").alias("reason"), "rows"
        )
        counts = counts.unionByName(dropped)
    return counts


def ingest_summary(curated: DataFrame) -> DataFrame:
    """Per source: rows written and MiB of their normalized text."""
    return curated.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("accepted_rows"),
        (F.sum(utf8_bytes("text")).cast("double") / F.lit(1048576.0)).alias("output_mib"),
    )


def pii_hits_by_pattern(raw: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per (dataset, pattern): documents with a match, matches, and matching documents the gate rejects."""
    t = F.coalesce(F.col("text"), F.lit(""))
    counts = F.array(*[
        F.struct(F.lit(name).alias("pattern"), gates.pattern_hits(t, p).alias("n")) for name, p in PII_PATTERNS.items()
    ])
    per_doc = raw.select("dataset", counts.alias("c"), word_count("text").alias("w"))
    per_doc = per_doc.withColumn("total", F.aggregate("c", F.lit(0).cast("bigint"), lambda a, x: a + x["n"]))
    per_doc = per_doc.withColumn("rejected", F.col("total").cast("double") / F.greatest(F.col("w"), F.lit(1)).cast("double") > threshold)
    rows = per_doc.select("dataset", "rejected", explode_values("c").alias("p")).where(F.col("p").isNotNull()).select(
        "dataset", "rejected", F.col("p.pattern").alias("pattern"), F.col("p.n").alias("n")
    )
    return rows.groupBy("dataset", "pattern").agg(
        F.count_if(F.col("n") > 0).alias("docs"),
        F.sum("n").cast("bigint").alias("matches"),
        F.count_if((F.col("n") > 0) & F.col("rejected")).alias("rejected_docs"),
    )


def blocked_word_hits(raw: DataFrame, words) -> DataFrame:
    """Per (dataset, word): whole-word occurrences and documents holding the word.

    One pass per text finds all matches, which are counted within the text
    first; only words that occur produce rows.
    """
    pattern = gates.blocklist_pattern(words)
    if pattern is None:
        return raw.sparkSession.createDataFrame([], "dataset string, word string, hits bigint, docs bigint")
    found = F.transform(F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(pattern), 0), lambda w: F.lower(w))
    docs = raw.select("dataset", F.monotonically_increasing_id().alias("_doc"), found.alias("_found"))
    rows = docs.select("dataset", "_doc", explode_values("_found").alias("word")).where(F.col("word").isNotNull())
    per_doc = rows.groupBy("dataset", "_doc", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("dataset", "word").agg(F.sum("n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("docs"))


def license_mix(raw: DataFrame) -> DataFrame:
    """Per (dataset, license): distinct records; '(none)' when absent, '(empty)' when empty."""
    lic = F.col("metadata").getItem("license")
    label = F.when(lic.isNull(), F.lit("(none)")).when(lic == "", F.lit("(empty)")).otherwise(lic)
    return raw.select("dataset", label.alias("license"), "record_id").groupBy("dataset", "license").agg(
        F.count_distinct("record_id").alias("records")
    )


def source_length_stats(raw: DataFrame) -> DataFrame:
    """Per dataset: rows, distinct records, null and blank texts, text size in code points and bytes."""
    nn = F.col("text").isNotNull()
    chars = F.when(nn, F.char_length("text"))
    return raw.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.count_if(~nn).alias("null_texts"),
        F.count_if(nn & is_blank("text")).alias("blank_texts"),
        F.min(chars).cast("bigint").alias("min_chars"),
        F.max(chars).cast("bigint").alias("max_chars"),
        F.avg(chars).cast("double").alias("avg_chars"),
        F.coalesce(F.sum(F.when(nn, F.octet_length("text"))), F.lit(0)).cast("bigint").alias("utf8_bytes"),
    )


def approx_distinct_texts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per dataset: exact rows and a HyperLogLog++ estimate of distinct non-null texts."""
    return raw.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.when(F.col("text").isNotNull(), sha256_hex("text")), rsd).alias("distinct_texts"),
    )


def language_mix(detected: DataFrame) -> DataFrame:
    """Per (dataset, language): documents and mean probability; undetected text is 'unknown'."""
    lang = F.coalesce(F.col("language"), F.lit("unknown"))
    return detected.groupBy("dataset", lang.alias("language")).agg(
        F.count(F.lit(1)).alias("docs"), F.avg("probability").alias("avg_probability")
    )


def domain_density_histogram(signals: DataFrame, cap_bin: int = 20) -> DataFrame:
    """Bins of 100 * hits // words (capped), with document counts, passes and mean categories."""
    b = F.least(F.floor((F.col("total_medical_terms") * 100) / F.col("word_count")), F.lit(cap_bin)).cast("int")
    return (
        signals.where(F.col("word_count") > 0)
        .groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.count_if(F.col("passed")).alias("passing"),
            F.avg(F.col("category_score").cast("double")).alias("avg_categories"),
        )
    )


def token_length_histogram(bucketed: DataFrame) -> DataFrame:
    """Per (source, bucket): documents, tokens, min/max/mean tokens and empty documents."""
    return bucketed.groupBy("source", "bucket").agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum("token_count").cast("bigint").alias("tokens"),
        F.min("token_count").cast("bigint").alias("min_tokens"),
        F.max("token_count").cast("bigint").alias("max_tokens"),
        (F.sum("token_count").cast("double") / F.count(F.lit(1))).alias("avg_tokens"),
        F.count_if(F.col("token_count") == 0).alias("empty_docs"),
    )


def approx_token_quantiles(encoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source: exact document count and approximate p50, p90, p99 of token counts."""
    q = F.percentile_approx(F.size("tokens"), [0.5, 0.9, 0.99], accuracy)
    return encoded.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), q.alias("q")).select(
        "source", "docs", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def export_summary(encoded: DataFrame, bucketed: DataFrame, layout: DataFrame, n_buckets: int) -> DataFrame:
    """Per source: tokens before bucketing, records after, configured buckets and shards."""
    tokens = encoded.groupBy("source").agg(F.sum(F.size("tokens")).cast("bigint").alias("total_tokens"))
    records = bucketed.groupBy("source").agg(F.count(F.lit(1)).alias("total_records"))
    shards = layout.select("source", "bucket", "shard").distinct().groupBy("source").agg(F.count(F.lit(1)).alias("shards"))
    return (
        tokens.join(records, "source", "left")
        .join(shards, "source", "left")
        .select(
            "source",
            F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
            F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
            F.lit(n_buckets).cast("int").alias("buckets"),
            F.coalesce("shards", F.lit(0)).cast("bigint").alias("shards"),
        )
    )


def _manifest_files(manifest: DataFrame) -> DataFrame:
    """One row per (source, file) of a manifest, taking the largest recorded count of a repeated entry."""
    return manifest.groupBy("source", "file").agg(F.max("num_records").alias("num_records"), F.max("bucket").alias("bucket"))


def curriculum_mixtures(schedule: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per schedule row: weight, the sorted distinct shard files of the source, their count and records."""
    per_source = _manifest_files(manifest).groupBy("source").agg(
        F.sort_array(F.collect_list("file")).alias("shards"), F.sum("num_records").cast("bigint").alias("records")
    )
    # The per-source table has one row per source; small by construction.
    out = schedule.join(F.broadcast(per_source), "source", "left")
    return out.select(
        "phase", "source", "weight",
        F.coalesce(F.col("shards"), F.array().cast("array<string>")).alias("shards"),
        F.size(F.coalesce(F.col("shards"), F.array().cast("array<string>"))).cast("int").alias("shard_count"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def verify_outputs(manifest: DataFrame, index: DataFrame) -> DataFrame:
    """Manifest entries against index rows found: missing, short, extra, unlisted, and idx gaps."""
    listed = manifest.groupBy("file").agg(
        F.max("num_records").alias("expected"), F.count(F.lit(1)).alias("entries"), F.max("source").alias("source")
    )
    found = index.groupBy("file").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_distinct("idx").alias("_distinct"),
        F.min("idx").alias("_min"),
        F.max("idx").alias("_max"),
    )
    j = listed.join(found, "file", "full_outer")
    f = F.coalesce(F.col("found"), F.lit(0))
    status = (
        F.when(F.col("expected").isNull(), F.lit("unlisted"))
        .when(f == 0, F.lit("missing"))
        .when(f < F.col("expected"), F.lit("short"))
        .when(f > F.col("expected"), F.lit("extra"))
        .otherwise(F.lit("ok"))
    )
    idx_ok = F.when(f == 0, F.lit(True)).otherwise((F.col("_distinct") == f) & (F.col("_min") == 0) & (F.col("_max") == f - 1))
    return j.select(
        "file", "source", "expected", f.cast("bigint").alias("found"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"), status.alias("status"), idx_ok.alias("idx_ok"),
    )


def checksum_audit(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Bytes of stored files against their valid manifest entry, the one written last: ok, mismatch, missing or unlisted.

    At equal times the greater checksum counts, then the greater source.
    Checksums are compared without regard to letter case.
    """
    entry = F.max(F.struct("written_at", F.lower("file_sha256").alias("sha256"), "source"))
    valid = manifest.groupBy("file").agg(entry.alias("entry"), F.count("*").alias("entries"))
    # Files are hashed where they are read; only their checksums are shuffled.
    stored = files.select("file", F.sha2("content", 256).alias("actual_sha256"))
    status = (
        F.when(F.col("entries").isNull(), "unlisted").when(F.col("actual_sha256").isNull(), "missing")
        .when(F.col("actual_sha256") == F.col("entry.sha256"), "ok").otherwise("mismatch")
    )
    return stored.join(valid, "file", "full_outer").select(
        "file", "entry.source", F.col("entry.sha256").alias("recorded_sha256"), "actual_sha256",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"), status.alias("status"))


def mixture_token_budget(schedule: DataFrame, manifest: DataFrame, index: DataFrame) -> DataFrame:
    """Per schedule row: weight share, tokens available in the source's shards, supportable phase size."""
    files = manifest.select("source", "file").distinct()
    per_file = index.groupBy("file").agg(F.sum("length").alias("tokens"))
    per_source = files.join(per_file, "file", "left").groupBy("source").agg(F.sum("tokens").alias("tokens_available"))
    w = Window.partitionBy("phase")
    out = schedule.withColumn("weight_share", F.col("weight") / F.sum("weight").over(w))
    out = out.join(F.broadcast(per_source), "source", "left").withColumn(
        "tokens_available", F.coalesce(F.col("tokens_available"), F.lit(0)).cast("bigint")
    )
    out = out.withColumn(
        "supportable_tokens", F.when(F.col("weight_share") != 0, F.col("tokens_available").cast("double") / F.col("weight_share"))
    )
    return out.withColumn("phase_limit", F.min("supportable_tokens").over(w)).select(
        "phase", "source", "weight_share", "tokens_available", "supportable_tokens", "phase_limit"
    )


def shard_fill_report(manifest: DataFrame, index: DataFrame, shard_bytes: int = 104_857_600, bytes_per_token: int = 4) -> DataFrame:
    """Per (source, bucket): shards with index rows, their rows and fill relative to the cap."""
    files = manifest.groupBy("file").agg(F.first("source").alias("source"), F.first("bucket").alias("bucket"))
    per_file = index.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.sum("length").alias("tokens"))
    j = files.join(per_file, "file", "inner").withColumn(
        "fill", F.col("tokens").cast("double") * bytes_per_token / float(shard_bytes)
    )
    return j.groupBy("source", "bucket").agg(
        F.count(F.lit(1)).alias("shards"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("fill").alias("min_fill"),
        F.avg("fill").alias("avg_fill"),
        F.max("fill").alias("max_fill"),
        F.count_if(F.col("fill") > 1).alias("over_cap"),
    )
