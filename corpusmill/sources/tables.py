"""Declared schemas of the input tables and a reader that validates them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_DOCS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("meta", T.StructType([T.StructField("pile_set_name", T.StringType())])),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fetched_at", T.TimestampType()),
])

LANG_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

ENCODED_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.IntegerType())),
])

SHARD_MANIFEST = T.StructType([
    T.StructField("shard_id", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("num_records", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_sha256", T.StringType()),
    T.StructField("seed", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

SHARD_INDEX = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("token_sum", T.LongType()),
    T.StructField("sha256", T.StringType()),
])

STORED_FILES = T.StructType([T.StructField("file", T.StringType()), T.StructField("content", T.BinaryType())])
STORED_MANIFEST = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_sha256", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

BLOCKED_WORDS = T.StructType([T.StructField("word", T.StringType())])
DOMAIN_TERMS = T.StructType([T.StructField("category", T.StringType()), T.StructField("term", T.StringType())])
MIX_SCHEDULE = T.StructType([
    T.StructField("phase", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "raw_docs": RAW_DOCS,
    "lang_samples": LANG_SAMPLES,
    "export_lines": EXPORT_LINES,
    "encoded_docs": ENCODED_DOCS,
    "shard_manifest": SHARD_MANIFEST,
    "shard_index": SHARD_INDEX,
    "stored_files": STORED_FILES,
    "stored_manifest": STORED_MANIFEST,
    "blocked_words": BLOCKED_WORDS,
    "domain_terms": DOMAIN_TERMS,
    "mix_schedule": MIX_SCHEDULE,
}


class SchemaMismatch(ValueError):
    pass


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fa = {f.name: f.dataType for f in a.fields}
        return all(f.name in fa and _same_type(fa[f.name], f.dataType) for f in b.fields)
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return _same_type(a.keyType, b.keyType) and _same_type(a.valueType, b.valueType)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, (T.TimestampType, T.TimestampNTZType)) and isinstance(b, (T.TimestampType, T.TimestampNTZType)):
        return True
    return type(a) is type(b)


def validate_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Fail when a declared column is missing or has another type; select the declared columns."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(have[f.name], f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Tables whose rows carry document text; per-row regex and Python work runs over them.
CORPUS_TABLES = ("raw_docs", "export_lines", "encoded_docs", "lang_samples")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A Parquet file is split by row groups, so a small table written as one
    row group is read by a single task and all per-row regex work on it runs
    on one core.  Only such scans (fewer partitions than the default
    parallelism) get a round-robin repartition; a large table already has
    many more splits than cores and is left alone, so no shuffle is added.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one input table (a Parquet file or folder) and check its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if validate and name in SCHEMAS:
        df = validate_schema(df, SCHEMAS[name], name)
    if name in CORPUS_TABLES:
        df = spread(df)
    return df
