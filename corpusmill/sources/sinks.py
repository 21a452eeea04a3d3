"""Writing the training export: one Parquet file and one TSV index per shard,
file checksums, the manifest (written last, as the completion marker) and the
mixture plan.

Each shard is one hash partition of the final shuffle on (source, bucket,
shard), written in ``idx`` order with ``partitionBy``; a shard holds at most
one cap of tokens, so no task holds more than that per shard.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_KEYS = ("source", "bucket", "shard")
SHARD_SCHEMA = "text string, tokens array<int>, meta struct<token_count: bigint, document: string>, source string, bucket int, shard int"


def _by_shard(df: DataFrame) -> DataFrame:
    return df.repartition(*SHARD_KEYS).sortWithinPartitions(*SHARD_KEYS, "idx")


def write_shards(rows: DataFrame, out_dir: str) -> None:
    """One Parquet file per shard holding text, tokens and meta, rows in idx order.

    ``meta`` has the token count and, where ``rows`` carry ``meta_json``, the
    document's own metadata as it was curated, in ``meta.document``.
    """
    meta = [F.col("token_count").cast("bigint").alias("token_count")]
    if "meta_json" in rows.columns:
        meta.append(F.col("meta_json").alias("document"))
    data = rows.select(*SHARD_KEYS, "idx", "text", "tokens", F.struct(*meta).alias("meta"))
    _by_shard(data).drop("idx").write.mode("overwrite").partitionBy(*SHARD_KEYS).parquet(out_dir)


def read_shards(spark: SparkSession, out_dir: str) -> DataFrame:
    """Shard rows read back: source, bucket, shard from the location, idx from the row position in the file."""
    df = spark.read.schema(SHARD_SCHEMA).parquet(out_dir).select(
        "source", "bucket", "shard",
        F.col("_metadata.row_index").cast("bigint").alias("idx"), "text", "tokens",
        F.col("meta.token_count").alias("token_count"), F.col("meta.document").alias("document"), F.col("_metadata.file_path").alias("file"),
    )
    return df


def write_index(rows: DataFrame, out_dir: str) -> None:
    """One tab-separated file with a header per shard: idx, length, token_sum, sha256."""
    data = rows.select(
        *SHARD_KEYS, "idx",
        F.size("tokens").cast("bigint").alias("length"),
        F.aggregate("tokens", F.lit(0).cast("bigint"), lambda a, x: a + x.cast("bigint")).alias("token_sum"),
        F.sha2(F.col("text"), 256).alias("sha256"),
    )
    _by_shard(data).write.mode("overwrite").partitionBy(*SHARD_KEYS).option("sep", "\t").option("header", True).csv(out_dir)


def read_index(spark: SparkSession, out_dir: str) -> DataFrame:
    df = (
        spark.read.option("sep", "\t").option("header", True)
        .schema("idx bigint, length bigint, token_sum bigint, sha256 string, source string, bucket int, shard int")
        .csv(out_dir)
    )
    return df.select("source", "bucket", "shard", "idx", "length", "token_sum", "sha256")


def shard_checksums(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file, source, bucket, shard, file_sha256) of every shard file, hashed from its bytes."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(out_dir)
    )
    return files.select(
        F.col("path").alias("file"),
        F.regexp_extract("path", "/source=([^/]+)/", 1).alias("source"),
        F.regexp_extract("path", "/bucket=([0-9]+)/", 1).cast("int").alias("bucket"),
        F.regexp_extract("path", "/shard=([0-9]+)/", 1).cast("int").alias("shard"),
        F.sha2(F.col("content"), 256).alias("file_sha256"),
    )


def shard_manifest(spark: SparkSession, shards_dir: str, seed: int) -> DataFrame:
    """One entry per written shard: logical id, file, rows, bucket, source, checksum, seed."""
    counts = read_shards(spark, shards_dir).groupBy("file").agg(F.count(F.lit(1)).alias("num_records"))
    sums = shard_checksums(spark, shards_dir)
    j = sums.join(counts, "file", "left")
    return j.select(
        F.concat(F.lit("shard_b"), F.col("bucket").cast("string"), F.lit("_s"), F.col("shard").cast("string")).alias("shard_id"),
        "file",
        F.coalesce(F.col("num_records"), F.lit(0)).cast("bigint").alias("num_records"),
        "bucket", "source", "file_sha256", F.lit(seed).cast("bigint").alias("seed"),
    )


def write_mixture_plan(mixtures: DataFrame, path: str) -> None:
    """The mixture plan as one JSON document: for each phase, its sources with their weights and shards."""
    phases = mixtures.groupBy("phase").agg(F.sort_array(F.collect_list(F.struct("source", "weight", "shards"))).alias("sources"))
    plan = phases.agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(F.struct("phase", "sources"))))).alias("plan"))
    plan.write.mode("overwrite").text(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """A small table (one row per shard) as one JSON Lines file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def _hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(sc._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists where Spark itself would read it."""
    target, fs = _hadoop_path(spark, path)
    return bool(fs.exists(target))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that a path with wildcards matches, in order; none if its folder doesn't exist."""
    target, fs = _hadoop_path(spark, pattern)
    return sorted(str(status.getPath()) for status in fs.globStatus(target) or [])


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file (a model file, a summary) to the file system Spark writes tables to.

    A path without a scheme is on the session's default file system, as for
    every reader and writer of Spark.
    """
    target, fs = _hadoop_path(spark, path)
    stream = fs.create(target, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The whole UTF-8 content of one small file."""
    return spark.read.text(path, wholetext=True).first()[0]
