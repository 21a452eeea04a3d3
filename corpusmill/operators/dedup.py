"""Exact deduplication and duplicate reports.

Copies are rows of one scope (a source) whose raw texts have the same SHA-256.
The first copy is the one with the lowest arrival id.  A window over each
(scope, hash) group would send a hot group, such as a cookie notice held by a
third of all rows, through one task.  Instead:

- the lowest arrival id of each group comes from a partial (map-side
  combined) aggregate, one row per group;
- identical deliveries of one record (same scope, hash and id) are numbered
  by a window on (scope, hash, id), whose groups are only as large as the
  number of re-deliveries of a record, so a hot text spreads by id;
- the aggregate is left-joined on (scope, hash, id), a key the window has
  already partitioned the rows by, so the corpus is shuffled once.

Every step is deterministic, so recomputing a partition after a lost
executor gives the same flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.config import ALLOWED_LICENSES
from corpusmill.functions.text import char_length, sha256_hex


def mark_duplicates(
    df: DataFrame,
    scope=("dataset",),
    text_col: str = "text",
    order_col: str = "record_id",
    hash_col: str = "text_sha256",
    flag_col: str = "is_duplicate",
) -> DataFrame:
    """Add ``hash_col`` and ``flag_col``; exactly one row per (scope, hash) is not a duplicate.

    ``order_col`` must not be null.  Of identical deliveries of the first
    record, one (arbitrary, as they are equal) is first.
    """
    scope = list(scope)
    keyed = df.withColumn(hash_col, sha256_hex(text_col))
    copies = Window.partitionBy(*scope, hash_col, order_col).orderBy(order_col)
    ranked = keyed.withColumn("_copy", F.row_number().over(copies))
    firsts = keyed.groupBy(*scope, hash_col).agg(F.min(order_col).alias(order_col)).withColumn("_first", F.lit(True))
    out = ranked.join(firsts, [*scope, hash_col, order_col], "left")
    first = F.coalesce(F.col("_first"), F.lit(False)) & (F.col("_copy") == 1)
    return out.withColumn(flag_col, ~first).drop("_first", "_copy")


def duplicate_clusters(df: DataFrame, scope=("dataset",), text_col: str = "text", order_col: str = "record_id") -> DataFrame:
    """One row per repeated text of a scope: copies, distinct records, first and last arrival."""
    scope = list(scope)
    return (
        df.withColumn("text_sha256", sha256_hex(text_col))
        .groupBy(*scope, "text_sha256")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(order_col).alias("distinct_records"),
            F.min(order_col).alias("first_record_id"),
            F.max(order_col).alias("last_record_id"),
            F.max(char_length(text_col)).alias("text_chars"),
        )
        .where(F.col("copies") >= 2)
    )


def hot_texts(df: DataFrame, top: int = 10, text_col: str = "text", scope_col: str = "dataset") -> DataFrame:
    """The ``top`` texts delivered most often, ties by hash; a top-k report."""
    groups = (
        df.where(F.col(text_col).isNotNull())
        .withColumn("text_sha256", sha256_hex(text_col))
        .groupBy("text_sha256")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(scope_col).alias("datasets"),
            F.first(F.substring(F.col(text_col), 1, 80)).alias("prefix"),
        )
    )
    # The ordering of a global top-k is done by Spark's TakeOrderedAndProject:
    # every task keeps its own top rows and only those reach the final merge.
    ranked = groups.orderBy(F.col("rows").desc(), F.col("text_sha256").asc()).limit(top)
    w = Window.orderBy(F.col("rows").desc(), F.col("text_sha256").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "text_sha256", "rows", "datasets", "prefix"
    )


def shared_texts(df: DataFrame, source_col: str = "dataset", text_col: str = "text") -> DataFrame:
    """How many different texts each two sources share, and what part of either's texts that is.

    Texts are first added up by the whole set of sources that have them, so the
    pairs of a text are only written out once per such set.
    """
    per_source = df.groupBy(F.col(source_col).alias("source"), sha256_hex(text_col).alias("_hash")).agg(F.max(char_length(text_col)).alias("_chars"))
    per_text = per_source.groupBy("_hash").agg(F.sort_array(F.collect_set("source")).alias("sources"), F.max("_chars").alias("_chars"))
    sets = per_text.groupBy("sources").agg(F.count("*").alias("texts"), F.sum("_chars").alias("chars"))
    sizes = sets.select(F.explode("sources").alias("source"), "texts").groupBy("source").agg(F.sum("texts").alias("texts"))

    def pairs(sources: str) -> F.Column:
        later = lambda a, k: F.transform(F.slice(sources, k + 2, F.size(sources)), lambda b: F.struct(a.alias("source_a"), b.alias("source_b")))
        return F.inline(F.flatten(F.transform(sources, later)))

    # One row per source: every pair is listed, also those that share nothing.
    listed = sizes.agg(F.sort_array(F.collect_list("source")).alias("sources")).select(pairs("sources"))
    shared = sets.select("texts", "chars", pairs("sources")).groupBy("source_a", "source_b").agg(F.sum("texts").alias("shared_texts"), F.sum("chars").alias("shared_chars"))
    out = listed.join(shared, ["source_a", "source_b"], "left").fillna(0, ["shared_texts", "shared_chars"])
    for side in "ab":
        out = out.join(sizes.select(F.col("source").alias(f"source_{side}"), F.col("texts").alias(f"_{side}")), f"source_{side}")
    return out.select("source_a", "source_b", "shared_texts", "shared_chars", *((F.col("shared_texts") / F.col(f"_{side}")).alias(f"share_{side}") for side in "ab"))


def license_conflicts(df: DataFrame, allowed=ALLOWED_LICENSES, scope_col: str = "dataset") -> DataFrame:
    """Texts of a source whose records name different licenses, and which record would be the safe one to keep.

    Records are added up per license before a text's rows meet, so a hot text
    brings one row per license and task.  A record delivered again counts once.
    """
    declared = F.nullif(F.col("metadata").getItem("license"), F.lit(""))
    records = df.select(scope_col, sha256_hex("text").alias("text_sha256"), declared.alias("license"), "record_id").distinct()
    per_license = records.groupBy(scope_col, "text_sha256", "license").agg(F.count("*").alias("records"), F.min("record_id").alias("record_id"))
    first = F.min(F.struct("record_id", "license"))
    texts = per_license.groupBy(scope_col, "text_sha256").agg(
        F.sum("records").alias("records"), F.sort_array(F.collect_list("license")).alias("licenses"),
        F.sum(F.when(F.col("license").isNull(), F.col("records")).otherwise(0)).alias("without_license"),
        first["record_id"].alias("kept_record_id"), first["license"].alias("kept_license"),
        F.min(F.when(F.col("license").isin(list(allowed)), F.col("record_id"))).alias("allowed_record_id"))
    return texts.where(F.size("licenses") > 1)
