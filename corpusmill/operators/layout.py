"""Training-export layout: length buckets, reproducible shuffles and shard packing.

Order keys are SHA-256 hashes of 'seed:tag:...' strings, so every permutation
is reproducible and independent of how rows are partitioned.

Packing is next fit, which is sequential within a (source, bucket): a shard
boundary depends on the previous one, so dividing a running sum by the cap is
not the same.  Only narrow rows (id, position, size) reach the packing step, in
lanes of bounded length that are packed in parallel; the boundaries are found
with prefix sums and one binary search per shard.  The payload (texts and
token arrays) is joined back afterwards and shuffled once, into shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.config import ExportSpec
from corpusmill.operators.ordering import hash_prefix_range, order_key, ordered_row_number, range_count
from corpusmill.session import ship_package


def bucket_by_length(df: DataFrame, buckets=ExportSpec().buckets, tokens_col: str = "tokens") -> DataFrame:
    """``token_count`` and the first inclusive range holding it; rows in no range are dropped."""
    tc = F.size(F.col(tokens_col)).cast("bigint") if tokens_col in df.columns else F.col("token_count")
    out = df.withColumn("token_count", tc)
    expr = F.lit(None).cast("int")
    for i, (lo, hi) in reversed(list(enumerate(buckets))):
        expr = F.when(F.col("token_count").between(lo, hi), F.lit(i)).otherwise(expr)
    return out.withColumn("bucket", expr).where(F.col("bucket").isNotNull())


def shuffle_in_bucket(df: DataFrame, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """``pos``: 0-based position in the order of sha256('seed:bucket:<bucket>:<id>'), ties by id."""
    keyed = df.withColumn("_k", order_key(seed, "bucket", "bucket", id_col))
    ranges = range_count(df.sparkSession)
    out = ordered_row_number(keyed, ["source", "bucket"], ["_k", id_col], out_col="pos", range_col=hash_prefix_range("_k", ranges), ranges=ranges)
    return out.drop("_k")


LANE_ROWS = 500_000  # positions of a bucket's order that one task packs


def next_fit(sizes: np.ndarray, cap: int, shard: int = 0, used: int = 0, rows: int = 0):
    """Shard number of each row, in order, continuing from a shard that already
    holds ``rows`` rows and ``used`` bytes.

    A new shard starts when a shard that holds rows plus the next row would
    exceed ``cap``; a row larger than the cap gets a shard of its own.  Each
    shard's rows are found with one binary search over prefix sums.  Returns
    the shard numbers and the state after the last row.
    """
    n = len(sizes)
    out = np.zeros(n, dtype=np.int32)
    prefix = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=prefix[1:])
    start = 0
    while start < n:
        room = cap - used
        end = int(np.searchsorted(prefix, prefix[start] + room, side="right")) - 1
        if end <= start:
            if rows > 0:
                shard, used, rows = shard + 1, 0, 0
                continue
            end = start + 1
        out[start:end] = shard
        used += int(prefix[end] - prefix[start])
        rows += end - start
        start = end
        if start < n:
            shard, used, rows = shard + 1, 0, 0
    return out, (shard, used, rows)


def lane_outcomes(sizes: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What next fit does to a lane of rows, by where in the lane its first new shard starts.

    Returns, per step: the least bytes before that start, the shards started in
    the lane, and the bytes in the last of them at the lane's end.  Walks from
    different starts soon meet at the same boundary, so there are few steps.
    """
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    n = len(sizes)
    following = np.maximum(np.arange(1, n + 1), np.searchsorted(prefix, prefix[:-1] + cap, side="right") - 1)
    first = np.arange(min(n, int(np.searchsorted(prefix, cap, side="right"))))
    last, started = first.copy(), np.ones(len(first), dtype=np.int64)
    while (going := following[last] < n).any():
        last = np.where(going, following[last], last)
        started += going
    new = np.concatenate([[True], (last[1:] != last[:-1]) | (started[1:] != started[:-1])])
    return prefix[first[new]], started[new], prefix[n] - prefix[last[new]]


def pack_shards(df: DataFrame, shard_bytes: int = 104_857_600, bytes_per_token: int = 4, lane_rows: int = LANE_ROWS) -> DataFrame:
    """Next-fit packing of each (source, bucket) in ``pos`` order: (source, bucket, doc_id, token_count, shard).

    The order is cut into lanes of ``lane_rows`` positions.  Each lane is first
    summed up by its few possible outcomes; a walk over those alone gives the
    shard that is open where each lane begins, and from there all lanes are
    packed side by side.  The result is that of one walk over all rows,
    whatever the lane size.
    """
    ship_package(df.sparkSession)
    cap, lane = int(shard_bytes), ["source", "bucket", "lane"]
    rows = df.select(
        "source", F.col("bucket").cast("int").alias("bucket"), "doc_id", "pos", F.col("token_count").cast("bigint").alias("token_count"),
        F.floor(F.col("pos") / lane_rows).cast("bigint").alias("lane"))

    def sizes(pdf: pd.DataFrame) -> np.ndarray:
        return pdf["token_count"].to_numpy(dtype=np.int64) * int(bytes_per_token)

    def sum_up(pdf: pd.DataFrame) -> pd.DataFrame:
        size = sizes(pdf.sort_values("pos"))
        before, started, held = lane_outcomes(size, cap)
        return pd.DataFrame({
            "source": pdf["source"].iloc[0], "bucket": pdf["bucket"].iloc[0], "lane": pdf["lane"].iloc[0],
            "total": size.sum(), "before": before, "started": started, "held": held})

    def open_shards(pdf: pd.DataFrame) -> pd.DataFrame:
        shard, used, out = -1, cap + 1, []  # as if a full shard came before the first
        for at, steps in pdf.groupby("lane", sort=True):
            out.append((pdf["source"].iloc[0], pdf["bucket"].iloc[0], at, shard, used))
            steps = steps.sort_values("before")
            if used + steps["total"].iloc[0] <= cap:
                used += int(steps["total"].iloc[0])
            else:
                step = max(0, int(np.searchsorted(steps["before"], cap - used, side="right")) - 1)
                shard, used = shard + int(steps["started"].iloc[step]), int(steps["held"].iloc[step])
        return pd.DataFrame(out, columns=["source", "bucket", "lane", "open_shard", "open_bytes"])

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        shard, _ = next_fit(sizes(pdf), cap, int(pdf["open_shard"].iloc[0]), int(pdf["open_bytes"].iloc[0]), 1)
        return pdf[["source", "bucket", "doc_id", "token_count"]].assign(shard=shard)

    outcomes = rows.groupBy(lane).applyInPandas(sum_up, "source string, bucket int, lane long, total long, before long, started long, held long")
    opened = outcomes.groupBy("source", "bucket").applyInPandas(open_shards, "source string, bucket int, lane long, open_shard int, open_bytes long")
    same = F.expr("r.source <=> o.source AND r.bucket = o.bucket AND r.lane = o.lane")
    return rows.alias("r").join(opened.alias("o"), same).select("r.*", "open_shard", "open_bytes").groupBy(lane).applyInPandas(
        pack, "source string, bucket int, doc_id long, token_count long, shard int")


def merge_tail_shard(packed: DataFrame) -> DataFrame:
    """With two or more shards, fold the last into the one before when it holds
    fewer rows than half (integer division) of the first shard."""
    sizes = packed.groupBy("source", "bucket", "shard").agg(F.count(F.lit(1)).alias("n"))
    per = sizes.groupBy("source", "bucket").agg(
        F.max("shard").alias("last"),
        F.max(F.when(F.col("shard") == 0, F.col("n"))).alias("first_n"),
        F.count(F.lit(1)).alias("shards"),
    )
    last_n = sizes.join(per, ["source", "bucket"]).where(F.col("shard") == F.col("last")).select(
        "source", "bucket", "last", "first_n", "shards", F.col("n").alias("last_n")
    )
    fold = last_n.where((F.col("shards") >= 2) & (F.col("last_n") < F.floor(F.col("first_n") / 2))).select("source", "bucket", "last")
    # One row per (source, bucket) at most: bounded by sources times buckets.
    out = packed.join(F.broadcast(fold), ["source", "bucket"], "left")
    shard = F.when(F.col("last").isNotNull() & (F.col("shard") == F.col("last")), F.col("shard") - 1).otherwise(F.col("shard"))
    return out.withColumn("shard", shard.cast("int")).drop("last")


def shuffle_in_shard(df: DataFrame, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """``idx``: 0-based position within the shard in the order of sha256('seed:shard:<bucket>:<shard>:<id>').

    A shard holds at most one cap of tokens, so a window per shard is bounded.
    """
    keyed = df.withColumn("_k", order_key(seed, "shard", "bucket", "shard", id_col))
    w = Window.partitionBy("source", "bucket", "shard").orderBy("_k", id_col)
    return keyed.withColumn("idx", (F.row_number().over(w) - 1).cast("bigint")).drop("_k")


def layout(encoded: DataFrame, spec: ExportSpec = ExportSpec(), id_col: str = "doc_id") -> DataFrame:
    """Bucket, shuffle, pack, fold the tail and order within shards: (source, bucket, doc_id, token_count, shard, idx)."""
    b = bucket_by_length(encoded, spec.buckets).select("source", id_col, "token_count", "bucket")
    pos = shuffle_in_bucket(b, spec.seed, id_col)
    return shuffle_in_shard(merge_tail_shard(pack_shards(pos, spec.shard_bytes, spec.bytes_per_token)), spec.seed, id_col)
