"""Global order within large groups, without funnelling a group through one task.

``ordered_row_number`` numbers rows of each group in a given order.  A plain
``row_number()`` over ``Window.partitionBy(group)`` would sort a whole source
in one task.  Instead the order is cut into contiguous ranges: rows are
counted per (group, range), a running sum over that small table gives each
range's offset, and the final numbering is a window inside each range.  The
result equals the plain window, which the tests use as the oracle.

Ranges come from a column that is monotone in the order.  For orders on hex
hashes, the leading hex digits give uniform ranges for free; for other orders,
approximate quantiles of the first order column give the cut points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.config import ExportSpec

MIN_RANGES = 64


def range_count(spark) -> int:
    """Ranges per group: four per shuffle partition (at least 64), so each range's
    window stays a small slice of a group however large the cluster's data is."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_RANGES, 4 * parts)


def hash_prefix_range(hex_col, ranges: int = MIN_RANGES) -> Column:
    """Range id from the first 12 hex digits of a hash: monotone in the hash's order."""
    h = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.floor(F.conv(F.substring(h, 1, 12), 16, 10).cast("double") * ranges / float(1 << 48)).cast("int")


def quantile_ranges(df: DataFrame, group_cols, key: str, ranges: int = MIN_RANGES) -> DataFrame:
    """Cut points per group: approximate quantiles of ``key`` (a small table, ``ranges`` values per group)."""
    qs = [i / ranges for i in range(1, ranges)]
    return df.groupBy(*group_cols).agg(F.percentile_approx(key, qs, max(10000, 10 * ranges)).alias("_cuts"))


def cuts_below(cuts: str, value: Column, most: int) -> Column:
    """How many of the ascending cut points, at most ``most``, are below ``value``, by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(most.bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(cuts, n + step - 1) < value, n + step).otherwise(n))


def ordered_row_number(
    df: DataFrame,
    group_cols,
    order_cols,
    out_col: str = "rn",
    range_col: Column | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col``: 0-based position of each row within its group, in ``order_cols`` order.

    ``range_col`` must be non-decreasing along the order; when absent, cut
    points come from approximate quantiles of the first order column.  The
    offsets table has one row per (group, range), which bounds its broadcast.
    """
    group_cols = list(group_cols)
    ranges = ranges or range_count(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    if range_col is None:
        key = order_cols[0]
        cuts = quantile_ranges(df, group_cols, key, ranges)
        # The cut table holds `ranges` numbers per group, so broadcasting it is bounded.
        df = df.join(F.broadcast(cuts), group_cols, "left")
        range_col = cuts_below("_cuts", F.col(key), ranges)
        df = df.withColumn("_range", range_col).drop("_cuts")
    else:
        df = df.withColumn("_range", range_col)
    counts = df.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per (group, range): bounded by the number of groups times `ranges`.
    df = df.join(F.broadcast(offsets), [*group_cols, "_range"], "inner")
    w = Window.partitionBy(*group_cols, "_range").orderBy(*order)
    return df.withColumn(out_col, (F.col("_offset") + F.row_number().over(w) - 1).cast("bigint")).drop("_range", "_offset")


def order_key(seed: int, tag: str, *parts) -> Column:
    """Lower-case hex SHA-256 of 'seed:tag:part1:part2...', a reproducible shuffle key."""
    cols = [F.lit(str(seed)), F.lit(tag)] + [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]
    return F.sha2(F.concat_ws(":", *cols), 256)


def split_train_validation(df: DataFrame, group_col: str = "source", id_col: str = "line_id", spec: ExportSpec = ExportSpec()) -> DataFrame:
    """Exactly floor(share * n) rows of each group go to 'train', the rest to 'validation'.

    Rows are ranked by the hash of 'seed:split:id', ties by id, so the split is
    reproducible and independent of partitioning.
    """
    keyed = df.withColumn("_h", order_key(spec.seed, "split", id_col))
    ranges = range_count(df.sparkSession)
    ranked = ordered_row_number(keyed, [group_col], ["_h", id_col], out_col="_pos", range_col=hash_prefix_range("_h", ranges), ranges=ranges)
    totals = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_total"))
    # One row per group (source): bounded by the configured sources.
    ranked = ranked.join(F.broadcast(totals), [group_col], "inner")
    # floor(0.9 * n) computed in exact decimal, so 10 rows give 9 and not 8.
    n_train = F.floor(F.col("_total").cast("decimal(38,0)") * F.lit(str(spec.train_share)).cast("decimal(10,6)"))
    return ranked.withColumn("split", F.when(F.col("_pos") < n_train, "train").otherwise("validation")).drop("_h", "_pos", "_total")


def limit_by_size(
    df: DataFrame,
    caps: dict[str, float],
    group_col: str = "dataset",
    order_col: str = "record_id",
    size_col: str = "size_bytes",
    block_rows: int = 1000,
    prior_rows: DataFrame | None = None,
    prior_blocks: DataFrame | None = None,
) -> DataFrame:
    """Keep whole blocks of ``block_rows`` rows while the bytes of earlier blocks stay below the cap.

    Rows are numbered per group in ``order_col`` order; block b holds rows
    1000b..1000b+999.  A block is kept when the bytes of all earlier blocks are
    below the group's cap (MiB), so the last kept block may overshoot.

    ``prior_rows`` (group, rows) and ``prior_blocks`` (group, block, bytes)
    describe rows already numbered in earlier increments of a stream; the
    numbering and the byte totals continue from them.
    """
    numbered = ordered_row_number(df, [group_col], [order_col], out_col="_rn")
    if prior_rows is not None:
        numbered = numbered.join(F.broadcast(prior_rows.withColumnRenamed("rows", "_prior")), [group_col], "left")
        numbered = numbered.withColumn("_rn", F.col("_rn") + F.coalesce(F.col("_prior"), F.lit(0))).drop("_prior")
    numbered = numbered.withColumn("block", F.floor(F.col("_rn") / block_rows).cast("bigint"))
    blocks = numbered.groupBy(group_col, "block").agg(F.sum(size_col).alias("bytes"))
    if prior_blocks is not None:
        blocks = blocks.unionByName(prior_blocks.select(group_col, "block", "bytes")).groupBy(group_col, "block").agg(F.sum("bytes").alias("bytes"))
    cap_expr = F.lit(None).cast("double")
    for name, mib in caps.items():
        cap_expr = F.when(F.col(group_col) == name, F.lit(float(mib) * 1048576.0)).otherwise(cap_expr)
    # The block table has one row per 1,000 rows; its running sum is one small window per group.
    w = Window.partitionBy(group_col).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    kept = (
        blocks.withColumn("_before", F.coalesce(F.sum("bytes").over(w), F.lit(0)))
        .where(F.col("_before") < cap_expr)
        .select(group_col, "block")
    )
    return numbered.join(kept, [group_col, "block"], "left_semi").drop("_rn")
