"""Mixing sources to target weights along a curriculum.

Every source has a target in words and a schedule that says how strongly it is
asked for at each point of the training.  The integral of the schedule is the
source's cumulative demand; the documents of a source, in a fixed random
order, meet that demand one after the other, and inverting it gives each
document its position in the training run.  A source asked for more than it
holds is read again, at most ``REPEATS`` times in all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.common import saved

WEIGHTS = (5.0, 2.0, 1.0)
REPEATS = 3
CELLS = 1024  # ranges of a source's random order that are summed apart
STEPS = 64  # straight pieces by which cumulative demand is inverted


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> dict[str | None, float]:
    """Words to take from each source: shares by weight of all words there are, at most ``repeats`` times its size.

    Sources take the weights in turn, by code point, a null source last.  What
    a source can't supply is shared out again among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    found, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        whole = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / whole > repeats * sizes[s]}
        if not full:
            return found | {s: left * weight[s] / whole for s in open_}
        found |= {s: float(repeats * sizes[s]) for s in full}
        left, open_ = left - sum(repeats * sizes[s] for s in full), open_ - full
    return found


def schedule(rank: int, sources: int) -> list[float]:
    """Relative demand at the start and the end of training: sources early in the list are asked for more at the end."""
    late = 1 - rank / max(1, sources - 1) if sources > 1 else 0.5
    return [1.5 - late, 0.5 + late]


def _inverse(weights: list[float]) -> list[float]:
    """Training positions at which 0/STEPS ... STEPS/STEPS of a source's demand has been asked for."""
    at = np.linspace(0, 1, 1025)
    demand = np.interp(at, np.linspace(0, 1, len(weights)), weights)
    asked = np.concatenate([[0], np.cumsum((demand[1:] + demand[:-1]) / 2)])
    return np.interp(np.linspace(0, 1, STEPS + 1), asked / asked[-1], at).tolist()


def planned(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS, doc_id: str = "doc_id", source: str = "source", text: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``, ``copies``, ``taken`` words and ``positions``.

    A size counts the runs without ASCII white space (null: 0).  ``positions``
    holds the training position, 0 to 1, of each copy.  Documents without
    words are taken as often as their whole source is.  One row per source and
    the sums of at most ``CELLS`` ranges per source are all that is gathered.
    Columns named in ``carried`` come along.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("size"), F.xxhash64(doc_id, text).alias("_place"), *carried), "mixing")
    cell = F.shiftrightunsigned("_place", 54)
    sums = rows.groupBy("source", cell.alias("_cell")).agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    sizes = {r[0]: r[1] for r in sums.groupBy("source").agg(F.sum("_sum")).collect()}
    names, want = sorted(sizes, key=lambda s: (s is None, s or "")), targets(sizes, weights, repeats)
    table = docs.sparkSession.createDataFrame(
        [(s, sizes[s], want[s], _inverse(schedule(k, len(names)))) for k, s in enumerate(names)],
        "source string, source_size long, target double, _inverse array<double>")
    within = Window.partitionBy("source", "_cell").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_cell", cell).withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.alias("r").join(offsets.alias("o"), F.expr("r.source <=> o.source AND r._cell = o._cell")).select("r.*", "o._before")
    rows = rows.alias("r").join(table.alias("t"), F.expr("r.source <=> t.source")).select("r.*", "source_size", "target", "_inverse")
    # A copy is taken when the middle of its words is still within the target.
    middle = F.expr("_before + _within + size / 2")
    rows = rows.withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(repeats), F.when(F.col("source_size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(1))).cast("int"))
    asked = lambda k: F.least(F.lit(1.0), (middle + k * F.col("source_size")) / F.greatest("target", F.lit(1.0))) * STEPS
    step = lambda k: F.least(F.floor(asked(k)), F.lit(STEPS - 1)).cast("int")
    position = lambda k: F.get("_inverse", step(k)) + (asked(k) - step(k)) * (F.get("_inverse", step(k) + 1) - F.get("_inverse", step(k)))
    return rows.withColumn("taken", F.col("size") * F.col("copies")).withColumn(
        "positions", F.slice(F.array(*(position(k) for k in range(repeats))), F.lit(1), F.col("copies"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken", "positions", *carried)


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """The documents in training order, each as often as the mix takes it; written to files, they keep that order.

    Every row has a plan of its own, also where ids are null or repeated.
    """
    numbered = saved(docs.withColumn("_mixed_row", F.monotonically_increasing_id()), "mixing-rows")
    plan = planned(numbered, weights, repeats, carried=("_mixed_row",)).select("_mixed_row", F.explode("positions").alias("_mixed_position"))
    order = ["_mixed_position", "_mixed_row"]
    return numbered.join(plan, "_mixed_row").repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)
