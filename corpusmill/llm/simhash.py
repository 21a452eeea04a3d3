"""Near-duplicate texts by SimHash: fingerprints over word shingles, linked when few bits differ.

A fingerprint is cut into so few segments that one segment of any linked pair
differs by at most one bit.  Each segment is indexed as it is and with each of
its bits left open; pairs that meet under such a key are compared in full.
Keys that many different fingerprints share (a large family of edited copies)
would make pairs with the square of their number, so there the fingerprints
are grouped by the values one bit away from them instead: two fingerprints
have such a value in common exactly when at most two bits differ.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpusmill.llm.common import saved, with_text_columns, word_blocks
from corpusmill.llm.components import connected_components

SEED = 42
PAIRED = 64  # different fingerprints that may share a key and still be compared pair by pair


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint: bit i is set when it is set in over half of the shingle hashes.

    Words are runs without ASCII white space, A-Z lowered; a shorter text is
    one shingle, and a null or blank one has fingerprint 0.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for block in word_blocks((text or "").encode().lower()):
        words += block
        hashes = [xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(islice(words, k, None) for k in range(shingle)))]
        if hashes:
            ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
            words = words[len(words) - shingle + 1:]
    if not total and words:
        return xxh64_intdigest(b" ".join(words), SEED)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0]) if total else 0


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """Append the SimHash of each whole text as a signed long."""
    return with_text_columns(docs, text, f"`{column}` long", lambda: lambda t: (int(np.uint64(simhash(t, shingle)).astype(np.int64)),))


def _segment_keys(prints: DataFrame, distance: int) -> DataFrame:
    """One row per segment as it is (``slot`` ends in ``width``) and per bit left open, whose value is in ``bit``."""
    segments = distance // 2 + 1
    width = -(-64 // segments)
    mask = -1 if width == 64 else (1 << width) - 1
    return prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(segments * (width + 1) - 1))).alias("slot")).selectExpr(
        "fingerprint", "slot", f"slot % {width + 1} = {width} AS whole",
        f"shiftrightunsigned(fingerprint, slot div {width + 1} * {width}) & {mask}L AS segment",
        f"CASE WHEN slot % {width + 1} < {width} THEN shiftleft(1L, slot % {width + 1}) ELSE 0L END AS open",
    ).selectExpr("fingerprint", "slot", "whole", "segment & ~open AS key", "segment & open != 0 AS bit")


def _shared_keys(prints: DataFrame, distance: int) -> DataFrame:
    """The segment keys that different fingerprints have in common, with the number ``n`` of those."""
    keys = _segment_keys(prints, distance)
    shared = keys.groupBy("slot", "key").agg(F.count("*").alias("n"), (F.min("bit") != F.max("bit")).alias("mixed"), F.first("whole").alias("whole"))
    shared = shared.where("n > 1 AND (whole OR mixed)").select("slot", "key", "n")
    # Sizes are estimated before rows are multiplied: without the hint, all keys of a small table would be broadcast.
    return keys.join(shared.hint("merge"), ["slot", "key"])


def _stars(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` of fingerprints to the least one that has a value at most one bit away in common with them."""
    around = prints.selectExpr("fingerprint", "explode(sequence(0, 64)) AS bit").selectExpr(
        "fingerprint", "fingerprint ^ (CASE WHEN bit < 64 THEN shiftleft(1L, bit) ELSE 0L END) AS middle")
    centres = around.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return around.join(centres.hint("merge"), "middle").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b")


def similar_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that connect all pairs at most ``distance`` (1 or 2) bits apart.

    ``prints`` has distinct ``fingerprint`` values.  Every link is a true pair;
    in large families a pair may be connected through others instead.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    members = saved(_shared_keys(prints, distance), "simhash-keys")
    few = members.where(F.col("n") <= PAIRED)
    pairs = few.alias("x").join(few.alias("y").hint("merge"), ["slot", "key"]).where(
        "x.fingerprint < y.fingerprint AND (x.whole OR x.bit != y.bit)"
        f" AND bit_count(x.fingerprint ^ y.fingerprint) <= {distance}"
    ).selectExpr("x.fingerprint AS a", "y.fingerprint AS b")
    stars = _stars(members.where(F.col("n") > PAIRED).select("fingerprint").distinct())
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest id reachable over links, its own included) per document.

    Equal fingerprints are linked, also those of null and blank texts.  A null
    id takes part in its group but never names it; a group of null ids only
    has a null component.  Repeated rows come back once each.
    """
    prints = saved(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle, "text").drop("text"), "simhash")
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = similar_fingerprints(firsts.select("fingerprint"), distance)
    groups = connected_components(links)
    # These tables have a row per text: the hints keep them from being gathered on the driver.
    least = groups.join(firsts.hint("merge"), groups.node == firsts.fingerprint).groupBy("component").agg(F.min("first_id").alias("least_id"))
    linked = groups.join(least, "component").select(F.col("node").alias("fingerprint"), "least_id")
    named = firsts.join(linked.hint("merge"), "fingerprint", "left").select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Exactly one row of each near-duplicate group: the one with the least id, nulls last.

    Rows are told apart by a number of their own, so ids may be null, repeated
    or shared by different texts.  Among rows of one id a hash of all columns decides.
    """
    rows = saved(with_fingerprints(docs.withColumn("_row", F.monotonically_increasing_id()), shingle, column="_print"), "simhash-rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.xxhash64(*docs.columns), F.col("_row").alias("row"))
    firsts = saved(rows.groupBy(F.col("_print").alias("fingerprint")).agg(F.min(order).alias("first")), "simhash-firsts")
    groups = connected_components(similar_fingerprints(firsts.select("fingerprint"), distance))
    kept = firsts.join(groups, groups.node == firsts.fingerprint, "left").groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first"))
    return rows.join(kept.select(F.col("first.row").alias("_row")), "_row", "left_semi").select(docs.columns)
