"""Near-duplicate embeddings: small-world graphs per shard, every shard queried, links joined to components.

The vectors of a label are split into shards small enough for one task.  Every
vector queries every shard of its label; the beam of a graph is widened until
an audit against brute force passes.  What a task returns is bounded by its
rows: link counts per query, and one link per vector that keeps the groups
connected, however many pairs a family of near-copies has.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import saved, ship_package
from corpusmill.llm.components import connected_components
from corpusmill.llm.hnsw import Graph

SHARD_ROWS = 20_000
QUERY_ROWS = 50_000


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _join(root: np.ndarray, query: np.ndarray, member: np.ndarray) -> None:
    """Members that share a query get the same root, the least of theirs."""
    least = np.full(query.max(initial=0) + 1, len(root))
    while True:
        np.minimum.at(least, query, root[member])
        apart = root[member] != least[query]
        if not apart.any():
            return
        np.minimum.at(root, root[member[apart]], least[query[apart]])
        while (root != root[root]).any():
            root[:] = root[root]


def _shard_links(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        members, queries = rows[~rows["asks"]].sort_values("id"), rows[rows["asks"]].sort_values("id")
        if members.empty or queries.empty:
            return pd.DataFrame({"id": [], "n": [], "other": []}).astype("int64")
        x, q = _unit(members["embedding"]), _unit(queries["embedding"])
        ids, asking, copies = members["id"].to_numpy(), queries["id"].to_numpy(), members["copies"].to_numpy()
        counts, linked_to, root = np.zeros(len(q), np.int64), np.full(len(q), -1), np.arange(len(x))
        for who, node in Graph(x).near(q, cosine - 1e-4):
            exact = np.concatenate([np.einsum("ij,ij->i", q[who[a:a + 50_000]], x[node[a:a + 50_000]]) >= cosine for a in range(0, len(who), 50_000)] or [np.empty(0, bool)])
            exact &= asking[who] != ids[node]
            who, node = who[exact], node[exact]
            counts += np.bincount(who, weights=copies[node], minlength=len(q)).astype(np.int64)
            linked_to[who] = node
            _join(root, who, node)
        linked, hung = linked_to >= 0, root != np.arange(len(x))
        return pd.DataFrame({
            "id": np.concatenate([asking[linked], ids[hung]]), "n": np.concatenate([counts[linked], np.zeros(hung.sum(), np.int64)]),
            "other": np.concatenate([ids[root[linked_to[linked]]], ids[root[hung]]])})

    return links


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row; vectors are compared within equal, non-null labels only.

    Equal vectors are compared once for all their copies.  A vector that is
    null, empty or zero or holds a null or non-finite component, and one
    without an id or label, has no links and is its own component.  Vectors of
    different lengths aren't linked.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", "embedding")
    sound = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)")
    distinct = saved(vectors.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    size = F.size("embedding").alias("size")
    counts = distinct.groupBy("label", size).count().select(
        "label", "size", F.ceil(F.col("count") / shard_rows).cast("int").alias("shards"), F.ceil(F.col("count") / query_rows).cast("int").alias("blocks"))
    rows = distinct.select("*", size).join(counts, ["label", "size"])
    own = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = rows.select("label", "size", "id", "copies", "embedding", F.lit(False).alias("asks"), own(1, "shards").alias("shard"), every("blocks").alias("block"))
    queries = rows.select("label", "size", "id", "copies", "embedding", F.lit(True).alias("asks"), every("shards").alias("shard"), own(2, "blocks").alias("block"))
    found = saved(members.union(queries).groupBy("label", "size", "shard", "block").applyInPandas(_shard_links(cosine), "id long, n long, other long"), "vector-links")
    groups = connected_components(found.select("id", "other"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = vectors.withColumn("label", F.when(F.col("vec_id").isNotNull(), F.col("label"))).join(named, ["label", "embedding"], "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
