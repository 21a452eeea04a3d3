import math

import numpy as np

from corpusmill.llm import hnsw, near_vectors
from corpusmill.llm.hnsw import Graph


def stated(rows):
    """Links and groups by comparing all pairs."""
    sound = {k: np.array(v, float) for k, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    label = {k: lab for k, lab, _ in rows}
    links = {k: {j for j, w in sound.items() if k in sound and j != k and label[j] == label[k] and len(w) == len(sound[k])
                 and sound[k] @ w / np.linalg.norm(w) / np.linalg.norm(sound[k]) >= 0.93} for k, *_ in rows}
    group = {k: k for k in links}
    while True:
        now = {k: min([group[k], *(group[j] for j in links[k])]) for k in links}
        if now == group:
            return {k: (len(links[k]), group[k]) for k in links}
        group = now


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for label in (1, 2, None):
        for centre in rng.normal(size=(60, 16)):
            for _ in range(rng.choice([1, 1, 2, 12])):
                rows.append((label, (centre + rng.normal(size=16) * 0.12).astype(np.float32).tolist()))
    rows += [(1, rows[0][1])] * 40 + [(1, None), (1, []), (1, [0.0] * 16), (1, [1.0] * 15 + [None]), (2, [math.nan] * 16), (2, [math.inf] * 16), (2, [1.0, 2.0]), (2, [2.0, 4.0])]
    rows = [(k, *r) for k, r in enumerate(rows)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, n_links int").repartition(3)
    for size in (50, 20_000):
        got = near_vectors.near_duplicate_vectors(vectors, shard_rows=size, query_rows=2 * size).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == stated(rows) and len(got) == len(rows)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near_vectors.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_recall_on_vectors_without_clusters():
    x = np.random.default_rng(1).normal(size=(3000, 32))
    x = np.concatenate([x, x[:400] + np.random.default_rng(2).normal(size=(400, 32)) * 0.1])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = Graph(x)
    found = {pair for who, node in graph.near(x, 0.93) for pair in zip(who.tolist(), node.tolist())}
    true = set(zip(*(a.tolist() for a in np.nonzero(x @ x.T >= 0.9301))))
    assert len(true & found) >= 0.98 * len(true)


def test_large_family_is_linked_whole_in_blocks(monkeypatch):
    monkeypatch.setattr(hnsw, "PAIRS", 100_000)
    monkeypatch.setattr(hnsw, "FOLLOWED", 500)
    rng = np.random.default_rng(6)
    x = rng.normal(size=32) + rng.normal(size=(1500, 32)) * 0.1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = sum(len(who) for who, _ in Graph(x).near(x, 0.93))
    assert found >= 0.99 * (x @ x.T >= 0.9301).sum()
