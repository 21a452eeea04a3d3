"""Buckets, shuffles, next-fit packing, tail folding, range-split numbering and the size cap."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpusmill.operators import layout as lay
from corpusmill.operators.ordering import limit_by_size, ordered_row_number


def packed(spark, counts, cap):
    rows = [("s", 0, i, i, c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "source string, bucket int, doc_id long, pos long, token_count long")
    return df


def shard_sizes(df):
    got = {}
    for r in df.collect():
        got[r.shard] = got.get(r.shard, 0) + 1
    return [got[k] for k in sorted(got)]


@pytest.mark.parametrize("counts,cap,before,after", [
    ([10] * 9, 160, [4, 4, 1], [4, 5]),
    ([10] * 10, 160, [4, 4, 2], [4, 4, 2]),
    ([10] * 7, 120, [3, 3, 1], [3, 3, 1]),
    ([10] * 3, 20, [1, 1, 1], [1, 1, 1]),
    ([3] * 4, 20, [1, 1, 1, 1], [1, 1, 1, 1]),
])
def test_pack_and_merge_examples(spark, counts, cap, before, after):
    p = lay.pack_shards(packed(spark, counts, cap), cap, 4)
    assert shard_sizes(p) == before
    assert shard_sizes(lay.merge_tail_shard(p)) == after


def test_next_fit_reference():
    rnd = random.Random(7)
    for _ in range(200):
        sizes = np.array([rnd.randint(0, 50) for _ in range(rnd.randint(0, 40))], dtype=np.int64)
        cap = rnd.randint(1, 120)
        want, shard, used, rows = [], 0, 0, 0
        for s in sizes:
            if rows > 0 and used + s > cap:
                shard, used, rows = shard + 1, 0, 0
            used += s
            rows += 1
            want.append(shard)
        assert list(lay.next_fit(sizes, cap)[0]) == want
        half = len(sizes) // 2
        first, state = lay.next_fit(sizes[:half], cap)
        rest, _ = lay.next_fit(sizes[half:], cap, *state)
        assert list(first) + list(rest) == want


def test_bucket_edges(spark):
    df = spark.createDataFrame([(i, "s", [1] * n) for i, n in enumerate([0, 128, 129, 1024, 1025])], "doc_id long, source string, tokens array<int>")
    assert [r.bucket for r in lay.bucket_by_length(df).orderBy("doc_id").collect()] == [0, 0, 1, 3, 4]


def test_shuffles_follow_hash_order(spark):
    df = spark.createDataFrame([("s", 1, i, 5) for i in range(50)], "source string, bucket int, doc_id long, token_count long")
    got = {r.doc_id: r.pos for r in lay.shuffle_in_bucket(df.repartition(7)).collect()}
    order = sorted(range(50), key=lambda i: (hashlib.sha256(f"42:bucket:1:{i}".encode()).hexdigest(), i))
    assert got == {d: p for p, d in enumerate(order)}
    df2 = df.withColumn("shard", F.lit(3))
    got2 = {r.doc_id: r.idx for r in lay.shuffle_in_shard(df2).collect()}
    order2 = sorted(range(50), key=lambda i: (hashlib.sha256(f"42:shard:1:3:{i}".encode()).hexdigest(), i))
    assert got2 == {d: p for p, d in enumerate(order2)}


def test_range_split_numbering_equals_plain_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), rnd.randint(0, 10_000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, id long")
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")) - 1)
    want = {r.id: r.rn for r in plain.collect()}
    for parts in (1, 7):
        got = {r.id: r.rn for r in ordered_row_number(df.repartition(parts), ["g"], ["k", "id"], ranges=16).collect()}
        assert got == want


def test_limit_by_size_blocks(spark):
    rnd = random.Random(5)
    rows = [("a" if i % 3 else "b", i, rnd.randint(0, 5000)) for i in range(7000)]
    df = spark.createDataFrame(rows, "dataset string, record_id long, size_bytes long")
    caps = {"a": 3.0, "b": 1.0}
    want = set()
    for ds in ("a", "b"):
        mine = sorted((r for r in rows if r[0] == ds), key=lambda r: r[1])
        written = 0
        for b in range(0, len(mine), 1000):
            if written >= caps[ds] * 1048576:
                break
            block = mine[b:b + 1000]
            want.update((ds, r[1], b // 1000) for r in block)
            written += sum(r[2] for r in block)
    got = {(r.dataset, r.record_id, r.block) for r in limit_by_size(df, caps, block_rows=1000).collect()}
    assert got == want


def test_packing_across_batches_and_partitions(spark):
    rnd = random.Random(11)
    rows = []
    for b in range(3):
        for i in range(5000):
            rows.append(("s", b, b * 10_000 + i, i, rnd.randint(0, 40)))
    df = spark.createDataFrame(rows, "source string, bucket int, doc_id long, pos long, token_count long").repartition(5)
    cap = 700
    want = {}
    for b in range(3):
        shard, used, n = 0, 0, 0
        for _, _, doc, _, t in sorted((r for r in rows if r[1] == b), key=lambda r: r[3]):
            if n > 0 and used + 4 * t > cap:
                shard, used, n = shard + 1, 0, 0
            used += 4 * t
            n += 1
            want[doc] = shard
    got = {r.doc_id: r.shard for r in lay.pack_shards(df, cap, 4).collect()}
    assert got == want


def test_lanes_of_any_size_give_the_sequential_shards(spark):
    rnd = random.Random(13)
    rows, want = [], {}
    for bucket, most in enumerate([40, 3, 900, 0]):
        order = [rnd.choice([0, rnd.randint(0, most)]) for _ in range(600)]
        rows += [("s", bucket, bucket * 1000 + i, i, t) for i, t in enumerate(order)]
        shards = lay.next_fit(np.array(order, dtype=np.int64) * 4, 1000)[0]
        want |= {bucket * 1000 + i: int(k) for i, k in enumerate(shards)}
    df = spark.createDataFrame(rows, "source string, bucket int, doc_id long, pos long, token_count long")
    for lane_rows in (7, 100, 599, 10_000):
        assert {r.doc_id: r.shard for r in lay.pack_shards(df, 1000, 4, lane_rows).collect()} == want, lane_rows
