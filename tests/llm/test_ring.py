from collections import Counter

from texts import ODD, documents, made_up

from corpusmill.llm import ring


def shards(spark, docs, n):
    return {r.doc_id: r.shard for r in ring.ring_shards(docs, n).collect()}


def test_shards_are_even_and_slots_gapless(spark):
    docs = documents(spark, ODD + made_up(490)).select("doc_id", "text")
    rows = ring.ring_shards(docs, 8).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 500 and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_reruns_agree_and_a_new_shard_leaves_most_documents(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    eight, again, nine = shards(spark, docs, 8), shards(spark, docs.repartition(5), 8), shards(spark, docs, 9)
    assert eight == again
    assert sum(eight[k] != nine[k] for k in eight) < 0.45 * len(eight)


def test_repeated_null_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a")] * 9 + [(1, None)] * 8 + [(2, "x")], "doc_id long, shard string")
    sizes = Counter(r.shard for r in ring.ring_shards(docs, 4).collect())
    assert sorted(sizes.values()) == [4, 4, 5, 5]
    assert ring.ring_shards(docs.limit(0), 4).count() == 0


def test_overflow_goes_on_to_the_next_shard_with_room():
    met = ring.clockwise(3)
    cell = next(c for c in range(ring.CELLS) if met[c] == [1, 2, 0])
    assert list(ring.overflow({cell: 6}, [2, 2, 2])) == [(cell, 0, 2, 1, 0), (cell, 2, 4, 2, 0), (cell, 4, 6, 0, 0)]
