from pyspark.sql import functions as F
from texts import ODD, documents, made_up

from corpusmill.llm import winnowing


def least_per_window(hashes, width):
    """Kept (hash, position) pairs by looking at every window on its own."""
    kept = []
    for i in range(max(1, len(hashes) - width + 1) if hashes else 0):
        best = min((h, -k) for k, h in enumerate(hashes[i:i + width], i))
        kept.append((best[0], -best[1]))
    return list(dict.fromkeys(kept))


def test_least_hash_of_every_window_is_kept_with_its_position(spark):
    docs = documents(spark, ODD + made_up(40) + ["one two three " * 30])
    single = docs.select("doc_id", winnowing.winnow(F.col("text"), 3, 1).alias("all"), *(
        F.struct(winnowing.kept_positions(winnowing.winnow(F.col("text"), 3, w)).alias("at"), winnowing.winnow(F.col("text"), 3, w).alias("kept")).alias(f"w{w}") for w in (4, 7)))
    for r in single.collect():
        hashes = [p >> 32 for p in r["all"]]
        for width in (4, 7):
            want = least_per_window(hashes, width)
            assert [(p >> 32, at) for p, at in zip(r[f"w{width}"].kept, r[f"w{width}"].at)] == want


def test_shared_passage_is_always_found(spark):
    passage = " ".join(made_up(1, 8, 12)[0].split()[:6])
    assert len(passage.split()) >= 5
    passage += " tail" * (6 - len(passage.split()))
    texts = [f"{a} {passage} {b}" for a, b in zip(made_up(50, 11), made_up(50, 12))]
    sets = [set(r[0]) for r in documents(spark, texts).select(winnowing.kept_hashes(winnowing.winnow(F.col("text")))).collect()]
    assert set.intersection(*sets)


def test_likeness_of_texts(spark):
    text = " ".join(made_up(3, words=200))
    rows = [(1, text, text, text + " and more", "x"), (2, None, "", text, "x"), (3, "one two", "one two!", "two one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string, other string, row string")
    got = {r.doc_id: r for r in winnowing.with_likenesses(docs, "text", ("same", "other")).collect()}
    assert all(r.near_same == 1.0 and r.same_fingerprint == r.fingerprint for r in got.values())
    assert 0.9 < got[1].near_other < 1 and got[2].near_other == got[3].near_other == 0 and got[3].row == "x"
    assert winnowing.with_likenesses(docs.limit(0), "text", ("same",)).count() == 0
