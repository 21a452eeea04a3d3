import random
import re
from collections import defaultdict

import xxhash
from texts import ODD, documents, edited_copies, made_up

from corpusmill.llm import simhash


def stated(text, shingle=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    grams = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def stated_groups(prints):
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    ordered = sorted(prints)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= 2:
                group[top(a)] = top(b)
    return {p: top(p) for p in prints}


def test_groups_equal_all_pairs_compared(spark):
    base = made_up(120)
    texts = base + ODD + edited_copies(" ".join(made_up(1, 9, 400) * 8), 150) + base[:10] + [t.upper() for t in base[10:20]]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {k: stated(t) for k, t in enumerate(texts)}
    assert {k: r.fingerprint % (1 << 64) for k, r in got.items()} == prints
    groups, least = stated_groups(set(prints.values())), defaultdict(lambda: 1 << 60)
    for k, p in prints.items():
        least[groups[p]] = min(least[groups[p]], k)
    assert {k: r.component_id for k, r in got.items()} == {k: least[groups[p]] for k, p in prints.items()}


def test_links_of_dense_families_connect_all_close_pairs(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(300)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for distance in (1, 2):
        links = simhash.similar_fingerprints(spark.createDataFrame(signed, "fingerprint long"), distance).collect()
        assert all(((a ^ b) % (1 << 64)).bit_count() <= distance for a, b in links)
    from corpusmill.llm.components import connected_components

    found = {r.node % (1 << 64): r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups, sizes = stated_groups(prints), defaultdict(set)
    for p in prints:
        sizes[groups[p]].add(found.get(p, p))
    assert all(len(s) == 1 for s in sizes.values())
    assert len({next(iter(s)) for s in sizes.values()}) == len(sizes)


def test_multiplied_rows_are_never_broadcast(spark, tmp_path):
    spark.range(500).selectExpr("xxhash64(id) AS fingerprint").write.parquet(str(tmp_path / "prints"))
    prints = spark.read.parquet(str(tmp_path / "prints"))
    for joined in (simhash._shared_keys(prints, 2), simhash._stars(prints)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_with_a_row_per_text_are_never_broadcast(spark):
    plan = simhash.near_duplicates(documents(spark, made_up(50)))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search(r"BroadcastHashJoin \[[^]]*\], \[fingerprint", plan)


def test_one_document_of_each_group_stays(spark):
    texts = made_up(20) + made_up(5) + [None, ""]
    docs = documents(spark, texts)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 25]
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark):
    a, b, c, d = made_up(4, 21)
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, a)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (2, c), (3, d)], key=str)
