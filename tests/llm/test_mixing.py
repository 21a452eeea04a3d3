from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from texts import ODD, documents, made_up

from corpusmill.llm import mixing
from corpusmill.llm.common import saved, with_order


def test_targets_follow_weights_up_to_the_repeat_limit():
    assert mixing.targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 187.5, "b": 75, None: 37.5})
    assert mixing.targets({"a": 10, "b": 100, None: 190}) == pytest.approx({"a": 30, "b": 180, None: 90})
    assert mixing.targets({"a": 0}) == {"a": 0} and mixing.targets({}) == {}


def test_taken_words_meet_the_targets(spark):
    docs = documents(spark, ODD + made_up(900), sources=("s1", "s2", "s2", "s2", "s10", None))
    rows = mixing.planned(docs).collect()
    again = {r.doc_id: (r.taken, r.positions) for r in mixing.planned(docs.repartition(7)).collect()}
    assert {r.doc_id: (r.taken, r.positions) for r in rows} == again and len(rows) == 910
    taken, size, want = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and len(r.positions) == r.copies and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
        size[r.source] += r.size
        want[r.source] = r.target
    assert want == pytest.approx(mixing.targets(size))
    assert all(abs(taken[s] - want[s]) <= 60 for s in want)
    early = [p for r in rows if r.source is None for p in r.positions]
    late = [p for r in rows if r.source == "s1" for p in r.positions]
    assert sum(early) / len(early) < 0.45 < 0.55 < sum(late) / len(late)


def test_mixed_documents_are_repeated_in_training_order(spark):
    docs = documents(spark, ODD + made_up(60))
    copies = {r.doc_id: r.copies for r in mixing.planned(docs).collect()}
    got = defaultdict(int)
    out = mixing.mixed(docs)
    for r in out.collect():
        got[r.doc_id] += 1
    assert got == {k: n for k, n in copies.items() if n} and out.columns == docs.columns
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_rows_without_ids_are_planned_one_by_one(spark):
    docs = documents(spark, made_up(500)).withColumn("doc_id", F.lit(None).cast("long")).withColumn("_id", F.lit(1))
    copies = Counter(r.text for r in mixing.mixed(docs).collect())
    plan = mixing.planned(docs, carried=("text",)).collect()
    assert copies == Counter({r.text: r.copies for r in plan if r.copies}) and sum(copies.values()) > 300


def test_order_of_training_outlives_files(spark):
    docs = documents(spark, made_up(300))
    plan = {r.doc_id: list(r.positions) for r in mixing.planned(docs).collect()}
    back = with_order(saved(mixing.mixed(docs), "mixing-test"), "at")
    order = [r.doc_id for r in back.orderBy("at").collect()]
    assert order == [doc_id for _, doc_id in sorted((p, doc_id) for doc_id, positions in plan.items() for p in positions)]
