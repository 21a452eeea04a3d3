"""Collocations against counting every phrase in a dictionary, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from texts import ODD

from corpusmill.llm import collocations as co


def all_phrases(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        found = counts[lang or "und"]
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts


def closest(rows, least, most):
    out = []
    for lang, counts in all_phrases(rows).items():
        found = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in found.items():
            if not any(100 * b >= 80 * a and inside(p, q) for q, b in found.items()):
                score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p, -a, left, right, counts[()], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(8)
    words = ["The", "the", "New", "york", "of", "cat", "sat", "été", "中文", "\x00", "x-1", "and\t"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, k=60)) + rng.choice([".", "!\n", ""]) + " in New York city hall") for _ in range(120)]
    return rows + [("en", t) for t in ODD] + [("de", None), ("en", "of the " * 2000)]


def test_collocations(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], "lang string, text string, phrase string, n long").repartition(5)
    got = co.collocations(docs, least=5, most=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == closest(rows, 5, 40)
    assert co.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pairs", [True, False])
def test_counts_survive_bursts_spills_and_renumbering(monkeypatch, pairs):
    rows = made_up_rows() + [("en", " ".join(f"w{k * j % 997}" for k in range(3000))) for j in range(1, 5)]
    for name, value in {"STEP": 500, "CONTAINER": 20, "HELD": 900, "WORDS": 700}.items():
        monkeypatch.setattr(co, name, value)
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for lang, _ in rows], "text": pa.array([t for _, t in rows], pa.string())})
    got = defaultdict(Counter)
    for out in co._count(lambda: None if pairs else np.full(4096, 255, np.uint8))(iter([batch])):
        for lang, phrase, n in zip(*(out.column(k).to_pylist() for k in range(3))):
            got[lang][tuple(phrase.split(" ")) if phrase else ()] += n
    lengths = (0, 1, 2) if pairs else (3, 4)
    want = {lang: {p: n for p, n in counts.items() if len(p) in lengths and n} for lang, counts in all_phrases(rows).items()}
    assert {lang: dict(+counts) for lang, counts in got.items() if +counts} == {lang: counts for lang, counts in want.items() if counts}
