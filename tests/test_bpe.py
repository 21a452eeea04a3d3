"""Byte-level BPE: pre-token counts, merge learning and encoding against independent references."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from compare import data_dir
from corpusmill.functions.text import collapse_whitespace
from corpusmill.plans import export as ex
from corpusmill.session import new_work_dir


def library_pieces(text: str) -> list[str]:
    """Pre-tokens as the installed tokenizers library cuts them (offsets index the original text)."""
    pt = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return [text[a:b] for _, (a, b) in pt.pre_tokenize_str(text)]


@pytest.fixture(scope="module")
def train_texts(spark):
    d = data_dir("sf0.01")
    return ex.train_texts(ex.export_lines(spark, d)).cache()


def test_encoding_equals_library_with_saved_files(spark):
    d = data_dir("sf0.01")
    lines = ex.export_lines(spark, d)
    out = new_work_dir(spark, "bpe-test")
    merges = ex.fit_tokenizers(spark, lines, out)
    rows = ex.snapshot_rows(lines)
    enc = {r.line_id: (r.source, list(r.tokens)) for r in ex.encode_rows(rows, merges).collect()}
    texts = {r.line_id: r.text for r in rows.select("line_id", "text").collect()}
    assert set(enc) == set(texts)
    libs = {}
    for src in {s for s, _ in enc.values()}:
        folder = os.path.join(out, "tokenizers", src).replace("file:", "", 1)
        with open(os.path.join(folder, "vocab.json"), encoding="utf-8") as fh:
            vocab = json.load(fh)
        assert [vocab[t] for t in ("<s>", "</s>", "<pad>", "<unk>", "<mask>")] == [0, 1, 2, 3, 4]
        tok = Tokenizer(models.BPE.from_file(os.path.join(folder, "vocab.json"), os.path.join(folder, "merges.txt")))
        tok.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        libs[src] = tok
    for line_id, (src, tokens) in enc.items():
        collapsed = " ".join((texts[line_id] or "").split())
        assert tokens == libs[src].encode(collapsed).ids, line_id


def test_offsets_equal_library(spark):
    d = data_dir("sf0.01")
    lines = ex.export_lines(spark, d)
    out = new_work_dir(spark, "bpe-offsets")
    merges = ex.fit_tokenizers(spark, lines, out)
    rows = ex.snapshot_rows(lines)
    enc = ex.encode_rows(rows, merges, with_offsets=True).collect()
    texts = {r.line_id: r.text for r in rows.select("line_id", "text").collect()}
    libs = {}
    for r in enc:
        if r.source not in libs:
            folder = os.path.join(out, "tokenizers", r.source).replace("file:", "", 1)
            tok = Tokenizer(models.BPE.from_file(os.path.join(folder, "vocab.json"), os.path.join(folder, "merges.txt")))
            tok.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
            libs[r.source] = tok
        collapsed = " ".join((texts[r.line_id] or "").split())
        want = libs[r.source].encode(collapsed).offsets
        assert [(o.start, o.end) for o in r.offsets] == [tuple(o) for o in want], r.line_id
