import hashlib
import os
import random
from array import array

import pytest
from texts import ODD, documents, made_up
from tokenizers import Tokenizer

from corpusmill.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_decoded_text_equal_the_library(spark, library):
    rng = random.Random(2)
    signs = "abcthe inganΣσςİI'sS'll ’\n\t\x1c\x85 é́ñß²½Ⅷ٣中文字😀<|startoftext|> <|endoftext|>-_!?.,0123ﬁǅ"
    texts = ODD + made_up(50) + ["l" * n for n in range(2, 40)] + ["".join(rng.choices(signs, k=40)) for _ in range(1500)]
    got = {r.doc_id: r for r in bpe.token_digests(documents(spark, texts), bpe.vocabulary()).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        plain = library.decode(ids, skip_special_tokens=False)
        assert (got[k].n_tokens, got[k].ids_sha256) == (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest()), text
        assert got[k].decoded_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_arcs_are_the_pairs_that_merging_leaves():
    def merged(symbols, merges):
        symbols = list(symbols)
        for left, right in merges:
            i = 0
            while i < len(symbols) - 1:
                if (symbols[i], symbols[i + 1]) == (left, right):
                    symbols[i:i + 2] = [left + right]
                i += 1
        return symbols

    merges = [("a", "b"), ("b", "b"), ("ab", "a"), ("a", "a"), ("aa", "aa"), ("bb", "a"), ("ab", "ab")]
    vocab = {t: k for k, t in enumerate(["a", "b", *(x + y for x, y in merges)])}
    automaton = bpe.Automaton(vocab, merges)
    for x in vocab:
        for y in vocab:
            if merged(x, merges) == [x] and merged(y, merges) == [y]:
                assert automaton.follows(vocab[x], vocab[y]) == (merged(x + y, merges) == [x, y]), (x, y)


def test_tokens_column(spark):
    docs = documents(spark, [None, "the cat"])
    rows = bpe.with_tokens(docs, bpe.vocabulary()).orderBy("doc_id").collect()
    assert rows[0].tokens == [] and len(rows[1].tokens) == 2
    assert bpe.with_tokens(docs.limit(0), bpe.vocabulary()).count() == 0
