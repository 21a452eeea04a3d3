import os
import random

from texts import ODD, documents, made_up
from tokenizers import Tokenizer

from corpusmill.llm import token_counts


def test_counts_equal_the_library(spark):
    rng = random.Random(2)
    signs = "abcthe inganΣσςİI'sS'll ’\n\t\x1c\x85 é́ñß²½Ⅷ٣中文字😀<|endoftext|> <|endoftext|>-_!?.,0123ﬁǅ"
    texts = ODD + made_up(50) + ["l" * n for n in range(2, 40)] + ["".join(rng.choices(signs, k=40)) for _ in range(1500)] + ["word " * 300_000]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in token_counts.with_token_counts(docs.withColumnRenamed("lang", "n_tokens"), token_counts.vocabulary()).collect()}
    for k, text in enumerate(texts):
        assert (got[k].text, got[k].n_tokens) == (text, len(library.encode(text or "", add_special_tokens=False).ids))
    assert token_counts.with_token_counts(docs.limit(0), token_counts.vocabulary()).count() == 0
