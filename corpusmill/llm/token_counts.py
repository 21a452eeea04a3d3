"""Token counts of a ready byte-level vocabulary, merging all words of a batch in step.

Only the number of tokens is wanted, so no word is encoded on its own.  The
words that a task hasn't met yet are laid end to end in one array of symbols.
Each round finds every word's adjacent pair of the lowest rank and joins it
wherever it stands in that word, in all words at once; words without a known
pair leave the array.  What is left of a word are its tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from corpusmill.llm.bpe import byte_symbols
from corpusmill.llm.common import ship_package

# Words as byte-level vocabularies part them: endings after an apostrophe, then runs of one kind with a space before.
WORD = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT = 500_000  # words whose counts a task remembers before it starts anew
HELD = 200_000  # words that are looked up together


class Counter:
    """Counts tokens by the file of a byte-level BPE tokenizer."""

    def __init__(self, file: str):
        spec = json.loads(file)
        vocab, merges = spec["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.joined = np.array([vocab[a + b] for a, b in merges])
        self.symbols = np.array([vocab[s] for s in byte_symbols()])
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        self.known: dict[str, int] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; as many as there are merges for a pair that never joins."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.pairs))

    def sizes(self, words: list[bytes]) -> np.ndarray:
        """How many tokens each word is merged into."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        out, never = lengths.copy(), len(self.pairs)
        symbol = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        # The rank of each symbol with the next one of its word; the last has none.
        rank = np.full(len(symbol), never)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._ranks_of(symbol[inside], symbol[inside + 1])
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            least = np.minimum.reduceat(rank, starts)
            out[word[starts]] = lengths
            open_ = least < never
            if not open_.all():
                kept = np.repeat(open_, lengths)
                symbol, word, rank, lengths, least = symbol[kept], word[kept], rank[kept], lengths[open_], least[open_]
                if not len(symbol):
                    break
            joins = rank == np.repeat(least, lengths)
            # In a run such as "aaa" pairs overlap: every other one, from the left, is joined.
            at = np.flatnonzero(joins)
            run = np.flatnonzero(np.r_[True, at[1:] != at[:-1] + 1])
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
            at = at[place % 2 == 0]
            symbol[at] = self.joined[rank[at]]
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            symbol, word, rank = symbol[kept], word[kept], rank[kept]
            # Only pairs with a joined symbol have another rank than before.
            touched = np.zeros(len(symbol), bool)
            touched[at] = touched[at[at > 0] - 1] = True
            touched = np.flatnonzero(touched)
            rank[touched] = never
            touched = touched[touched + 1 < len(symbol)]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self._ranks_of(symbol[touched], symbol[touched + 1])
        return out

    def _parts(self, text: str) -> Iterator[str | None]:
        """What stands between special tokens, and None for each of those."""
        at = 0
        for mark in self.special.finditer(text):
            yield text[at:mark.start()]
            yield None
            at = mark.end()
        yield text[at:]

    def counts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text (null: none); a special token's string in a text is one token."""
        totals, held, size = [0] * len(texts), [], 0
        for at, text in enumerate(texts):
            for part in self._parts(text or ""):
                if part is None:
                    totals[at] += 1
                    continue
                found = (m[0] for m in WORD.finditer(part)) if len(part) > HELD else iter(WORD.findall(part))
                while words := list(islice(found, HELD)):
                    held.append((at, words))
                    size += len(words)
                    if size >= HELD:
                        self._add(totals, held)
                        held, size = [], 0
        self._add(totals, held)
        return totals

    def _add(self, totals: list[int], held: list[tuple[int, list[str]]]) -> None:
        if len(self.known) > KEPT:
            self.known.clear()
        new = list(set().union(*(words for _, words in held)) - self.known.keys())
        self.known.update(zip(new, self.sizes([w.encode() for w in new]).tolist()))
        for at, words in held:
            totals[at] += sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def counter(file: str) -> Counter:
    """The counter of a vocabulary, kept with the words it knows for the next task of the same Python worker."""
    return Counter(file)


def vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def with_token_counts(docs: DataFrame, file: str, text: str = "text") -> DataFrame:
    """Append ``n_tokens``, the number of tokens of each whole text (null or empty: 0); a column of that name is replaced."""
    docs = docs.drop("n_tokens")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())])
    at, shared = docs.columns.index(text), docs.sparkSession.sparkContext.broadcast(file)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = counter(shared.value).counts(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)
