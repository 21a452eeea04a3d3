"""Encoding to and decoding from the tokens of a ready byte-pair vocabulary, by a tokenization automaton.

The automaton reads tokens: it has an arc for a token after another exactly
when merging would leave the two side by side.  It starts from single symbols
that may follow each other freely, and every merge of the vocabulary, in
order, adds one gadget: an arc for the joined token wherever its left part
could be read, and no more arc for the right part after the left one.  As
gadgets only ever refer to earlier ones, an arc is worked out from them when
it is first needed and then kept in the transition table.

Exactly one path through the automaton spells a word; its arc labels are the
word's tokens, and the labels of a token sequence spell the text again.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import regex
from pyspark.sql import DataFrame

from corpusmill.llm.common import with_text_columns

KEPT = 600_000  # pieces, words and arcs remembered by a task before it starts to fill its tables anew
START = 1 << 31  # stands before the first token of a word
SPAN = 6  # symbols by which matching tokens are looked up together


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or else the next one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = accumulate(b not in shown for b in range(256))
    return [chr(b if b in shown else 0xFF + n) for b, n in zip(range(256), moved)]


class Automaton:
    """Transitions between the tokens of a merge list, compiled by one gadget per merge."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.made: dict[int, int] = {}  # joined token -> number of its gadget
        self.parts: dict[int, tuple[int, int]] = {}
        self.closed: dict[tuple[int, int], int] = {}  # arc taken away -> number of the gadget that did
        self.arcs = _Arcs(self)
        for number, (left, right) in enumerate(merges, 1):
            pair, joined = (vocab[left], vocab[right]), vocab[left + right]
            if self._open(*pair, number) and joined not in self.made:
                self.made[joined], self.parts[joined] = number, pair
            self.closed.setdefault(pair, number)
        self.never = {vocab[a + b] for a, b in merges} - self.made.keys()  # joined by no merge that can happen
        self.last = len(merges) + 1

    def follows(self, before: int, token: int) -> bool:
        """Whether the finished automaton has an arc for ``token`` after ``before`` (``START``: at the start of a word)."""
        return token not in self.never and (before == START or self._open(before, token, self.last))

    def _open(self, before: int, token: int, when: int) -> bool:
        """Whether the arc ``before`` -> ``token`` was there when gadget ``when`` was added."""
        while self.closed.get((before, token), when) >= when:
            a, b = self.made.get(before, 0), self.made.get(token, 0)
            if a == b == 0:
                return True
            if b >= a:  # the joined token got its arcs where its left part had them, the arc it closed itself not counted
                when, token = b + 1, self.parts[token][0]
            else:  # what may follow a joined token is what could follow its right part
                when, before = a, self.parts[before][1]
        return False


class _Arcs(dict):
    """The transition table: whether a token may follow another, by both ids in one number."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton

    def __missing__(self, arc: int) -> bool:
        before, token = arc >> 32, arc & 0xFFFFFFFF
        if len(self) >= KEPT:
            self.clear()
        self[arc] = there = self.automaton.follows(before, token)
        return there


class _Matches(dict):
    """Tokens that a piece of a word starts with, longest first; ``end`` is what follows the piece."""

    def __init__(self, tokenizer: Tokenizer, end: str):
        self.tokenizer, self.end = tokenizer, end

    def __missing__(self, piece: str) -> list[tuple[int | None, int]]:
        vocab = self.tokenizer.vocab
        found = [(None, length) for length in sorted(self.tokenizer.longer.get(piece, ()), reverse=True)]
        if piece + self.end in vocab:
            found.append((vocab[piece + self.end], len(piece)))
        found += [(vocab[piece[:n]], n) for n in range(len(piece) - 1, 0, -1) if piece[:n] in vocab]
        if len(self) >= KEPT:
            self.clear()
        self[piece] = found
        return found


class _Encoded(dict):
    """Encoded pieces of text by the piece, worked out when they are first asked for; words end at white space."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
        coded = b"".join(map(self._word, self.tokenizer.word.findall(piece)))
        if len(piece) < 64:
            self[piece] = coded
        return coded

    def _word(self, word: str) -> bytes:
        coded = self.words.get(word)
        if coded is None:
            coded = array("I", self.tokenizer.encode_word(word)).tobytes()
            if len(self.words) >= KEPT:
                self.words.clear()
            if len(word) < 64:
                self.words[word] = coded
        return coded


class Tokenizer:
    """A vocabulary file of the ``tokenizers`` library: lower-cased words in bytes, the last symbol marked as word end."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model = spec["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.automaton = Automaton(self.vocab, [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in {**self.vocab, **self.special}.items()}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split)
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.symbols = byte_symbols()
        self.inside, self.last = _Matches(self, ""), _Matches(self, self.end)
        self.longer: dict[str, set[int]] = {}  # lengths of tokens that are longer than a span, by their start
        for token in self.vocab:
            length = len(token) - len(self.end) * token.endswith(self.end)
            if length > SPAN:
                self.longer.setdefault(token[:SPAN], set()).add(length)
        self.known = _Encoded(self)

    def encode_word(self, word: str) -> list[int]:
        """Labels of the one path through the automaton that spells the word, longer arcs tried first."""
        spelled = "".join(map(self.symbols.__getitem__, word.encode()))
        get, arcs, end, inside, last = self.vocab.get, self.automaton.arcs, self.end, self.inside, self.last
        path: list[tuple[int, int]] = []  # tokens taken and where they start
        start, before, blind = 0, START, set()
        while start < len(spelled):
            rest = len(spelled) - start
            for token, length in inside[spelled[start:start + SPAN]] if rest > SPAN else last[spelled[start:]]:
                if token is None:  # a token longer than the span begins here, if the word goes on like it
                    token = get(spelled[start:start + length] if length < rest else spelled[start:] + end) if length <= rest else None
                    if token is None:
                        continue
                if arcs[before << 32 | token] and (not blind or (token, start + length) not in blind):
                    path.append((token, start))
                    start, before = start + length, token
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                blind.add((before, start))
                start = path.pop()[1]
                before = path[-1][0] if path else START
        return [token for token, _ in path]

    def _plain(self, text: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of a text without special tokens."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> array:
        """Token ids of a whole text; strings of special tokens in it become those tokens."""
        coded, at = [], 0
        for mark in self.marks.finditer(text):
            coded += [self._plain(text[at:mark.start()]), array("I", [self.special[mark[0]]]).tobytes()]
            at = mark.end()
        ids = array("I")
        ids.frombytes(b"".join([*coded, self._plain(text[at:])]))
        return ids

    def decode(self, ids: array) -> str:
        """The labels of the tokens, parted by spaces, as the file names no other way to join them."""
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=1)
def tokenizer(file: str) -> Tokenizer:
    """The tokenizer of a vocabulary, kept with its tables for the next task of the same Python worker."""
    return Tokenizer(file)


def vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default the lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def with_tokens(docs: DataFrame, file: str, text: str = "text") -> DataFrame:
    """Append ``tokens``, the token ids of each whole text (null: none)."""
    shared = docs.sparkSession.sparkContext.broadcast(file)
    return with_text_columns(docs, text, "tokens array<int>", lambda: lambda t: (tokenizer(shared.value).encode(t or ""),))


def token_digests(docs: DataFrame, file: str, text: str = "text") -> DataFrame:
    """Append the token count and the SHA-256 of the ids and of the text decoded from them, to audit encoded corpora."""

    shared = docs.sparkSession.sparkContext.broadcast(file)

    def compute(t: str | None) -> tuple:
        coder = tokenizer(shared.value)
        ids = coder.encode(t or "")
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest()

    return with_text_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda: compute)
