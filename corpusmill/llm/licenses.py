"""Licence scans by template-markup matching.

A template is compiled to an automaton over words: optional regions can be
skipped, replaceable ones take any words up to their length, and all other
words have to be there exactly and in order.  Texts are searched for the
mandatory opening words of each template, and the automaton decides from
there.  Plain mentions of a licence are found by their phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from corpusmill.llm.common import with_text_columns
from corpusmill.llm.license_templates import TEMPLATES

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Word bytes after A-Z are lowered: digits, a-z and all bytes of characters beyond ASCII.
SPACED = bytes(b if b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 0x20 for b in range(256))
BLANKS = re.compile(rb"  +")
MARKUP = re.compile(r"<<(optional|end|var (\d+)-(\d+))>>")


def words_of(text: str | None) -> bytes:
    """The words of a text, lower-cased in ASCII, each between two single blanks; empty for a text without words."""
    words = BLANKS.sub(b" ", b" " + (text or "").encode().lower().translate(SPACED) + b" ")
    return words if len(words) > 1 else b""


class Automaton:
    """States of a template: each leads on by its one word (None: by any word) and skips to others without reading."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, set[int]] = {}
        open_, at = [], 0
        for mark in [*MARKUP.finditer(template), None]:
            self.words += words_of(template[at:mark.start() if mark else None]).split()
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "optional":
                open_.append(len(self.words))
            elif mark[1] == "end":
                self.skips.setdefault(open_.pop(), set()).add(len(self.words))
            else:
                least, most = int(mark[2]), int(mark[3])
                end = len(self.words) + most
                for state in range(len(self.words) + least, end):
                    self.skips.setdefault(state, set()).add(end)
                self.words += [None] * most
        free = [k for k, w in enumerate(self.words) if w is None or k in self.skips]
        self.opening = b" " + b" ".join(self.words[:min(free, default=len(self.words))]) + b" "

    def _reach(self, states: set[int]) -> set[int]:
        reached, new = set(states), list(states)
        while new:
            more = self.skips.get(new.pop(), set()) - reached
            reached |= more
            new += more
        return reached

    def accepts(self, words: Iterator[bytes]) -> bool:
        """Whether some first part of the words is the template's wording."""
        states = self._reach({0})
        while states and len(self.words) not in states:
            word = next(words, None)
            states = self._reach({s + 1 for s in states if word is not None and self.words[s] in (None, word)})
        return bool(states)


def _words_from(words: bytes, at: int) -> Iterator[bytes]:
    """The words after the blank at a position."""
    while at < len(words) - 1:
        end = words.index(b" ", at + 1)
        yield words[at + 1:end]
        at = end


def _places(words: bytes, phrase: bytes) -> Iterator[int]:
    at = words.find(phrase)
    while at >= 0:
        yield at
        at = words.find(phrase, at + 1)


def scan(text: str | None, automata: dict[str, Automaton]) -> tuple:
    """Word count; number, first and last word of phrase places; labels by phrase; all labels; score.

    The score is 1 when a whole template is accepted, one half when licences
    are only mentioned, else 0.
    """
    words = words_of(text)
    places, named = [], set()
    for phrase, label in PHRASES.items():
        found = list(_places(words, f" {phrase} ".encode()))
        places += found
        named |= {label} if found else set()
    accepted = {label for label, a in automata.items() if any(a.accepts(_words_from(words, at)) for at in _places(words, a.opening))}
    first, last = (words.count(b" ", 0, at) for at in (min(places), max(places))) if places else (None, None)
    return (
        max(0, words.count(b" ") - 1), len(places), first, last, ",".join(sorted(named)), ",".join(sorted(named | accepted)),
        1.0 if accepted else 0.5 if named else 0.0)


def with_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Append what ``scan`` finds in each whole text; null and wordless texts have no places and empty labels."""
    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def start():
        automata = {label: Automaton(template) for label, template in templates.items()}
        return lambda text: scan(text, automata)

    return with_text_columns(docs, "text", columns, start)
