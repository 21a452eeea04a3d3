"""One pattern for a whole word list, whatever its length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import groupby


def folded(word: str) -> str:
    """The word in the form by which case-insensitive patterns compare: each character upper-cased, then lower-cased."""
    both = ((c, c.upper().lower()) for c in word)
    return "".join(f if len(f) == 1 else c for c, f in both)


def any_of(words: Iterable[str]) -> str:
    """A pattern that matches any of the words, preferring longer ones.

    Words share the pattern of their common beginnings, so a search follows
    one branch per character instead of trying word after word.
    """
    words = sorted(set(words))
    branches = []
    for _, group in groupby((w for w in words if w), key=lambda w: w[0]):
        group = list(group)
        start = os.path.commonprefix(group)
        branches.append(re.escape(start) + (any_of(w[len(start):] for w in group) if len(group) > 1 else ""))
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}"
