"""Plain-Python statements of the gate rules, used as independent references in tests."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

PII = {
    "ssn_dash": re.compile(r"\b\d{3}-\d{2}-\d{4}\b"),
    "ssn_space": re.compile(r"\b\d{3}\s\d{2}\s\d{4}\b"),
    "email": re.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"),
    "phone": re.compile(r"\b\d{3}[-.]?\d{3}[-.]?\d{4}\b"),
}


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def words(text: str | None) -> int:
    return len((text or "").split())


def pii_counts(text: str | None) -> dict[str, int]:
    t = text or ""
    return {k: len(p.findall(t)) for k, p in PII.items()}


def blocklist_regex(words_list) -> re.Pattern:
    uniq = sorted({w.lower() for w in words_list}, key=lambda w: (-len(w), w))
    return re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, uniq)) + r")(?!\w)", re.IGNORECASE)


def lexicon_hits(text: str | None, terms: list[tuple[str, str]]) -> dict[str, int]:
    clean = re.sub(r"[^a-z0-9\s-]", " ", (text or "").lower())
    by_cat: dict[str, set[str]] = {}
    for cat, term in terms:
        by_cat.setdefault(cat, set()).add(term.lower())
    out = {}
    for cat, ts in by_cat.items():
        n = sum(len(re.findall(r"(?<![a-z0-9_])" + re.escape(t) + r"(?![a-z0-9_])", clean)) for t in ts)
        if n:
            out[cat] = n
    return out


def lexicon_words(text: str | None) -> int:
    return len(re.sub(r"[^a-z0-9\s-]", " ", (text or "").lower()).split())
