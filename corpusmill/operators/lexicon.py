"""Domain-lexicon scoring for the medical gate.

The lexicon is a list of (category, term) of any length.  All terms share one
pattern, which finds the longest term at each place of a cleaned text; a small
table tells which categories list that term or a shorter one that it begins
with.  Scoring is a single narrow projection with no join and no shuffle.  A
term counts once for each distinct category that lists it.
"""

from __future__ import annotations

import re
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.patterns import BLANKS, WS
from corpusmill.functions.text import explode_values, word_count
from corpusmill.functions.wordlist import any_of

_EDGE = "[A-Za-z0-9_]"
PER_TABLE = 64  # terms looked through to find one


def load_lexicon(terms: DataFrame) -> dict[str, list[str]]:
    """category -> sorted distinct lower-cased terms; the lexicon has to fit the memory of one machine."""
    rows = terms.select("category", F.lower("term").alias("term")).where("category IS NOT NULL AND term != ''").distinct().collect()
    if not rows:
        raise ValueError("the domain lexicon is empty")
    return {c: sorted(r.term for r in rows if r.category == c) for c in sorted({r.category for r in rows})}


def cleaned_text(text_col: str = "text") -> Column:
    """Lower-case, then every character other than ASCII letters, digits, whitespace and '-' becomes a space."""
    t = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    return F.regexp_replace(t, f"(?![a-z0-9 -])[^{WS}]", " ")  # the usual characters are passed over first


def _bounded(pattern: str) -> str:
    return f"(?<!{_EDGE}){pattern}(?!{_EDGE})"


def _edge(term: str, at: int) -> bool:
    """Whether a term goes on with a word character at a place."""
    return at < len(term) and re.match(_EDGE, term[at]) is not None


def _meets_itself(term: str) -> bool:
    """Whether two places of a term can overlap, as in 'a b a b a'; only the first of them counts."""
    return any(term.endswith(term[:n]) and not _edge(term, n) and not _edge(term, len(term) - n - 1) for n in range(1, len(term)))


def _categories_found(lexicon: dict[str, list[str]], clean: Column) -> Column:
    """The number of a category for each hit that it has in a cleaned text, as strings."""
    listed: dict[str, list[int]] = {}
    for number, terms in enumerate(lexicon.values()):
        for term in terms:
            listed.setdefault(term, []).append(number)
    # Cleaned texts hold no other characters, so other terms are never found.
    listed = {t: c for t, c in listed.items() if re.fullmatch(f"[a-z0-9{BLANKS}-]+", t)}
    alone = {t for t in listed if _meets_itself(t)}
    found = [F.flatten(F.array_repeat(F.array(*(F.lit(str(c)) for c in listed[t])), F.regexp_count(clean, F.lit(_bounded(re.escape(t)))))) for t in sorted(alone)]
    shared = listed.keys() - alone
    if shared:
        tables: list[list[str]] = [[] for _ in range(len(shared) // PER_TABLE + 1)]
        for term in sorted(shared):
            begun = [term[:n] for n in range(1, len(term) + 1) if term[:n] in shared and not _edge(term, n)]
            tables[crc32(term.encode()) % len(tables)].append(f"{term}:{' '.join(str(c) for t in begun for c in listed[t])}")
        lookup = F.array(*(F.str_to_map(F.lit(",".join(t)), F.lit(","), F.lit(":")) for t in tables))
        places = F.regexp_extract_all(clean, F.lit(f"(?<!{_EDGE})(?=({any_of(shared)})(?!{_EDGE}))"), 1)
        found.append(F.flatten(F.transform(places, lambda t: F.split(F.element_at(F.get(lookup, (F.crc32(t.cast("binary")) % len(tables)).cast("int")), t), " "))))
    return F.concat(*found) if found else F.when(clean.isNotNull(), F.array().cast("array<string>"))


def lexicon_signals(df: DataFrame, lexicon: dict[str, list[str]], text_col: str = "text", applies: Column | None = None) -> DataFrame:
    """Per-category hits, ``word_count``, ``total_medical_terms``, ``category_score`` and ``medical_density``.

    Rows where ``applies`` is false get nulls and cost no work.
    """
    cleaned = cleaned_text(text_col)
    if applies is not None:
        cleaned = F.when(applies, cleaned)
    out = df.withColumn("_clean", cleaned).withColumn("_found", _categories_found(lexicon, F.col("_clean")))
    hits = lambda number: F.size(F.filter("_found", lambda c: c == str(number))).cast("bigint")
    categories = F.array(*(F.struct(F.lit(c).alias("category"), hits(k).alias("hits")) for k, c in enumerate(lexicon)))
    out = out.withColumn("category_hits", F.when(F.col("_clean").isNotNull(), categories))
    out = out.withColumn("word_count", F.when(F.col("_clean").isNotNull(), word_count("_clean")))
    out = out.withColumn("total_medical_terms", F.aggregate("category_hits", F.lit(0).cast("bigint"), lambda a, x: a + x["hits"]))
    out = out.withColumn("category_score", F.size(F.filter("category_hits", lambda x: x["hits"] > 0)).cast("bigint"))
    density = F.col("total_medical_terms").cast("double") / F.col("word_count").cast("double")
    return out.withColumn("medical_density", F.when(F.col("word_count") > 0, density)).drop("_clean", "_found")


def domain_lexicon_verdict(min_hits: int = 3, min_density: float = 0.05, min_categories: int = 2) -> Column:
    """Reason of the medical gate over ``lexicon_signals`` columns; null when accepted."""
    ok = (
        (F.col("total_medical_terms") >= min_hits)
        & (F.col("medical_density") >= min_density)
        & (F.col("category_score") >= min_categories)
    )
    return F.when(F.col("word_count") == 0, F.lit("no_words")).when(~ok, F.lit("low_domain_score"))


def lexicon_scores(df: DataFrame, lexicon: dict[str, list[str]], id_col: str = "record_id") -> DataFrame:
    """One row per (document, category) with at least one hit."""
    sig = lexicon_signals(df, lexicon)
    return (
        sig.select(id_col, explode_values("category_hits").alias("c"))
        .where(F.col("c").isNotNull())
        .select(id_col, F.col("c.category").alias("category"), F.col("c.hits").alias("hits"))
        .where(F.col("hits") > 0)
    )
