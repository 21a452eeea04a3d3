"""Row-level quality gates.

Every gate adds columns and leaves filtering to the caller, so accepted and
rejected rows are two filters over one plan.  Gates look at the raw text, with
null treated as empty.  None of them shuffles.  The patterns of the content
gate are native expressions; a first look at each text, through an
Arrow-batched function, tells which texts they have to be tried on at all.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.config import ALLOWED_LICENSES
from corpusmill.functions.patterns import COPYRIGHT, PII_PATTERNS, WORD_CHAR, WS
from corpusmill.functions.text import char_length, word_count
from corpusmill.functions.wordlist import any_of, folded
from corpusmill.session import ship_package


def _text(col: str = "text") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def per_source(sources, attr: str, dataset_col: str = "dataset", default=None) -> Column:
    """A CASE expression giving each row its source's setting ``attr``."""
    expr = F.lit(default)
    for s in sources:
        expr = F.when(F.col(dataset_col) == s.name, F.lit(getattr(s, attr))).otherwise(expr)
    return expr


def subset_condition(sources, dataset_col: str = "dataset", subset_col: Column | None = None) -> Column:
    """True for rows of a configured source whose subset label matches (or that have no subset set)."""
    label = subset_col if subset_col is not None else F.col("meta.pile_set_name")
    cond = F.lit(False)
    for s in sources:
        own = F.col(dataset_col) == s.name
        cond = cond | (own & (F.lit(True) if s.subset is None else F.coalesce(label == F.lit(s.subset), F.lit(False))))
    return cond


def filter_subset(df: DataFrame, sources) -> DataFrame:
    """Keep rows whose ``meta.pile_set_name`` equals their source's configured subset."""
    return df.where(subset_condition(sources))


def required_fields(df: DataFrame, fields=("text", "metadata")) -> DataFrame:
    """``passed`` when every field is present and truthy; ``missing`` names the first that is not."""
    types = dict((f.name, f.dataType.typeName()) for f in df.schema.fields)
    missing = F.lit(None).cast("string")
    for name in reversed(list(fields)):
        if name not in types:
            bad = F.lit(True)
        else:
            c = F.col(name)
            t = types[name]
            if t == "string":
                bad = c.isNull() | (F.length(c) == 0)
            elif t in ("map", "array"):
                bad = c.isNull() | (F.size(c) == 0)
            elif t == "boolean":
                bad = c.isNull() | ~c
            elif t in ("integer", "long", "double", "float", "short", "byte", "decimal"):
                bad = c.isNull() | (c == 0)
            else:
                bad = c.isNull()
        missing = F.when(bad, F.lit(name)).otherwise(missing)
    return df.withColumn("missing", missing).withColumn("passed", F.col("missing").isNull())


def min_length(df: DataFrame, sources, text_col: str = "text") -> DataFrame:
    """``length`` in code points (null is 0) and ``passed`` when it reaches the source's minimum."""
    return df.withColumn("length", char_length(text_col)).withColumn(
        "passed", F.col("length") >= per_source(sources, "min_chars")
    )


def has_copyright(text_col: str = "text") -> Column:
    return _text(text_col).rlike(COPYRIGHT)


def pattern_hits(text: Column, pattern: str) -> Column:
    """Non-overlapping matches of a personal-data pattern; one that needs an ``@`` isn't tried on texts without."""
    hits = F.regexp_count(text, F.lit(pattern)).cast("bigint")
    return F.when(text.contains("@"), hits).otherwise(F.lit(0).cast("bigint")) if "@" in pattern else hits


def pii_hits(text_col: str = "text", patterns=None) -> Column:
    """Sum of non-overlapping matches of each personal-data pattern, counted separately."""
    patterns = patterns or PII_PATTERNS
    t = _text(text_col)
    total = F.lit(0).cast("bigint")
    for p in patterns.values():
        total = total + pattern_hits(t, p)
    return total


@dataclass(frozen=True)
class Blocklist:
    """Blocked words, lower-cased."""

    words: tuple[str, ...]

    def __iter__(self):
        return iter(self.words)


def blocklist_pattern(words) -> str | None:
    """Any of the words as a whole word, ignoring case; at each place the longest one matches."""
    forms = {folded(w) for w in words if w}
    return f"(?iu)(?<!{WORD_CHAR}){any_of(forms)}(?!{WORD_CHAR})" if forms else None


def load_blocklist(blocked: DataFrame, col: str = "word") -> Blocklist:
    """Distinct lower-cased words of a blocklist table, which has to fit the memory of one machine."""
    lowered = blocked.select(F.lower(F.col(col)).alias("word")).where("word != ''").distinct()
    return Blocklist(tuple(sorted(r.word for r in lowered.collect())))


def profanity_hits(words, text_col: str = "text") -> Column:
    """Whole-word blocklist hits of a text, for a list of any length."""
    pattern = blocklist_pattern(words)
    return F.lit(0).cast("bigint") if pattern is None else F.regexp_count(_text(text_col), F.lit(pattern)).cast("bigint")


def density(hits: Column, text_col: str = "text") -> Column:
    return hits.cast("double") / F.greatest(word_count(text_col), F.lit(1)).cast("double")


# Whatever may be a digit, also in scripts that a library's tables don't have yet.
_DIGIT = r"[\p{Nd}\x{10000}-\x{1FFFF}]"
# Every text with a match of one of the personal-data patterns matches this one.
MAYBE_PII = (
    rf"{_DIGIT}{{3}}(?:[-.]?{_DIGIT}{{3}}[-.]?{_DIGIT}{{4}}|-{_DIGIT}{{2}}-{_DIGIT}{{4}}|[{WS}]{_DIGIT}{{2}}[{WS}]{_DIGIT}{{4}})"
    r"|(?i:[A-Z0-9._%+-]@[A-Z0-9.-]+\.[A-Z]{2})")


def maybe_blocked(words) -> str:
    """A pattern without look-around that matches every text with a whole-word hit, and a few others."""
    begun = any_of({folded(w)[:6] for w in words if w}).replace("i", "[iıİ]")  # only Java takes the last two for an i
    pattern = f"(?i)(?:^|[^A-Za-z0-9_]){begun}"
    try:
        pc.match_substring_regex(pa.array([""]), pattern)
    except pa.ArrowInvalid:  # too many words for this kind of search: every text is looked through
        return ""
    return pattern


def first_look(text: Column, words) -> Column:
    """Per text: whether it may have a copyright marker, personal data or a blocked word."""
    ship_package()
    patterns = {"copyright": COPYRIGHT, "pii": MAYBE_PII, "blocked": maybe_blocked(words)}

    def look(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pc.match_substring_regex(texts, p) for p in patterns.values()], list(patterns))

    return F.arrow_udf(look, "copyright boolean, pii boolean, blocked boolean")(text)


def content_signals(df: DataFrame, words, text_col: str = "text", threshold: float = 0.01, check_copyright: Column | bool = True,
                    applies: Column | None = None) -> DataFrame:
    """Copyright flag, personal-data and profanity hits and densities, and the content verdict.

    ``content_reason`` is 'copyright', 'pii' or 'profanity' for the first
    failing check, null when all pass.  Rows where ``applies`` is false count
    as empty texts and cost no work.
    """
    text = _text(text_col) if applies is None else F.when(applies, _text(text_col)).otherwise(F.lit(""))
    out = df.withColumn("_look", first_look(text, words))
    none = F.lit(0).cast("bigint")
    out = (
        out.withColumn("copyright_hit", F.when(F.col("_look.copyright"), has_copyright(text_col)).otherwise(F.lit(False)) & (F.lit(check_copyright) if isinstance(check_copyright, bool) else check_copyright))
        .withColumn("pii_hits", F.when(F.col("_look.pii"), pii_hits(text_col)).otherwise(none))
        .withColumn("prof_hits", F.when(F.col("_look.blocked"), profanity_hits(words, text_col)).otherwise(none))
    )
    # Without a hit the density is 0, however many words there are.
    out = out.withColumn("_words", F.when(F.col("pii_hits") + F.col("prof_hits") > 0, F.greatest(word_count(text_col), F.lit(1))).otherwise(F.lit(1)).cast("double"))
    for kind in ("pii", "prof"):
        out = out.withColumn(f"{kind}_density_raw", F.col(f"{kind}_hits").cast("double") / F.col("_words"))
    reason = (
        F.when(F.col("copyright_hit"), F.lit("copyright"))
        .when(F.col("pii_density_raw") > threshold, F.lit("pii"))
        .when(F.col("prof_density_raw") > threshold, F.lit("profanity"))
    )
    return out.withColumn("content_reason", reason).drop("_look", "_words")


def required_metadata(df: DataFrame, keys=("url", "license"), col: str = "metadata") -> DataFrame:
    """``passed`` when every key is present with a non-empty value; reason 'missing_metadata' otherwise."""
    ok = F.lit(True)
    for k in keys:
        v = F.col(col).getItem(k)
        ok = ok & F.coalesce(v.isNotNull() & (v != ""), F.lit(False))
    ok = F.coalesce(F.col(col).isNotNull() & ok, F.lit(False))
    return df.withColumn("passed", ok).withColumn("reason", F.when(~ok, F.lit("missing_metadata")))


def license_gate(df: DataFrame, allowed=ALLOWED_LICENSES, col: str = "metadata") -> DataFrame:
    """Accept a license that equals an allow-list entry exactly; the empty string never passes."""
    lic = F.col(col).getItem("license")
    eff = F.coalesce(lic, F.lit(""))
    ok = (eff != "") & eff.isin(list(allowed))
    return df.withColumn("license", lic).withColumn("passed", ok).withColumn("reason", F.when(~ok, F.lit("license")))


def language_verdict(language: Column, probability: Column, expected: str = "en", policy: str = "lenient", threshold: float = 0.9) -> Column:
    """Reason of the language gate, null when the text passes.

    lenient: reject undetected text, and text that is not the expected
    language with probability below the threshold; strict: accept only the
    expected language at or above the threshold.
    """
    if policy == "lenient":
        wrong = (language != expected) & (probability < threshold)
    elif policy == "strict":
        wrong = ~((language == expected) & (probability >= threshold))
    else:
        raise ValueError(f"unknown policy {policy!r}")
    return F.when(language.isNull(), F.lit("unknown_language")).when(wrong, F.lit("wrong_language"))
