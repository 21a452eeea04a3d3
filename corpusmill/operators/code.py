"""Source-code recognition over the first 8,192 characters of a text.

All features are native expressions (regex counts, splits and array
filters), so a code source is judged in one projection without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.patterns import (
    CODE_INDENT,
    CODE_KEYWORD_PREFIXES,
    CODE_KEYWORDS,
    CODE_PUNCT,
    CODE_TOKEN,
    LINE_BREAK,
    WS,
)

SAMPLE_CHARS = 8192
EARLY_CHARS = 256
MIN_LINES = 3
WEIGHTS = (0.45, 0.30, 0.25)
THRESHOLD = 0.43


def _lines(c: Column) -> Column:
    return F.split(c, LINE_BREAK, -1)


def _indented(lines: Column) -> Column:
    return F.size(F.filter(lines, lambda ln: ln.rlike(CODE_INDENT))).cast("bigint")


def code_features(
    df: DataFrame, text_col: str = "text", sample_chars: int = SAMPLE_CHARS, early_chars: int = EARLY_CHARS, applies: Column | None = None
) -> DataFrame:
    """Add nonblank_lines, indent_ratio, punct_ratio, keyword_ratio and the early-check inputs.

    Rows where ``applies`` is false get nulls and cost no work.
    """
    t = F.coalesce(F.col(text_col), F.lit(""))
    if applies is not None:
        t = F.when(applies, t)
    out = df.withColumn("_sample", F.substring(t, 1, sample_chars))
    lines = _lines(F.col("_sample"))
    out = out.withColumn("nonblank_lines", F.size(F.filter(lines, lambda ln: ln.rlike(f"[^{WS}]"))).cast("bigint"))
    out = out.withColumn("_indent_lines", _indented(lines))
    out = out.withColumn("_punct", F.regexp_count(F.col("_sample"), F.lit(CODE_PUNCT)).cast("bigint"))
    out = out.withColumn("_early", F.substring(F.col("_sample"), 1, early_chars))
    out = out.withColumn("_early_indent", _indented(_lines(F.col("_early"))))
    out = out.withColumn("_early_punct", F.regexp_count(F.col("_early"), F.lit(CODE_PUNCT)).cast("bigint"))
    tokens = F.regexp_extract_all(F.lower(F.col("_sample")), F.lit(CODE_TOKEN), 0)
    kw = F.array(*[F.lit(k) for k in CODE_KEYWORDS])

    def is_kw(tok):
        hit = F.array_contains(kw, tok)
        for p in CODE_KEYWORD_PREFIXES:
            hit = hit | tok.startswith(p)
        return hit

    out = out.withColumn("_tokens", tokens)
    out = out.withColumn("_kw", F.size(F.filter("_tokens", is_kw)).cast("bigint"))
    denom_lines = F.greatest(F.col("nonblank_lines"), F.lit(1)).cast("double")
    out = out.withColumn("indent_ratio", F.col("_indent_lines").cast("double") / denom_lines)
    out = out.withColumn("punct_ratio", F.col("_punct").cast("double") / F.greatest(F.char_length("_sample"), F.lit(1)).cast("double"))
    out = out.withColumn("keyword_ratio", F.col("_kw").cast("double") / F.greatest(F.size("_tokens"), F.lit(1)).cast("double"))
    out = out.withColumn("_code_empty", t == "")
    out = out.withColumn("_early_fail", (F.col("_early") != "") & ((F.col("_early_indent") == 0) | (F.col("_early_punct") == 0)))
    return out.drop("_sample", "_indent_lines", "_punct", "_early", "_early_indent", "_early_punct", "_tokens", "_kw")


def code_score() -> Column:
    a, b, c = WEIGHTS
    return F.lit(a) * F.col("indent_ratio") + F.lit(b) * F.col("punct_ratio") + F.lit(c) * F.col("keyword_ratio")


def code_verdict(min_lines: int = MIN_LINES, threshold: float = THRESHOLD) -> Column:
    """Reason of the code gate over ``code_features`` columns; null when accepted."""
    return (
        F.when(F.col("_code_empty"), F.lit("empty"))
        .when(F.col("nonblank_lines") < min_lines, F.lit("too_few_lines"))
        .when(F.col("_early_fail"), F.lit("no_code_prefix"))
        .when(code_score() < threshold, F.lit("low_code_score"))
    )


def code_gate(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``score`` (null after an early rejection), ``passed`` and ``reason``."""
    f = code_features(df, text_col)
    reason = code_verdict()
    early = F.col("_code_empty") | (F.col("nonblank_lines") < MIN_LINES) | F.col("_early_fail")
    return (
        f.withColumn("reason", reason)
        .withColumn("score", F.when(~early, code_score()))
        .withColumn("passed", F.col("reason").isNull())
        .drop("_code_empty", "_early_fail")
    )
