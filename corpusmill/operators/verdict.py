"""The ingest verdict: every subset-filtered row gets its first failed check.

Order: duplicates, schema (required fields, minimum length), metadata and
license (when configured), content (copyright, personal data, profanity),
then the source's domain gate (lexicon for medical, code score for code,
language for the rest).  A first copy counts as seen even when a later check
rejects it.

Plan shape: one shuffle on (source, text hash) for dedup; gates are narrow
projections; the language model is joined only for the rows that reach the
language check, keyed by (source, text hash) so the result lines up with the
existing partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.config import CODE, MEDICAL, SourceSpec
from corpusmill.functions.text import char_length
from corpusmill.operators import code as code_ops
from corpusmill.operators import gates
from corpusmill.operators import lexicon as lex_ops
from corpusmill.operators.dedup import mark_duplicates
from corpusmill.operators.language import LanguageModel, score_texts


@dataclass
class GateInputs:
    """Fixed lists and fitted models the gates need."""

    blocklist: gates.Blocklist
    lexicon: dict[str, list[str]]
    language: LanguageModel | None


def _in(sources, pred) -> Column:
    names = [s.name for s in sources if pred(s)]
    return F.col("dataset").isin(names) if names else F.lit(False)


def _domain_col(sources) -> Column:
    return gates.per_source(sources, "domain")


def _for_source(sources, reason) -> Column:
    """Each row's ``reason(source)``, a column or None, by its source."""
    found = F.lit(None).cast("string")
    for s in sources:
        own = reason(s)
        if own is not None:
            found = F.when(F.col("dataset") == s.name, own).otherwise(found)
    return found


def _failure(check: str, reason: Column) -> Column:
    return F.when(reason.isNotNull(), F.struct(F.lit(check).alias("c"), reason.alias("r")))


def early_failure(types: dict[str, str], sources) -> Column:
    """The first failed check before the content gate, as (c, r), else null; ``types`` are those of the record's columns."""

    def missing_field(s) -> Column | None:
        bad = [
            F.lit(True) if f not in types else F.coalesce((F.size(f) if types[f] in ("map", "array") else F.length(F.col(f).cast("string"))) <= 0, F.lit(True))
            for f in s.required_fields]
        return F.when(F.greatest(*bad, F.lit(False)), "missing_field") if bad else None

    def metadata(s) -> Column | None:
        value = lambda key: F.coalesce(F.col("metadata").getItem(key), F.lit(""))
        reasons = [F.when(value(k) == "", "missing_metadata") for k in s.required_metadata]
        reasons += [F.when((value("license") == "") | ~value("license").isin(list(s.allowed_licenses)), "license")] if s.check_license else []
        return F.coalesce(*reasons) if reasons else None

    return F.coalesce(
        _failure("duplicates", F.when(F.col("is_duplicate"), "duplicate")),
        _failure("schema", _for_source(sources, missing_field)),
        _failure("schema", F.when(~F.coalesce(F.col("length") >= gates.per_source(sources, "min_chars"), F.lit(False)), "too_short")),
        _failure("metadata", _for_source(sources, metadata)))


def first_failure(types: dict[str, str], sources) -> Column:
    """The first failed check of a judged row under the settings of ``sources``, as (c, r); accepted rows have failed none."""
    is_med, is_code = (_in(sources, lambda s, d=d: s.domain == d) for d in (MEDICAL, CODE))
    language = _for_source(sources, lambda s: gates.language_verdict(
        F.col("language"), F.col("probability"), s.expected_language, s.language_policy) if s.is_language_domain else None)
    domain = F.when(is_med, lex_ops.domain_lexicon_verdict()).when(is_code, code_ops.code_verdict()).otherwise(language)
    return F.coalesce(early_failure(types, sources), _failure("content", F.col("content_reason")), _failure("language_domain", domain), _failure("accepted", F.lit("accepted")))


def column_types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.typeName() for f in df.schema.fields}


def judge(raw: DataFrame, sources, inputs: GateInputs, prior_seen: DataFrame | None = None) -> DataFrame:
    """Subset-filter ``raw`` and label each remaining row with ``failed_check`` and ``reason``.

    ``prior_seen`` (dataset, text_sha256) lists texts already seen in earlier
    increments of a stream; their copies here are duplicates.
    """
    sources = tuple(sources)
    rows = gates.filter_subset(raw, sources)
    rows = mark_duplicates(rows, scope=["dataset"], text_col="text", order_col="record_id")
    if prior_seen is not None:
        # Only the seen texts this increment holds matter: the semi-join keeps the shuffle
        # and the distinct proportional to the increment, not to everything seen so far.
        mine = rows.select("dataset", "text_sha256").distinct()
        seen = (
            prior_seen.select("dataset", "text_sha256")
            .join(mine, ["dataset", "text_sha256"], "left_semi")
            .distinct()
            .withColumn("_seen", F.lit(True))
        )
        rows = rows.join(seen, ["dataset", "text_sha256"], "left").withColumn(
            "is_duplicate", F.col("is_duplicate") | F.coalesce(F.col("_seen"), F.lit(False))
        ).drop("_seen")
    rows = rows.withColumn("domain", _domain_col(sources)).withColumn("length", char_length("text"))

    types = column_types(rows)
    rows = rows.withColumn("_early", early_failure(types, sources))

    # Language candidates are taken before the content gate: their predicate is
    # cheap, so this branch of the plan needs none of the content regexes.  Rows
    # the content gate rejects get a score that the verdict never reads.
    before_content = rows
    rows = gates.content_signals(rows, inputs.blocklist, check_copyright=gates.per_source(sources, "check_copyright"), applies=F.col("_early").isNull())
    reaches_domain = F.col("_early").isNull() & F.col("content_reason").isNull()
    is_med = _in(sources, lambda s: s.domain == MEDICAL)
    is_code = _in(sources, lambda s: s.domain == CODE)
    is_lang = _in(sources, lambda s: s.is_language_domain)
    rows = lex_ops.lexicon_signals(rows, inputs.lexicon, applies=is_med & reaches_domain)
    rows = code_ops.code_features(rows, applies=is_code & reaches_domain)

    if inputs.language is not None and any(s.is_language_domain for s in sources):
        candidates = before_content.where(is_lang & F.col("_early").isNull())
        # Candidates are first copies, one per (dataset, hash); keying the scores by
        # (dataset, hash, record_id) matches how dedup already partitioned the rows, so
        # only the score table is shuffled and a hot text does not gather in one task.
        keys = ["dataset", "text_sha256", "record_id"]
        langs = score_texts(candidates, inputs.language, key_col=keys)
        rows = rows.join(langs, keys, "left")
    else:
        rows = rows.withColumn("language", F.lit(None).cast("string")).withColumn("probability", F.lit(None).cast("double"))
    rows = rows.withColumn("language", F.when(is_lang, F.col("language"))).withColumn("probability", F.when(is_lang, F.col("probability")))

    return (
        rows.withColumn("_check", first_failure(types, sources))
        .withColumn("failed_check", F.col("_check.c"))
        .withColumn("reason", F.col("_check.r"))
        .withColumn("subset", F.col("meta.pile_set_name"))
        .drop("_check", "_early")
    )


def compare_settings(raw: DataFrame, current, other, inputs: GateInputs) -> DataFrame:
    """Every subset-filtered row with its reason under two settings of the same sources, judged in one pass.

    ``other`` may change what a check before the content gate demands, as long
    as it accepts no row that ``current`` rejects there, and how languages are
    judged; signals are worked out under ``current``.
    """
    rows = judge(raw, current, inputs)
    rows = rows.withColumn("current_reason", F.col("reason")).withColumn("strict_reason", first_failure(column_types(raw), tuple(other))["r"])
    return rows.withColumn("changed", F.col("current_reason") != F.col("strict_reason"))


def domain_gate(rows: DataFrame, sources, inputs: GateInputs) -> DataFrame:
    """Each row routed to its source's domain gate alone: (record_id, dataset, passed, reason)."""
    sources = tuple(sources)
    is_med = _in(sources, lambda s: s.domain == MEDICAL)
    is_code = _in(sources, lambda s: s.domain == CODE)
    is_lang = _in(sources, lambda s: s.is_language_domain)
    rows = rows.where(_in(sources, lambda s: True))
    rows = lex_ops.lexicon_signals(rows, inputs.lexicon, applies=is_med)
    rows = code_ops.code_features(rows, applies=is_code)
    # Scores are keyed per record (repeated deliveries share a key), so the join
    # back spreads by record and a hot text does not gather in one task.
    keys = ["dataset", "record_id"]
    langs = score_texts(rows.where(is_lang), inputs.language, key_col=keys)
    rows = rows.join(langs, keys, "left")
    language = _for_source(sources, lambda s: gates.language_verdict(
        F.col("language"), F.col("probability"), s.expected_language, s.language_policy) if s.is_language_domain else None)
    reason = F.when(is_med, lex_ops.domain_lexicon_verdict()).when(is_code, code_ops.code_verdict()).otherwise(language)
    return rows.select("record_id", "dataset", reason.isNull().alias("passed"), reason.alias("reason"))


METADATA_COLUMNS = (
    "record_id", "dataset", "domain", "exact_duplicate", "length", "pii_density", "profanity_density", "copyright",
    "medical_density", "total_medical_terms", "category_score", "word_count", "indent_ratio", "punct_ratio",
    "keyword_ratio", "language", "probability", "source_subset",
)


def with_metadata(judged: DataFrame) -> DataFrame:
    """Signals of accepted rows, with fields that do not apply to the row's domain set to null."""
    med = F.col("domain") == MEDICAL
    code = F.col("domain") == CODE
    return (
        judged.where(F.col("failed_check") == "accepted")
        .withColumn("exact_duplicate", F.lit(0).cast("bigint"))
        .withColumn("pii_density", F.col("pii_density_raw"))
        .withColumn("profanity_density", F.col("prof_density_raw"))
        .withColumn("copyright", F.lit(False))
        .withColumn("medical_density", F.when(med, F.col("medical_density")))
        .withColumn("total_medical_terms", F.when(med, F.col("total_medical_terms")))
        .withColumn("category_score", F.when(med, F.col("category_score")))
        .withColumn("word_count", F.when(med, F.col("word_count")))
        .withColumn("indent_ratio", F.when(code, F.col("indent_ratio")))
        .withColumn("punct_ratio", F.when(code, F.col("punct_ratio")))
        .withColumn("keyword_ratio", F.when(code, F.col("keyword_ratio")))
        .withColumn("source_subset", F.col("subset"))
    )
