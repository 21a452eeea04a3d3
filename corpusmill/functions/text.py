"""Column -> Column text rules.

Single rules except Unicode composition are native Spark expressions, so they
run inside whole-stage code generation.  Composition (NFC) has no Spark
function; it goes through an Arrow-batched pandas UDF that only receives texts
holding a non-ASCII character, because ASCII text is always already composed.
The full prose normalization applies all its rules in one such pass.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from corpusmill.functions.patterns import BLANKS, CONTROL_CHARS, NOT_WS, SPACE, WS


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def explode_values(col) -> Column:
    """Elements of an array as rows, for use with ``.where(<alias>.isNotNull())``.

    ``explode`` makes the optimizer infer a ``size(array) > 0`` filter and push
    it towards the scan, which evaluates the array expression (often a regex
    over the whole text) a second time, possibly before the rows are spread
    over cores.  ``explode_outer`` infers no filter; the empty and null arrays
    it turns into a null element are dropped right after by the caller.
    """
    return F.explode_outer(_c(col))


def sha256_hex(col) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a text; null counts as empty."""
    return F.sha2(F.coalesce(_c(col), F.lit("")), 256)


def char_length(col) -> Column:
    """Unicode code points of a text; null counts as 0."""
    return F.coalesce(F.char_length(_c(col)), F.lit(0)).cast("bigint")


def utf8_bytes(col) -> Column:
    """UTF-8 byte length of a text; null counts as 0."""
    return F.coalesce(F.octet_length(_c(col)), F.lit(0)).cast("bigint")


def word_count(col) -> Column:
    """Maximal runs of non-whitespace characters (Unicode whitespace); null has none."""
    # A match takes the space before its word along, so that no search begins there.
    return F.regexp_count(F.coalesce(_c(col), F.lit("")), F.lit(f" ?{NOT_WS}+")).cast("bigint")


def is_blank(col) -> Column:
    """True for an empty or whitespace-only text, null for null."""
    return ~_c(col).rlike(f"[^{WS}]")


def collapse_whitespace(col) -> Column:
    """Each whitespace run becomes one space, then both ends are trimmed."""
    return F.trim(F.regexp_replace(_c(col), f"{SPACE}+", " "))


def strip_control_chars(col) -> Column:
    """Delete ASCII controls other than tab, line feed and carriage return."""
    return F.regexp_replace(_c(col), CONTROL_CHARS, "")


# Curly quotes and long dashes, and the ASCII characters they become.
TYPOGRAPHY_FROM = "‘’“”–—"
TYPOGRAPHY_TO = "''\"\"--"


def fold_typography(col) -> Column:
    """Map curly quotes and en/em dashes to their ASCII forms."""
    return F.translate(_c(col), TYPOGRAPHY_FROM, TYPOGRAPHY_TO)


def space_punctuation(col, after: bool = True, before_open: bool = True, before_close: bool = True) -> Column:
    """Three ordered spacing rewrites, each a left-to-right non-overlapping pass.

    1. a space after , . ! ? ; : unless whitespace or a closing bracket follows;
    2. whitespace before an opening bracket is deleted;
    3. a space before , . ! ? ; : ) ] } unless whitespace or an opening bracket precedes.
    Each pass can be switched off.
    """
    c = _c(col)
    if after:
        c = F.regexp_replace(c, f"([,.!?;:])([^{WS})\\]}}])", "$1 $2")
    if before_open:
        # A match starts at the beginning of a run only and never gives back, so long runs are passed once.
        # Few characters are whitespace, so what stands before one is looked at after it.
        c = F.regexp_replace(c, f"{SPACE}(?<!{SPACE}{SPACE}){SPACE}*+([(\\[{{])", "$1")
    if before_close:
        c = F.regexp_replace(c, f"(?s)(?=.[,.!?;:)\\]}}])([^{WS}(\\[{{])(.)", "$1 $2")
    return c


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


_nfc_udf = pandas_udf(_nfc_series, T.StringType())


def normalize_unicode(col) -> Column:
    """Canonical composition (NFC).

    Only texts with a non-ASCII character are sent to the Python worker; the
    others pass as null and are taken back unchanged.
    """
    from corpusmill.session import ship_package

    ship_package()
    c = _c(col)
    needs = F.when(c.rlike("[^\\x00-\\x7F]"), c)
    return F.coalesce(_nfc_udf(needs), c)


_CONTROL = re.compile(CONTROL_CHARS)
_AFTER = re.compile(r"([,.!?;:])([^\s)\]}])")
_BEFORE_OPEN = re.compile(r" +([(\[{])")
_BEFORE_CLOSE = re.compile(r"([^\s(\[{])([,.!?;:)\]}])")


def normalized(text: str) -> str:
    """One text after the rules of ``normalize_text``; behind the second rule, spaces are its only whitespace."""
    text = " ".join(unicodedata.normalize("NFC", text).split())
    text = _CONTROL.sub("", text)
    if not text.isascii():
        for char, plain in zip(TYPOGRAPHY_FROM, TYPOGRAPHY_TO):
            text = text.replace(char, plain)
    text = _BEFORE_OPEN.sub(r"\1", _AFTER.sub(r"\1 \2", text))
    return _BEFORE_CLOSE.sub(r"\1 \2", text)


def _normalized_series(s: pd.Series) -> pd.Series:
    return s.map(lambda t: None if t is None else normalized(t))


_normalized_udf = pandas_udf(_normalized_series, T.StringType())


def normalize_text(col) -> Column:
    """Prose normalization: NFC, whitespace, controls, typography, punctuation spacing.

    All rules of a text are applied in one pass through the Python worker,
    which takes a fraction of the time of as many rewrites by Spark.
    """
    from corpusmill.session import ship_package

    ship_package()
    return _normalized_udf(_c(col))


def clean_code_text(col) -> Column:
    """Light cleanup for code.

    CRLF and lone CR become LF, NUL is deleted, then trailing lines that hold
    only whitespace are dropped (trailing spaces on the last real line stay).
    """
    c = F.regexp_replace(_c(col), "\\r\\n?", "\n")
    c = F.regexp_replace(c, "\\x00", "")
    kept = F.rtrim(c, F.lit(BLANKS))
    tail = F.substring(c, F.char_length(kept) + 1, F.char_length(c))
    return F.when(kept == "", "").otherwise(F.concat(kept, F.substring_index(tail, "\n", 1)))
