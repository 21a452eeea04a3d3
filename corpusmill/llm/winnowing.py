"""Document fingerprints by winnowing, in Spark functions only.

Words are hashed, each run of ``gram`` words gets a rolling hash, and of every
``window`` neighbouring hashes the least is kept, the rightmost of equal ones,
with its position.  Two texts that share a passage of ``gram + window - 1``
words or more share a kept hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 4
# Letters and digits in runs of up to 12, so that scripts without spaces are cut too.
WORD = r"[\p{L}\p{M}\p{N}]{1,12}"
LOW = (1 << 32) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is mentioned."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _neighbours(items: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each item joined with the one ``step`` places on; the last ``step`` items have no partner."""
    return _let(items, lambda a: F.when(F.size(a) > step, F.zip_with(
        F.slice(a, F.lit(1), F.size(a) - step), F.slice(a, F.lit(1 + step), F.size(a) - step), join)).otherwise(F.slice(a, 1, 0)))


def _windows(items: Column, width: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every ``width`` neighbouring items, by spans that double."""
    span = 1
    while span * 2 <= width:
        items, span = _neighbours(items, span, join), span * 2
    return _neighbours(items, width - span, join) if width > span else items


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Kept hashes as longs: the hash in the upper 31 bits, the position counted down from 2**32 - 1 in the lower 32.

    A text with fewer words than a gram is one gram, one with fewer grams than
    a window is one window; null and wordless texts keep nothing.
    """
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    turned = lambda h, by: F.shiftleft(h, by).bitwiseOR(F.shiftrightunsigned(h, 64 - by))

    def rolled(hashes: Column) -> Column:
        total = hashes
        for k in range(1, gram):  # a word is turned once for each word after it in the gram
            total = F.zip_with(total, F.slice(hashes, F.lit(k + 1), F.size(hashes)), lambda a, b: turned(a, 1).bitwiseXOR(b))
        return total

    grams = _let(words, lambda w: F.when(F.size(w) >= gram, F.slice(rolled(w), F.lit(1), F.size(w) - (gram - 1))).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(w))
    placed = F.transform(grams, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 32).bitwiseOR(F.lit(LOW) - i))
    return _let(placed, lambda p: F.when(F.size(p) > window, F.array_distinct(_windows(p, window, lambda a, b: F.least(a, b)))).when(F.size(p) > 0, F.array(F.array_min(p))).otherwise(p))


def kept_hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda p: F.shiftright(p, 32)))


def kept_positions(kept: Column) -> Column:
    """The gram numbers, from 0, at which a fingerprint's hashes stand."""
    return F.transform(kept, lambda p: F.lit(LOW) - p.bitwiseAND(F.lit(LOW)))


def likeness(one: Column, other: Column) -> Column:
    """Twice the hashes that two fingerprints share, over all they hold; 1 when both are empty."""
    return _let(F.struct(kept_hashes(one).alias("a"), kept_hashes(other).alias("b")), lambda s: F.when(
        F.size(s.a) + F.size(s.b) == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(s.a, s.b)) / (F.size(s.a) + F.size(s.b))))


def with_likenesses(docs: DataFrame, text: str, others: tuple[str, ...], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Append ``fingerprint`` of a text column and, for each of ``others``, ``<other>_fingerprint`` and ``near_<other>``.

    ``fingerprint`` columns are digests of kept hashes and positions; the
    likenesses are those of the fingerprints themselves.  Null texts are empty.
    """
    digest = lambda kept: F.lower(F.lpad(F.hex(F.xxhash64(kept)), 16, "0"))
    row = lambda r: F.struct(digest(r["own"]).alias("fingerprint"), *(
        column for o in others for column in (digest(r[o]).alias(f"{o}_fingerprint"), likeness(r["own"], r[o]).alias(f"near_{o}"))))
    # Every text is fingerprinted once, however often it is compared.
    kept = F.struct(winnow(F.col(text), gram, window).alias("own"), *(winnow(F.col(o), gram, window).alias(o) for o in others))
    return docs.select("*", F.inline(F.transform(F.array(kept), row)))
