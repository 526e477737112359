"""Scalar column functions of the warehouse.

Each function returns a ``Column`` built from Spark's own functions, so Catalyst can fold,
push down and code-generate it. None of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a valid-time period: the largest timestamp with microsecond precision.
END_OF_TIME = "9999-12-31 23:59:59.999999"

# Display mask for an email: keep three characters and everything from the first '@' after them.
EMAIL_MASK_PATTERN = r"(?s)^(.{3})[^@]*(@.*)$"
EMAIL_MASK_REPLACEMENT = "$1***$2"

# A character above U+00FF, i.e. outside Latin-1.
NON_LATIN_PATTERN = r"[^\x{00}-\x{FF}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at(ts: str) -> Column:
    """A timestamp literal without time zone, e.g. ``at("2024-07-01 00:00:00")``."""
    return F.lit(ts).cast("timestamp_ntz")


def natural_key(cols: str | Column | Sequence[str | Column]) -> Column:
    """Natural-key string: each part trimmed of blanks, NULL as '', parts joined by '|'.

    The pipe is not escaped and case is kept, so ``(' a ', NULL, 'b')`` gives ``'a||b'``.
    """
    if isinstance(cols, (str, Column)):
        cols = [cols]
    parts = [F.coalesce(F.trim(_col(c).cast("string")), F.lit("")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def mask_email(c: str | Column) -> Column:
    """Partly mask an email for display: ``alice@x.io`` becomes ``ali***@x.io``.

    Text with fewer than three characters before its first '@', or with no '@' at all, is
    returned unchanged. This is display masking, not anonymization.
    """
    return F.regexp_replace(_col(c), EMAIL_MASK_PATTERN, EMAIL_MASK_REPLACEMENT)


def cut_text(c: str | Column, length: int) -> Column:
    """The first ``length`` characters (code points) of a string."""
    return F.substring(_col(c), 1, length)


def code_form(c: str | Column, length: int = 10) -> Column:
    """Comparison form of a product code: first 10 characters, trailing blanks removed, upper case."""
    return F.upper(F.rtrim(cut_text(c, length)))


def has_non_latin(c: str | Column) -> Column:
    """True when the text holds a character above U+00FF; NULL for NULL text."""
    return _col(c).rlike(NON_LATIN_PATTERN)


def first_non_latin(c: str | Column) -> Column:
    """The first character above U+00FF, or '' when there is none."""
    return F.regexp_extract(_col(c), f"({NON_LATIN_PATTERN})", 1)


def trim_trailing(c: str | Column, char: str) -> Column:
    """Remove every trailing occurrence of ``char``."""
    return F.rtrim(_col(c), F.lit(char))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (23:00 to 01:00 next day is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def months_between_starts(start: str | Column, end: str | Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``; negative when reversed."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def score_tenths(rank: str | Column, n: str | Column) -> Column:
    """``round(10 * (rank - 1) / (n - 1), 1)`` in tenths, exact half-up; 0 when ``n = 1``."""
    r, cnt = _col(rank).cast("long"), _col(n).cast("long")
    return F.when(cnt <= 1, F.lit(0).cast("long")).otherwise(
        F.floor((F.lit(200) * (r - 1) + (cnt - 1)) / (F.lit(2) * (cnt - 1))).cast("long")
    )


def tenths_to_score(tenths: str | Column) -> Column:
    """Tenths as ``decimal(3,1)``: 55 becomes 5.5."""
    return (_col(tenths).cast("decimal(4,0)") / F.lit(10)).cast("decimal(3,1)")


def sentence(*parts: str | Column) -> Column:
    """Concatenate literal text and columns; any NULL part makes the whole sentence NULL."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*cols)


def null_safe_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """Conjunction of null-safe equalities, for joins on keys that may be NULL."""
    cond = None
    for a, b in zip(left, right):
        term = a.eqNullSafe(b)
        cond = term if cond is None else cond & term
    return cond
