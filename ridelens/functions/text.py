"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def replace_text(col, pattern: str, replacement: str) -> Column:
    """Replace every regular-expression match."""
    return F.regexp_replace(_c(col), pattern, replacement)


def strip_chars(col, chars: str) -> Column:
    """Delete every character of ``chars``."""
    return F.translate(_c(col), chars, "")


def concat_fields(cols, sep: str = ",") -> Column:
    """Join fields with ``sep``; a null field is an empty string, not skipped."""
    return F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols])


def split_field(col, sep: str, n: int) -> Column:
    """The n-th (1-based) token of ``col`` split on ``sep``."""
    return F.split_part(_c(col), F.lit(sep), F.lit(n))


def char_at(col, n: int) -> Column:
    """The n-th (1-based) character."""
    return F.substring(_c(col), n, 1)


def canonical_name(col) -> Column:
    """Trim, collapse inner white space to one space, upper-case."""
    single_spaced = F.regexp_replace(_c(col), r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(single_spaced, r"^ | $", ""))
