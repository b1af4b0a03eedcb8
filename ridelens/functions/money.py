"""Money as exact cents.

Amounts arrive as doubles with two decimals.  Casting to a decimal reads the
shortest decimal form of the double (12.35, not 12.3499...), so sums are exact
and do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_CENTS = T.DecimalType(18, 2)
TOTAL_CENTS = T.DecimalType(20, 2)


def cents(col) -> Column:
    """An amount as an exact decimal with two places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(ROW_CENTS)


def sum_cents(col) -> Column:
    """Exact sum of an amount, nulls skipped, null when nothing contributes."""
    return F.sum(cents(col)).cast(TOTAL_CENTS)


def sum_of_parts(*cols) -> Column:
    """Exact sum of several amounts on one row; null when any part is null."""
    total = cents(cols[0])
    for c in cols[1:]:
        total = total + cents(c)
    return total.cast(ROW_CENTS)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null for a zero or null divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded(col, places: int = 2, half_even: bool = False) -> Column:
    """Round to ``places``: half away from zero by default, half to even on request."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, places) if half_even else F.round(c, places)
