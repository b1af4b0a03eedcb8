"""Equi-joins.

None of these forces a physical strategy.  Spark broadcasts a side only when
its estimated size (file statistics at planning, measured shuffle size under
adaptive execution) is below ``spark.sql.autoBroadcastJoinThreshold``; beyond
that it shuffles both sides and sort-merges, and adaptive skew handling splits
an oversized partition such as one placeholder taxi's rides.  So a dimension
is broadcast only behind a size check, with a shuffled join beyond it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_composite(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on several key columns; each key appears once.  A null key never matches."""
    return left.join(right, on=list(keys), how=how)


def join_dimension(fact: DataFrame, dim: DataFrame, key, how: str = "inner") -> DataFrame:
    """Attach dimension attributes to facts; with ``inner`` unmatched facts drop out."""
    keys = [key] if isinstance(key, str) else list(key)
    return fact.join(dim, on=keys, how=how)


def without_match(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` with no equal key in ``right`` (a null part never matches)."""
    return left.join(right.select(*keys), on=list(keys), how="left_anti")


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join where a null key equals a null key (SQL ``<=>``); the key columns appear once.

    Spark still plans ``<=>`` keys as hash or sort-merge join keys.
    """
    keys = list(keys)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys]
    joined = left.join(r, reduce(lambda a, b: a & b, cond), how)
    return joined.drop(*[f"_r_{c}" for c in keys])
