"""Strict parsing of delivered text fields into typed values.

A field that does not have the exact form of its type becomes null; Spark's
own casts are more lenient (they trim spaces and accept ``1e5`` or ``NaN``), so
each cast is gated by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_value(text: Column, kind: T.DataType) -> Column:
    """Typed value of a text field, or null when it does not parse."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegerType):
        pattern, target = INT_PATTERN, "int"
    elif isinstance(kind, T.LongType):
        pattern, target = INT_PATTERN, "bigint"
    elif isinstance(kind, T.DoubleType):
        pattern, target = DOUBLE_PATTERN, "double"
    elif isinstance(kind, T.TimestampNTZType):
        pattern, target = TIMESTAMP_PATTERN, "timestamp_ntz"
    else:
        raise ValueError(f"no parser for {kind}")
    return F.when(text.rlike(pattern), text.try_cast(target))


def unparsable(text: Column, kind: T.DataType) -> Column:
    """True when a non-empty field does not parse as its type."""
    if isinstance(kind, T.StringType):
        return F.lit(False)
    return text.isNotNull() & (text != "") & parse_value(text, kind).isNull()
