"""Exports of the joined tables for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens import schemas
from ridelens.functions.time import format_timestamp
from ridelens.plans.enrich import TRIP_FARES_CTE

TWO_DECIMALS = schemas.MONEY_COLUMNS + ["trip_distance"]
SIX_DECIMALS = schemas.COORDINATES


def _fixed(col: str, places: int) -> Column:
    """Text with exactly ``places`` decimals, rounded half away from zero on the decimal value."""
    exact = F.col(col).try_cast(T.DecimalType(38, places)).cast("string")
    return F.coalesce(exact, F.format_string(f"%.{places}f", F.col(col)))


def field_text(name: str, kind: T.DataType) -> Column:
    """One field as export text; null is an empty field."""
    if name in TWO_DECIMALS:
        text = _fixed(name, 2)
    elif name in SIX_DECIMALS:
        text = _fixed(name, 6)
    elif isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        text = format_timestamp(name)
    else:
        text = F.col(name).cast("string")
    return F.when(F.col(name).isNotNull(), text).otherwise(F.lit(""))


def trip_fares_lines(trip_fares: DataFrame) -> DataFrame:
    """One comma-joined text line per joined trip, in ``trip_fares`` column order.

    Text fields are written as stored, unquoted; keep them free of commas.
    """
    fields = [field_text(f.name, f.dataType) for f in schemas.TRIP_FARES.fields]
    return trip_fares.select(F.concat_ws(",", *fields).alias("line"))


def _sql_text(name: str, kind) -> str:
    if name in TWO_DECIMALS:
        text = f"CAST(CAST({name} AS DECIMAL(38,2)) AS VARCHAR)"
    elif name in SIX_DECIMALS:
        text = f"CAST(CAST({name} AS DECIMAL(38,6)) AS VARCHAR)"
    elif isinstance(kind, T.TimestampNTZType):
        text = f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
    else:
        text = f"CAST({name} AS VARCHAR)"
    return f"coalesce({text}, '')"


EXPORT_TRIP_FARES_TEXT_SQL = TRIP_FARES_CTE + "SELECT concat_ws(',', " + ", ".join(
    _sql_text(f.name, f.dataType) for f in schemas.TRIP_FARES.fields) + """) AS line
FROM trip_fares ORDER BY medallion, hack_license, pickup_datetime
"""
