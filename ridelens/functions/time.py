"""Calendar helpers on wall-clock ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_date(col) -> Column:
    """The calendar day of a timestamp (not the week-based year)."""
    return F.to_date(_c(col))


def month_start(col) -> Column:
    """First day of the timestamp's calendar month."""
    return F.trunc(_c(col), "month")


def iso_weekday(col) -> Column:
    """1 = Monday through 7 = Sunday."""
    return ((F.dayofweek(_c(col)) + 5) % 7 + 1).cast("int")


def hour_of_day(col) -> Column:
    return F.hour(_c(col)).cast("int")


def epoch_seconds(col) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp.

    Built from the value's own date and clock fields, which Spark reads from a
    ``timestamp_ntz`` without any time zone; a daylight-saving gap or overlap in
    the session zone cannot move it.
    """
    c = _c(col)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)).cast("bigint")


def seconds_between(start, end) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``; negative when reversed."""
    return epoch_seconds(end) - epoch_seconds(start)


def format_timestamp(col, pattern: str = TIMESTAMP_TEXT) -> Column:
    """Render a wall-clock timestamp as text; ``HH:mm:ss`` are hours, minutes, seconds.

    The default pattern is assembled from the timestamp's own fields, so no
    time zone is involved: ``date_format`` would pass a ``timestamp_ntz``
    through the session zone and move a time inside a daylight-saving gap by an
    hour.  Other patterns use ``date_format``.
    """
    c = _c(col)
    if pattern == TIMESTAMP_TEXT:
        return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(c), F.month(c), F.dayofmonth(c),
                               F.hour(c), F.minute(c), F.floor(F.second(c)).cast("int"))
    return F.date_format(c, pattern)


def from_epoch_seconds(seconds) -> Column:
    """The wall-clock ``timestamp_ntz`` that is ``seconds`` after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", _c(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_round_trip(col, pattern: str = TIMESTAMP_TEXT) -> Column:
    """Text form of a timestamp after a trip through epoch seconds, with no time zone involved."""
    return format_timestamp(from_epoch_seconds(epoch_seconds(col)), pattern)


def hour_start(col) -> Column:
    """The wall-clock timestamp truncated to its hour, with no time zone involved."""
    return from_epoch_seconds(F.floor(epoch_seconds(col) / 3600) * 3600)


def event_time(col) -> Column:
    """A ``timestamp`` for watermarks: the wall-clock value read as UTC.

    Streaming watermarks need ``timestamp``, not ``timestamp_ntz``.  Reading
    the wall clock as UTC keeps the order of the values exactly and cannot be
    shifted by a daylight-saving change.
    """
    return F.timestamp_seconds(epoch_seconds(col))


def wall_clock(col) -> Column:
    """Back from :func:`event_time` to the ``timestamp_ntz`` wall-clock value."""
    return from_epoch_seconds(F.unix_seconds(_c(col)))
