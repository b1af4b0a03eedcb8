"""Position tests and grid cells for GPS coordinates (0 means not recorded)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.schemas import COORDINATES

# The service area, bounds included.
MIN_LONGITUDE, MAX_LONGITUDE = -74.30, -73.65
MIN_LATITUDE, MAX_LATITUDE = 40.45, 40.95


def all_zero(cols=COORDINATES) -> Column:
    """Every listed coordinate equals 0; a null is not 0."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c) == 0, F.lit(False)) for c in cols])


def any_equals(value, cols) -> Column:
    """The value is among the listed fields (null-safe false)."""
    return F.coalesce(F.lit(value).isin(*[F.col(c) for c in cols]), F.lit(False))


def recorded(lon: str, lat: str) -> Column:
    """An end is recorded when both coordinates are non-null and not both 0."""
    return F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~((F.col(lon) == 0) & (F.col(lat) == 0))


def inside_area(lon: str, lat: str) -> Column:
    return (F.col(lon).between(MIN_LONGITUDE, MAX_LONGITUDE)
            & F.col(lat).between(MIN_LATITUDE, MAX_LATITUDE))


def micro_degrees(col: str) -> Column:
    """A coordinate as whole millionths of a degree, rounded on its decimal form, so that differences are exact."""
    return (F.col(col).try_cast("decimal(38,6)") * 1_000_000).cast("bigint")


def grid_cell(col: str, cells_per_degree: int = 100) -> Column:
    """floor(coordinate * cells_per_degree), computed on the coordinate rounded to
    six decimals as an exact decimal, so 40.75 lands in cell 4075, not 4074."""
    exact = F.col(col).try_cast("decimal(38,6)")
    return F.floor(exact * F.lit(cells_per_degree)).cast("bigint")
