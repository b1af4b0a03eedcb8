"""The cleaned ride table: every ride once, with its payment, and nothing contradictory or impossible in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens import schemas
from ridelens.functions.geo import inside_area, recorded
from ridelens.operators.joins import join_composite

RIDE_VALUES = [n for n, _ in schemas.TRIP_COLUMNS if n not in schemas.TRIP_KEY]
PAYMENT_VALUES = [n for n, _ in schemas.FARE_COLUMNS if n not in schemas.TRIP_KEY]


def one_value_each(table: DataFrame, values: list[str], conflicts: str) -> DataFrame:
    """One row per trip key with the value that its rows agree on, or null, and the number of columns in which they don't."""
    ends = [f(c).alias(f"{c}_{end}") for c in values for end, f in (("low", F.min), ("high", F.max))]
    clash = {c: F.col(f"{c}_low") != F.col(f"{c}_high") for c in values}
    number = sum((F.when(clash[c], 1).otherwise(0) for c in values), F.lit(0))
    return table.groupBy(*schemas.TRIP_KEY).agg(*ends).select(
        *schemas.TRIP_KEY, *[F.when(~clash[c], F.col(f"{c}_low")).alias(c) for c in values], number.alias(conflicts))


def trusted_rides(trips: DataFrame, fares: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Every ride once, with the values that its records agree on and its payment; impossible values are null.

    Records with one trip key are one ride.  Rides without a vendor have no
    payment, as a null never matches.  Both tables are shuffled once, on the trip
    key, which the grouping and the join share.
    """
    rides = one_value_each(trips, RIDE_VALUES, "ride_conflicts")
    paid = one_value_each(fares.where(F.col("vendor_id").isNotNull()), PAYMENT_VALUES, "payment_conflicts").withColumn("paid", F.lit(True))
    joined = join_composite(rides, paid, schemas.TRIP_KEY, "left")
    mph = F.col("trip_distance") * 3600 / F.col("trip_time_in_secs")
    wrong = {
        "passenger_count": ~F.col("passenger_count").between(1, 6),
        "dropoff_datetime": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "trip_distance": (F.col("trip_time_in_secs") > 0) & (mph > max_mph),
    }
    for end in ("pickup", "dropoff"):
        place = f"{end}_longitude", f"{end}_latitude"
        wrong |= dict.fromkeys(place, ~(recorded(*place) & inside_area(*place)))
    wrong = {c: F.col(c).isNotNull() & F.coalesce(test, F.lit(False)) for c, test in wrong.items()}
    blanked = sum((F.when(test, 1).otherwise(0) for test in wrong.values()), F.lit(0))
    columns = [*schemas.TRIP_KEY, *RIDE_VALUES, *PAYMENT_VALUES]
    return joined.select(
        *[F.when(~wrong[c], F.col(c)).alias(c) if c in wrong else F.col(c) for c in columns],
        F.coalesce("paid", F.lit(False)).alias("has_payment"),
        (F.col("ride_conflicts") + F.coalesce("payment_conflicts", F.lit(0))).alias("num_conflicts"), blanked.alias("num_blanked"))


def _one(c: str) -> str:
    return f"CASE WHEN count(DISTINCT {c}) = 1 THEN any_value({c}) END AS {c}"


def _clashes(columns: list[str]) -> str:
    return " + ".join(f"CAST(count(DISTINCT {c}) > 1 AS INT)" for c in columns)


def _end_ok(end: str) -> str:
    return f"({end}_longitude BETWEEN -74.30 AND -73.65 AND {end}_latitude BETWEEN 40.45 AND 40.95) IS TRUE"


_KEY = ", ".join(schemas.TRIP_KEY)
_WRONG = {"passenger_count": "passenger_count NOT BETWEEN 1 AND 6", "dropoff_datetime": "dropoff_datetime < pickup_datetime",
          "trip_distance": "trip_time_in_secs > 0 AND trip_distance * 3600 / trip_time_in_secs > 100",
          **{f"{end}_{axis}": f"NOT {_end_ok(end)}" for end in ("pickup", "dropoff") for axis in ("longitude", "latitude")}}

TRUSTED_RIDES_SQL = f"""
WITH r AS (SELECT {_KEY}, {", ".join(map(_one, RIDE_VALUES))}, {_clashes(RIDE_VALUES)} AS ride_conflicts FROM trips GROUP BY ALL),
     p AS (SELECT {_KEY}, {", ".join(map(_one, PAYMENT_VALUES))}, {_clashes(PAYMENT_VALUES)} AS payment_conflicts, true AS paid
           FROM fares WHERE vendor_id IS NOT NULL GROUP BY ALL)
SELECT {_KEY}, {", ".join(f"CASE WHEN ({_WRONG[c]}) IS NOT TRUE THEN {c} END AS {c}" if c in _WRONG else c for c in RIDE_VALUES)},
       {", ".join(PAYMENT_VALUES)}, coalesce(paid, false) AS has_payment,
       ride_conflicts + coalesce(payment_conflicts, 0) AS num_conflicts,
       {" + ".join(f"CAST({c} IS NOT NULL AND ({test}) IS TRUE AS INT)" for c, test in _WRONG.items())} AS num_blanked
FROM r LEFT JOIN p USING ({_KEY})
"""
