"""Audits of the joined rides: negative fares, duplicate pickups, missing GPS, shared taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.geo import all_zero
from ridelens.functions.money import cents
from ridelens.plans.enrich import TRIP_FARES_CTE

# How a row counts as missing its GPS position.
GPS_RULES = {
    "all": lambda: all_zero(),
    "pickup_longitude": lambda: F.coalesce(F.col("pickup_longitude") == 0, F.lit(False)),
}


def negative_fare_count(trip_fares: DataFrame) -> DataFrame:
    """One row: trips with a fare below zero.  Zero is valid; null is not counted."""
    return trip_fares.agg(F.count_if(cents("fare_amount") < 0).alias("num_trips"))


def duplicate_pickups(trip_fares: DataFrame) -> DataFrame:
    """Each (taxi, pickup second) with two or more joined trips, whoever drove, listed once."""
    return (trip_fares.groupBy("medallion", "pickup_datetime").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select("medallion", "pickup_datetime")
            .orderBy("medallion", "pickup_datetime"))


def missing_gps_rate(trip_fares: DataFrame, rule: str = "all", keep_clean: bool = False) -> DataFrame:
    """Per taxi: 100 * trips missing GPS / all its trips.

    ``rule='all'`` needs all four coordinates to be 0; ``rule='pickup_longitude'``
    looks at the pickup longitude alone.  Taxis with no such trip are dropped
    unless ``keep_clean`` keeps them at 0.
    """
    missing = GPS_RULES[rule]()
    out = trip_fares.groupBy("medallion").agg(F.count_if(missing).alias("missing"),
                                              F.count(F.lit(1)).alias("total"))
    if not keep_clean:
        out = out.where(F.col("missing") > 0)
    return (out.select("medallion",
                       (F.lit(100.0) * F.col("missing") / F.col("total")).alias("percentage_of_trips"))
            .orderBy("medallion"))


def taxis_per_driver(trip_fares: DataFrame) -> DataFrame:
    """Distinct taxis per driver, to find drivers who use several vehicles."""
    return (trip_fares.groupBy("hack_license")
            .agg(F.countDistinct("medallion").alias("num_taxis_used"))
            .orderBy("hack_license"))


NEGATIVE_FARE_COUNT_SQL = TRIP_FARES_CTE + """
SELECT CAST(count(*) FILTER (WHERE CAST(fare_amount AS DECIMAL(18,2)) < 0) AS BIGINT) AS num_trips
FROM trip_fares
"""

DUPLICATE_PICKUPS_SQL = TRIP_FARES_CTE + """
SELECT medallion, pickup_datetime FROM trip_fares
GROUP BY medallion, pickup_datetime HAVING count(*) > 1 ORDER BY medallion, pickup_datetime
"""

MISSING_GPS_RATE_SQL = TRIP_FARES_CTE + """
SELECT medallion,
       100.0 * count(*) FILTER (WHERE pickup_longitude = 0 AND pickup_latitude = 0
                                  AND dropoff_longitude = 0 AND dropoff_latitude = 0) / count(*)
         AS percentage_of_trips
FROM trip_fares GROUP BY medallion
HAVING count(*) FILTER (WHERE pickup_longitude = 0 AND pickup_latitude = 0
                          AND dropoff_longitude = 0 AND dropoff_latitude = 0) > 0
ORDER BY medallion
"""

MISSING_GPS_RATE_PICKUP_LONGITUDE_SQL = TRIP_FARES_CTE + """
SELECT medallion, 100.0 * count(*) FILTER (WHERE pickup_longitude = 0) / count(*) AS percentage_of_trips
FROM trip_fares GROUP BY medallion ORDER BY medallion
"""

TAXIS_PER_DRIVER_SQL = TRIP_FARES_CTE + """
SELECT hack_license, count(DISTINCT medallion) AS num_taxis_used FROM trip_fares
GROUP BY hack_license ORDER BY hack_license
"""
