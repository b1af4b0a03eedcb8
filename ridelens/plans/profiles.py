"""Profiles of the joined rides: fare bands, passengers, daily revenue, taxi activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.money import TOTAL_CENTS, cents, sum_cents, sum_of_parts
from ridelens.functions.time import calendar_date
from ridelens.plans.enrich import TRIP_FARES_CTE

# Upper edges of the metered-fare bands; the first band is closed at 0.
FARE_BAND_EDGES = (0, 5, 15, 30, 50, 100)


def _band_label(lo, hi=None) -> str:
    return f"{lo},{hi}" if hi is not None else f">{lo}"


def fare_distribution(trip_fares: DataFrame, edges=FARE_BAND_EDGES) -> DataFrame:
    """Trips per fare band, always one row per band and in band order.

    Bands are [e0, e1], (e1, e2], ..., (e_{n-2}, e_{n-1}] and above e_{n-1},
    compared on exact cents.  Negative and null fares fall in no band.  One
    aggregation counts every band (partial counts per task, one tiny final
    merge); the single result row is then unpivoted.
    """
    fare = cents("fare_amount")
    bands = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        low_ok = fare >= F.lit(lo) if i == 0 else fare > F.lit(lo)
        bands.append((_band_label(lo, hi), low_ok & (fare <= F.lit(hi))))
    bands.append((_band_label(edges[-1]), fare > F.lit(edges[-1])))
    counts = trip_fares.agg(*[F.count_if(cond).alias(f"b{i}") for i, (_, cond) in enumerate(bands)])
    rows = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(label).alias("amount_range"),
                              F.col(f"b{i}").alias("num_trips"))
                     for i, (label, _) in enumerate(bands)])
    return (counts.select(F.inline(rows))
            .orderBy("ordinal").select("amount_range", "num_trips"))


def passenger_distribution(trip_fares: DataFrame) -> DataFrame:
    """Trips per passenger count, every value kept, in numeric order with null first."""
    return (trip_fares.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("num_of_trips"))
            .orderBy(F.col("passenger_count").asc_nulls_first()))


def daily_revenue(trip_fares: DataFrame) -> DataFrame:
    """Per pickup date: sum of fare + surcharge + tip, and sum of tolls, in exact cents.

    A row with any of the three revenue parts null adds nothing to revenue but
    its tolls still count.
    """
    return (trip_fares
            .groupBy(calendar_date("pickup_datetime").alias("date"))
            .agg(F.sum(sum_of_parts("fare_amount", "surcharge", "tip_amount")).cast(TOTAL_CENTS)
                 .alias("total_revenue"),
                 sum_cents("tolls_amount").alias("total_tolls"))
            .orderBy("date"))


def medallion_activity(trip_fares: DataFrame) -> DataFrame:
    """Per taxi: trips, distinct calendar days driven, and trips per day driven."""
    return (trip_fares
            .groupBy("medallion")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.countDistinct(calendar_date("pickup_datetime")).alias("days_driven"))
            .withColumn("average", F.col("total_trips").cast("double") / F.col("days_driven"))
            .orderBy("medallion"))


FARE_DISTRIBUTION_SQL = TRIP_FARES_CTE + """
, c AS (SELECT CAST(fare_amount AS DECIMAL(18,2)) AS fare FROM trip_fares)
SELECT amount_range, num_trips FROM (
  SELECT 0 AS o, '0,5' AS amount_range, CAST(count(*) FILTER (WHERE fare >= 0 AND fare <= 5) AS BIGINT) AS num_trips FROM c
  UNION ALL SELECT 1, '5,15', CAST(count(*) FILTER (WHERE fare > 5 AND fare <= 15) AS BIGINT) FROM c
  UNION ALL SELECT 2, '15,30', CAST(count(*) FILTER (WHERE fare > 15 AND fare <= 30) AS BIGINT) FROM c
  UNION ALL SELECT 3, '30,50', CAST(count(*) FILTER (WHERE fare > 30 AND fare <= 50) AS BIGINT) FROM c
  UNION ALL SELECT 4, '50,100', CAST(count(*) FILTER (WHERE fare > 50 AND fare <= 100) AS BIGINT) FROM c
  UNION ALL SELECT 5, '>100', CAST(count(*) FILTER (WHERE fare > 100) AS BIGINT) FROM c)
ORDER BY o
"""

PASSENGER_DISTRIBUTION_SQL = TRIP_FARES_CTE + """
SELECT passenger_count, count(*) AS num_of_trips FROM trip_fares
GROUP BY passenger_count ORDER BY passenger_count NULLS FIRST
"""

DAILY_REVENUE_SQL = TRIP_FARES_CTE + """
SELECT CAST(pickup_datetime AS DATE) AS date,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2)) + CAST(surcharge AS DECIMAL(18,2))
                + CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(CAST(tolls_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_tolls
FROM trip_fares GROUP BY 1 ORDER BY 1
"""

MEDALLION_ACTIVITY_SQL = TRIP_FARES_CTE + """
SELECT medallion, count(*) AS total_trips,
       count(DISTINCT CAST(pickup_datetime AS DATE)) AS days_driven,
       CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(pickup_datetime AS DATE)) AS average
FROM trip_fares GROUP BY medallion ORDER BY medallion
"""
