"""How unusual each joined trip's fare is, given its distance, duration and rate code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.joins import join_null_safe
from ridelens.plans.enrich import TRIP_FARES_CTE

# Rides are compared with others of the same rate code and of similar distance
# and duration: bins are quarter-octaves of (1 + miles) and (1 + minutes).
BINS_PER_OCTAVE = 4
# The median absolute deviation times this estimates a standard deviation.
MAD_TO_SIGMA = 1.4826
# Spread floor in dollars, so that groups of identical fares do not divide by 0.
MIN_SPREAD = 0.5
QUANTILE_ACCURACY = 10_000

# What scoring needs of a joined trip; the table is read three times, so callers stage it.
COLUMNS = ["medallion", "hack_license", "vendor_id", "pickup_datetime", "rate_code", "trip_distance",
           "trip_time_in_secs", "fare_amount"]


def _octave_bin(col: F.Column) -> F.Column:
    return F.when(col.isNull() | (col < 0), F.lit(-1)).otherwise(
        F.floor(F.log2(F.lit(1.0) + col) * BINS_PER_OCTAVE)).cast("int")


def fare_outlier_scores(trip_fares: DataFrame) -> DataFrame:
    """A robust z-score of every joined trip's fare within its peer group.

    Peers share the rate code (a missing one is its own group) and the
    distance and duration bins.  The score
    is (fare - peer median) / (1.4826 * peer median absolute deviation), with
    the spread floored at ``MIN_SPREAD`` dollars; |score| above about 5 marks
    a fare worth a look.  Medians come from mergeable quantile sketches, so a
    peer group holding a third of all rides still aggregates in parallel.
    Trips without a fare get no score.
    """
    peers = ["rate_code", "distance_bin", "duration_bin"]
    rides = (trip_fares
             .withColumn("distance_bin", _octave_bin(F.col("trip_distance")))
             .withColumn("duration_bin", _octave_bin(F.col("trip_time_in_secs") / 60.0)))
    medians = (rides.where(F.col("fare_amount").isNotNull()).groupBy(*peers)
               .agg(F.percentile_approx("fare_amount", 0.5, QUANTILE_ACCURACY).alias("peer_median_fare"),
                    F.count(F.lit(1)).alias("peer_trips")))
    with_median = join_null_safe(rides, medians, peers, "left")
    spread = (with_median.where(F.col("fare_amount").isNotNull()).groupBy(*peers)
              .agg(F.percentile_approx(F.abs(F.col("fare_amount") - F.col("peer_median_fare")), 0.5,
                                       QUANTILE_ACCURACY).alias("peer_mad")))
    scored = join_null_safe(with_median, spread, peers, "left")
    sigma = F.greatest(F.col("peer_mad") * MAD_TO_SIGMA, F.lit(MIN_SPREAD))
    return scored.select(
        "medallion", "hack_license", "vendor_id", "pickup_datetime", "rate_code", "trip_distance",
        "trip_time_in_secs", "fare_amount", "peer_trips", "peer_median_fare",
        ((F.col("fare_amount") - F.col("peer_median_fare")) / sigma).alias("fare_score"))


def _sql_bin(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL OR {expr} < 0 THEN -1 "
            f"ELSE CAST(floor(log2(1.0 + {expr}) * {BINS_PER_OCTAVE}) AS INTEGER) END")


FARE_OUTLIER_SCORES_SQL = TRIP_FARES_CTE + f"""
, rides AS (
  SELECT *, {_sql_bin('trip_distance')} AS distance_bin, {_sql_bin('trip_time_in_secs / 60.0')} AS duration_bin
  FROM trip_fares),
  medians AS (
  SELECT rate_code, distance_bin, duration_bin, quantile_disc(fare_amount, 0.5) AS peer_median_fare,
         count(*) AS peer_trips
  FROM rides WHERE fare_amount IS NOT NULL GROUP BY ALL),
  spread AS (
  SELECT r.rate_code, r.distance_bin, r.duration_bin,
         quantile_disc(abs(r.fare_amount - m.peer_median_fare), 0.5) AS peer_mad
  FROM rides r JOIN medians m ON r.rate_code IS NOT DISTINCT FROM m.rate_code
   AND r.distance_bin = m.distance_bin AND r.duration_bin = m.duration_bin
  WHERE r.fare_amount IS NOT NULL GROUP BY ALL)
SELECT r.medallion, r.hack_license, r.vendor_id, r.pickup_datetime, r.rate_code, r.trip_distance,
       r.trip_time_in_secs, r.fare_amount, m.peer_trips, m.peer_median_fare,
       (r.fare_amount - m.peer_median_fare) / greatest(s.peer_mad * {MAD_TO_SIGMA}, {MIN_SPREAD}) AS fare_score
FROM rides r
LEFT JOIN medians m ON r.rate_code IS NOT DISTINCT FROM m.rate_code
 AND r.distance_bin = m.distance_bin AND r.duration_bin = m.duration_bin
LEFT JOIN spread s ON r.rate_code IS NOT DISTINCT FROM s.rate_code
 AND r.distance_bin = s.distance_bin AND r.duration_bin = s.duration_bin
"""
