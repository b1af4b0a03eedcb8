"""Approximate and sampled statistics: sketches that merge across tasks.

Quantiles use Spark's mergeable quantile summaries and distinct counts use
HyperLogLog sketches, so a group holding a third of all rows costs one small sketch
per task, never the group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.time import calendar_date, hour_of_day

# Rank error of the quantile summaries is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the HLL sketch's register count: about 0.8% relative standard error
# once the sketch is dense; below ~1,500 distinct values it holds exact 26-bit
# hash coupons, so small daily counts are exact with near certainty.
DISTINCT_LG_K = 14


def approx_fare_quantiles_by_vehicle_type(fare_licenses: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per vehicle type: non-null fares and approximate fare quantiles (median, 90th, 99th)."""
    q = F.percentile_approx("fare_amount", list(qs), QUANTILE_ACCURACY)
    return (fare_licenses.groupBy("vehicle_type")
            .agg(F.count("fare_amount").alias("num_fares"), q.alias("q"))
            .select("vehicle_type", "num_fares",
                    *[F.col("q")[i].alias(f"p{int(round(v * 100))}") for i, v in enumerate(qs)]))


def approx_distinct_drivers_per_day(trips: DataFrame) -> DataFrame:
    """Per pickup date: exact rides and an approximate count of distinct drivers."""
    return (trips.groupBy(calendar_date("pickup_datetime").alias("date"))
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("hack_license", DISTINCT_LG_K)).alias("approx_drivers")))


def approx_median_trip_time_by_hour(trips: DataFrame) -> DataFrame:
    """Per hour of pickup: rides with a metered time and its approximate median."""
    return (trips.groupBy(hour_of_day("pickup_datetime").alias("hour"))
            .agg(F.count("trip_time_in_secs").alias("num_trips"),
                 F.percentile_approx("trip_time_in_secs", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_secs")))


def sampled_fare_mean_by_payment_type(fares: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Mean fare per payment type estimated from an independent per-row sample."""
    sample = fares.where(F.col("fare_amount").isNotNull()).sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sample.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("sample_rows"), F.avg("fare_amount").alias("mean_fare")))
