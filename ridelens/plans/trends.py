"""Revenue and activity over time, by payment type, vendor, driver and rate code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.money import TOTAL_CENTS, cents, ratio, sum_cents
from ridelens.functions.time import calendar_date, hour_of_day, iso_weekday, month_start
from ridelens.plans.enrich import TRIP_FARES_CTE
from ridelens.plans.profiles import DAILY_REVENUE_SQL

# Payment-type codes that get their own column in the monthly pivot.
PAYMENT_TYPES = ["CRD", "CSH", "NOC", "DIS", "UNK"]


def hourly_trip_profile(trip_fares: DataFrame) -> DataFrame:
    """Per (ISO weekday, hour of pickup): trips, fare revenue and mean distance."""
    return (trip_fares.groupBy(iso_weekday("pickup_datetime").alias("weekday"),
                               hour_of_day("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("num_trips"), sum_cents("fare_amount").alias("total_fare"),
                 F.avg("trip_distance").alias("avg_distance")))


def monthly_revenue_by_payment_type(fares: DataFrame) -> DataFrame:
    """Per (month, payment type): payments, fares, tips and totals charged, in exact cents."""
    return (fares.groupBy(month_start("pickup_datetime").alias("month"), "payment_type")
            .agg(F.count(F.lit(1)).alias("num_fares"), sum_cents("fare_amount").alias("total_fare"),
                 sum_cents("tip_amount").alias("total_tip"), sum_cents("total_amount").alias("total_charged")))


def driver_earnings(trip_fares: DataFrame) -> DataFrame:
    """Per driver: joined trips, distinct days worked, fares, tips and totals charged."""
    return (trip_fares.groupBy("hack_license")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.countDistinct(calendar_date("pickup_datetime")).alias("days_worked"),
                 sum_cents("fare_amount").alias("total_fare"), sum_cents("tip_amount").alias("total_tip"),
                 sum_cents("total_amount").alias("total_charged")))


def top_drivers_per_month(trip_fares: DataFrame, k: int = 10) -> DataFrame:
    """For each month, the ``k`` drivers with the most fare + tip, ranked 1..k without gaps.

    Revenue per (month, driver) comes from one partial-then-final aggregation.
    The ranking filter below ``row_number`` lets Spark keep only the top ``k``
    of each month inside every task before the window's shuffle, so a month's
    window never holds more than ``k`` rows per upstream task.
    """
    both = F.col("fare_amount").isNotNull() & F.col("tip_amount").isNotNull()
    per_driver = (trip_fares.groupBy(month_start("pickup_datetime").alias("month"), "hack_license")
                  .agg(F.coalesce(F.sum(F.when(both, cents("fare_amount") + cents("tip_amount"))),
                                  F.lit(0)).cast(TOTAL_CENTS).alias("revenue")))
    rank = F.row_number().over(Window.partitionBy("month")
                               .orderBy(F.col("revenue").desc(), F.col("hack_license").asc()))
    return (per_driver.withColumn("rank_in_month", rank).where(F.col("rank_in_month") <= k)
            .select("month", F.col("rank_in_month").cast("int"), "hack_license", "revenue"))


def tip_rate_by_payment_type(fares: DataFrame) -> DataFrame:
    """Per payment type: payments, how many tipped, and tips as a share of fares."""
    usable = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & (F.col("fare_amount") > 0)
    return (fares.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("num_fares"), F.count_if(F.col("tip_amount") > 0).alias("tipped"),
                 F.sum(F.when(usable, cents("tip_amount"))).alias("tips"),
                 F.sum(F.when(usable, cents("fare_amount"))).alias("fares"))
            .select("payment_type", "num_fares", "tipped", ratio(F.col("tips"), F.col("fares")).alias("tip_share")))


def revenue_rollup_vendor_payment(fares: DataFrame) -> DataFrame:
    """Fare revenue per (vendor, payment type), per vendor, and in total.

    ``level`` is 2 for a pair, 1 for a vendor subtotal and 0 for the grand
    total, so a subtotal row is never confused with a null in the data.
    """
    return (fares.rollup("vendor_id", "payment_type")
            .agg(F.count(F.lit(1)).alias("num_fares"), sum_cents("fare_amount").alias("total_fare"),
                 (F.lit(2) - F.grouping("vendor_id") - F.grouping("payment_type")).cast("int").alias("level"))
            .select("level", "vendor_id", "payment_type", "num_fares", "total_fare"))


def monthly_payment_pivot(fares: DataFrame, payment_types=PAYMENT_TYPES) -> DataFrame:
    """One row per month, fare revenue in one column per payment type plus ``other``."""
    bucket = (F.when(F.col("payment_type").isin(*payment_types), F.lower("payment_type"))
              .otherwise(F.lit("other")))
    names = [p.lower() for p in payment_types] + ["other"]
    pivoted = (fares.withColumn("bucket_name", bucket)
               .groupBy(month_start("pickup_datetime").alias("month"))
               .pivot("bucket_name", names)
               .agg(sum_cents("fare_amount")))
    return pivoted.select("month", *[F.coalesce(F.col(n), F.lit(0).cast(TOTAL_CENTS)).cast(TOTAL_CENTS).alias(n)
                                     for n in names])


def rolling_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per date of ``daily``: revenue over that date and the ``days - 1`` calendar days before.

    Each date's revenue is sent to the dates it counts toward, then summed
    there; only dates present in ``daily``, which send to themselves, are
    reported.  One grouping does it, so ``daily`` is computed once and no
    single task sees the whole calendar.
    """
    ahead = F.posexplode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("days_ahead", "date")
    return (daily.select(ahead, "total_revenue").groupBy("date")
            .agg(F.sum("total_revenue").cast(TOTAL_CENTS).alias("revenue_7d"),
                 F.count(F.lit(1)).cast("int").alias("days_present"), F.min("days_ahead").alias("nearest"))
            .where("nearest = 0").select("date", "revenue_7d", "days_present"))


def daily_revenue_change(daily: DataFrame) -> DataFrame:
    """Change in revenue against the previous date present.

    The daily table has one row per calendar date, so ordering it in one
    window stays small whatever the number of rides.
    """
    w = Window.orderBy("date")
    return (daily.select("date", "total_revenue",
                         F.lag("date").over(w).alias("previous_date"),
                         F.lag("total_revenue").over(w).alias("previous_revenue"))
            .withColumn("change", (F.col("total_revenue") - F.col("previous_revenue")).cast("decimal(21,2)")))


def fare_per_mile_by_rate_code(trip_fares: DataFrame) -> DataFrame:
    """Per rate code, over trips with distance and a fare: trips, miles and fare per mile."""
    return (trip_fares.where((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
            .groupBy("rate_code")
            .agg(F.count(F.lit(1)).alias("num_trips"), F.sum("trip_distance").alias("total_miles"),
                 F.sum(cents("fare_amount")).alias("fare"))
            .select("rate_code", "num_trips", "total_miles",
                    (F.col("fare").cast("double") / F.col("total_miles")).alias("fare_per_mile")))


def drivers_per_medallion_day(trips: DataFrame) -> DataFrame:
    """Per taxi and pickup date: rides and distinct drivers sharing the taxi."""
    return (trips.groupBy("medallion", calendar_date("pickup_datetime").alias("date"))
            .agg(F.count(F.lit(1)).alias("num_trips"), F.countDistinct("hack_license").alias("num_drivers")))


_SUM = "CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DECIMAL(20,2))"

HOURLY_TRIP_PROFILE_SQL = TRIP_FARES_CTE + f"""
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS num_trips, {_SUM.format(c="fare_amount")} AS total_fare, avg(trip_distance) AS avg_distance
FROM trip_fares GROUP BY 1, 2
"""

MONTHLY_REVENUE_BY_PAYMENT_TYPE_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, payment_type, count(*) AS num_fares,
       {_SUM.format(c="fare_amount")} AS total_fare, {_SUM.format(c="tip_amount")} AS total_tip,
       {_SUM.format(c="total_amount")} AS total_charged
FROM fares GROUP BY 1, 2
"""

DRIVER_EARNINGS_SQL = TRIP_FARES_CTE + f"""
SELECT hack_license, count(*) AS num_trips, count(DISTINCT CAST(pickup_datetime AS DATE)) AS days_worked,
       {_SUM.format(c="fare_amount")} AS total_fare, {_SUM.format(c="tip_amount")} AS total_tip,
       {_SUM.format(c="total_amount")} AS total_charged
FROM trip_fares GROUP BY hack_license
"""

TOP_DRIVERS_PER_MONTH_SQL = TRIP_FARES_CTE + """
, r AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, hack_license,
         CAST(coalesce(sum(CASE WHEN fare_amount IS NOT NULL AND tip_amount IS NOT NULL
                                THEN CAST(fare_amount AS DECIMAL(18,2)) + CAST(tip_amount AS DECIMAL(18,2)) END),
                       0) AS DECIMAL(20,2)) AS revenue
  FROM trip_fares GROUP BY 1, 2),
  k AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, hack_license ASC) AS INTEGER)
               AS rank_in_month FROM r)
SELECT month, rank_in_month, hack_license, revenue FROM k WHERE rank_in_month <= 10
"""

TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS num_fares, CAST(count(*) FILTER (WHERE tip_amount > 0) AS BIGINT) AS tipped,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount > 0) AS DOUBLE)
       / CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount > 0) AS DOUBLE)
         AS tip_share
FROM fares GROUP BY payment_type
"""

REVENUE_ROLLUP_VENDOR_PAYMENT_SQL = f"""
SELECT CAST(2 - grouping(vendor_id) - grouping(payment_type) AS INTEGER) AS level, vendor_id, payment_type,
       count(*) AS num_fares, {_SUM.format(c="fare_amount")} AS total_fare
FROM fares GROUP BY ROLLUP (vendor_id, payment_type)
"""

MONTHLY_PAYMENT_PIVOT_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
""" + ",\n".join(
    f"  CAST(coalesce(sum(CAST(fare_amount AS DECIMAL(18,2))) FILTER (WHERE payment_type = '{p}'), 0)"
    f" AS DECIMAL(20,2)) AS {p.lower()}" for p in PAYMENT_TYPES) + """,
  CAST(coalesce(sum(CAST(fare_amount AS DECIMAL(18,2))) FILTER (
      WHERE payment_type IS NULL OR payment_type NOT IN ('CRD', 'CSH', 'NOC', 'DIS', 'UNK')), 0)
    AS DECIMAL(20,2)) AS other
FROM fares GROUP BY 1
"""

_ROLLING_7DAY_BODY = """
SELECT d.date, CAST(sum(p.total_revenue) AS DECIMAL(20,2)) AS revenue_7d, CAST(count(*) AS INTEGER) AS days_present
FROM daily d JOIN daily p ON p.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
GROUP BY d.date
"""

_DAILY_REVENUE_CHANGE_BODY = """
SELECT date, total_revenue, lag(date) OVER (ORDER BY date) AS previous_date,
       lag(total_revenue) OVER (ORDER BY date) AS previous_revenue,
       CAST(total_revenue - lag(total_revenue) OVER (ORDER BY date) AS DECIMAL(21,2)) AS change
FROM daily
"""

FARE_PER_MILE_BY_RATE_CODE_SQL = TRIP_FARES_CTE + """
SELECT rate_code, count(*) AS num_trips, sum(trip_distance) AS total_miles,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / sum(trip_distance) AS fare_per_mile
FROM trip_fares WHERE trip_distance > 0 AND fare_amount IS NOT NULL GROUP BY rate_code
"""

DRIVERS_PER_MEDALLION_DAY_SQL = """
SELECT medallion, CAST(pickup_datetime AS DATE) AS date, count(*) AS num_trips,
       count(DISTINCT hack_license) AS num_drivers
FROM trips GROUP BY 1, 2
"""


def with_daily(sql: str) -> str:
    """Prefix ``sql`` with a ``daily`` table equal to the daily revenue report."""
    body = DAILY_REVENUE_SQL.strip()
    inner = body[len("WITH "):].rsplit("ORDER BY", 1)[0]
    select_at = inner.index("\nSELECT CAST(pickup_datetime AS DATE)")
    return "WITH " + inner[:select_at] + ",\ndaily AS (" + inner[select_at:] + ")\n" + sql


ROLLING_7DAY_REVENUE_SQL = with_daily(_ROLLING_7DAY_BODY)
DAILY_REVENUE_CHANGE_SQL = with_daily(_DAILY_REVENUE_CHANGE_BODY)
