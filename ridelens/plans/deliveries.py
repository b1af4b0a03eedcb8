"""Load delivered rides and payments on top of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.money import TOTAL_CENTS, sum_cents, sum_of_parts
from ridelens.functions.time import calendar_date
from ridelens.operators.joins import join_null_safe
from ridelens.plans.enrich import join_trip_fares


def near_pickups(held: DataFrame, delivered: DataFrame) -> DataFrame:
    """The rows of ``held`` with pickups between the first and the last delivered one: all that can equal or match one.

    Two times reach the scan as a filter, which skips the files and row groups of other months.
    """
    ends = delivered.agg(F.min("pickup_datetime").cast("string"), F.max("pickup_datetime").cast("string")).first()
    first, last = [F.lit(t).cast("timestamp_ntz") for t in ends]
    return held.where(F.col("pickup_datetime").between(first, last) | F.col("pickup_datetime").isNull())


def new_rows(held: DataFrame, delivered: DataFrame) -> DataFrame:
    """Distinct delivered rows that ``held`` doesn't have; null equals null.

    A delivery is small beside the table, so the rows both have are picked out
    of the table first: the table is scanned, and shuffled only when the
    delivery is too large for Spark to broadcast.
    """
    return delivered.subtract(join_null_safe(held, delivered, held.columns, "left_semi"))


def added_trip_fares(trips: DataFrame, fares: DataFrame, new_trips: DataFrame, new_fares: DataFrame) -> DataFrame:
    """What the joined table gains: pairs with a new ride, a new payment or both."""
    return (join_trip_fares(near_pickups(trips, new_fares).unionByName(new_trips), new_fares)
            .unionByName(join_trip_fares(new_trips, near_pickups(fares, new_trips))))


def daily_totals(trip_fares: DataFrame) -> DataFrame:
    """Per pickup date of the joined table: its rows, revenue and tolls."""
    return trip_fares.groupBy(calendar_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum(sum_of_parts("fare_amount", "surcharge", "tip_amount")).cast(TOTAL_CENTS).alias("total_revenue"),
        sum_cents("tolls_amount").alias("total_tolls"))


def totals_after_load(before: DataFrame, added: DataFrame) -> DataFrame:
    """Daily totals with those of the added rows; ``before`` has a row per date, so the joined table isn't read again."""
    rows = before.withColumn("added_trips", F.lit(0)).unionByName(daily_totals(added).withColumn("added_trips", F.col("num_trips")))
    return rows.groupBy("date").agg(
        F.sum("num_trips").alias("num_trips"), F.sum("added_trips").alias("added_trips"),
        F.sum("total_revenue").cast(TOTAL_CENTS).alias("total_revenue"), F.sum("total_tolls").cast(TOTAL_CENTS).alias("total_tolls"))


DAILY_TOTALS = T.StructType([T.StructField("date", T.DateType()), T.StructField("num_trips", T.LongType()),
                             T.StructField("total_revenue", TOTAL_CENTS), T.StructField("total_tolls", TOTAL_CENTS)])

# The licence columns that revenue is reported by.
REPORTS = ("vehicle_type", "medallion_type", "agent_number")


def revenue_groups(in_force: DataFrame) -> DataFrame:
    """Payments, revenue and tips per value of each licence column in ``REPORTS``.

    One pass over the payments groups them by all three columns at once; that
    small result is then added up per column.
    """
    groups = in_force.groupBy(*REPORTS).agg(F.count(F.lit(1)).alias("n"), sum_cents("fare_amount").alias("revenue"),
                                            sum_cents("tip_amount").alias("tip"))
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("report"), F.col(c).alias("group_value")) for c in REPORTS]))
    return groups.select(each, "n", "revenue", "tip").groupBy("report", "group_value").agg(
        F.sum("n").alias("num_payments"), F.sum("revenue").cast(TOTAL_CENTS).alias("total_revenue"),
        F.sum("tip").cast(TOTAL_CENTS).alias("total_tip"))


def groups_after_load(in_force: DataFrame, added: DataFrame) -> DataFrame:
    """The revenue groups of all payments, with how many of each ``added`` holds."""
    new = revenue_groups(added).select("report", "group_value", F.col("num_payments").alias("added_payments"))
    return (join_null_safe(revenue_groups(in_force), new, ["report", "group_value"], "left")
            .select("report", "group_value", "num_payments", F.coalesce("added_payments", F.lit(0)).alias("added_payments"),
                    "total_revenue", "total_tip"))


# ``delivered_trips`` and ``delivered_fares`` hold the typed good lines of a delivery.
LOAD_DELIVERY_SQL = """
WITH t AS (SELECT * FROM trips UNION ALL (SELECT * FROM delivered_trips EXCEPT SELECT * FROM trips)),
f AS (SELECT * FROM fares UNION ALL (SELECT * FROM delivered_fares EXCEPT SELECT * FROM fares)),
before AS (
  SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS n
  FROM trips JOIN fares USING (medallion, hack_license, vendor_id, pickup_datetime) GROUP BY 1),
after AS (
  SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS n,
         sum(CAST(fare_amount AS DECIMAL(18,2)) + CAST(surcharge AS DECIMAL(18,2)) + CAST(tip_amount AS DECIMAL(18,2)))
           AS total_revenue,
         sum(CAST(tolls_amount AS DECIMAL(18,2))) AS total_tolls
  FROM t JOIN f USING (medallion, hack_license, vendor_id, pickup_datetime) GROUP BY 1)
SELECT date, after.n AS num_trips, after.n - coalesce(before.n, 0) AS added_trips, total_revenue, total_tolls
FROM after LEFT JOIN before USING (date)
"""

# ``delivered_fares`` and ``delivered_licenses`` hold the typed good lines of a delivery.
REFRESH_REVENUE_REPORTS_SQL = """
WITH f AS (SELECT *, false AS is_new FROM fares
           UNION ALL SELECT *, true FROM (SELECT * FROM delivered_fares EXCEPT SELECT * FROM fares)),
l AS (SELECT * FROM licenses UNION ALL (SELECT * FROM delivered_licenses EXCEPT SELECT * FROM licenses)),
numbered AS (SELECT *, row_number() OVER () AS n FROM f),
found AS (
  SELECT f.n, l.vehicle_type, l.medallion_type, l.agent_number,
         row_number() OVER (PARTITION BY f.n ORDER BY l.last_updated_date || ' ' || l.last_updated_time DESC,
           l.vehicle_type DESC NULLS LAST, l.medallion_type DESC NULLS LAST, l.agent_number DESC NULLS LAST,
           l.current_status DESC NULLS LAST) AS place
  FROM numbered f JOIN l ON l.medallion = f.medallion
   AND l.last_updated_date || ' ' || l.last_updated_time <= strftime(f.pickup_datetime, '%Y-%m-%d %H:%M')),
held AS (SELECT numbered.*, vehicle_type, medallion_type, agent_number
         FROM numbered LEFT JOIN found ON found.n = numbered.n AND place = 1),
each AS (SELECT 'vehicle_type' AS report, vehicle_type AS group_value, * FROM held
         UNION ALL SELECT 'medallion_type', medallion_type, * FROM held
         UNION ALL SELECT 'agent_number', agent_number, * FROM held)
SELECT report, group_value, count(*) AS num_payments, count_if(is_new) AS added_payments,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_tip
FROM each GROUP BY 1, 2
"""
