"""Jobs that match records by time: licences in force, near-miss payments, fleet occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens import schemas
from ridelens.functions.money import sum_cents
from ridelens.functions.time import epoch_seconds, format_timestamp, from_epoch_seconds
from ridelens.operators.joins import join_null_safe
from ridelens.plans import quality

LICENSE_VALUES = ["vehicle_type", "medallion_type", "agent_number", "current_status"]
FARES_IN_FORCE = T.StructType(schemas.FARES.fields + [T.StructField(c, T.StringType()) for c in ["license_updated", *LICENSE_VALUES]])


def fares_with_license_in_force(fares: DataFrame, licenses: DataFrame) -> DataFrame:
    """Each payment with the licence version in force at its pickup, so revenue counts it once.

    A taxi's distinct versions (a handful) travel as one array per taxi, so
    the join keeps the number of payments; the newest version not after the
    pickup minute is the array's greatest that fits.  Of versions with one
    time the one with the greatest values holds, null being lowest.
    """
    version = F.struct(F.concat("last_updated_date", F.lit(" "), "last_updated_time").alias("license_updated"), *LICENSE_VALUES)
    versions = licenses.groupBy("medallion").agg(F.collect_set(version).alias("versions"))
    minute = F.substring(format_timestamp("pickup_datetime"), 1, 16)
    in_force = F.array_max(F.filter("versions", lambda v: v.license_updated <= F.col("minute")))
    return (fares.withColumn("minute", minute).join(versions, "medallion", "left").withColumn("v", in_force)
            .select(*[n for n, _ in schemas.FARE_COLUMNS], "v.license_updated", *[f"v.{c}" for c in LICENSE_VALUES]))


def recover_unmatched_payments(trips: DataFrame, fares: DataFrame, seconds: int = 5) -> DataFrame:
    """Unmatched rides and payments of one taxi and driver whose pickups are at most ``seconds`` apart.

    Times are cut into slots a little longer than the allowance.  A payment is
    sent to its own slot and both neighbours, so pairs meet by equal keys and
    the placeholder taxi's records are spread over the year's slots.
    """
    slot = lambda column: F.floor(epoch_seconds(column) / (seconds + 1))
    rides = quality.unmatched_trips(trips, fares).select(
        "medallion", "hack_license", F.col("vendor_id").alias("trip_vendor_id"),
        F.col("pickup_datetime").alias("trip_pickup"), slot("pickup_datetime").alias("slot"))
    charged = join_null_safe(quality.unmatched_fares(trips, fares).select(*schemas.TRIP_KEY),
                             fares.groupBy(*schemas.TRIP_KEY).agg(sum_cents("total_amount").alias("total_charged")),
                             schemas.TRIP_KEY)
    near = F.explode(F.sequence(slot("pickup_datetime") - 1, slot("pickup_datetime") + 1)).alias("slot")
    payments = charged.select("medallion", "hack_license", F.col("vendor_id").alias("fare_vendor_id"),
                              F.col("pickup_datetime").alias("fare_pickup"), "total_charged", near)
    apart = (epoch_seconds("fare_pickup") - epoch_seconds("trip_pickup")).cast("bigint")
    return (rides.join(payments, ["medallion", "hack_license", "slot"]).withColumn("secs_apart", apart)
            .where(F.abs("secs_apart") <= seconds)
            .select("medallion", "hack_license", "trip_vendor_id", "trip_pickup", "fare_vendor_id", "fare_pickup",
                    "secs_apart", "total_charged"))


def fleet_occupancy_by_hour(trips: DataFrame) -> DataFrame:
    """Per clock hour: taxis with passengers, and the seconds they had them, overlaps counted once.

    Rides are cut at full hours.  Of a taxi's rides that start in one second of
    an hour only the longest matters, so however many rides the placeholder
    taxi has, a window orders at most 3,600 rows.
    """
    start, end = epoch_seconds("pickup_datetime"), epoch_seconds("dropoff_datetime")
    rides = trips.select("medallion", start.alias("start"), end.alias("end")).where("end > start")
    hours = F.explode(F.sequence(F.floor(F.col("start") / 3600), F.floor((F.col("end") - 1) / 3600))).alias("hour")
    parts = (rides.select("medallion", hours, "start", "end")
             .groupBy("medallion", "hour", F.greatest("start", F.col("hour") * 3600).alias("start"))
             .agg(F.max(F.least("end", (F.col("hour") + 1) * 3600)).alias("end")))
    earlier = Window.partitionBy("medallion", "hour").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.col("start"))))
    return (parts.withColumn("secs", fresh).groupBy("medallion", "hour").agg(F.sum("secs").alias("secs"))
            .groupBy("hour").agg(F.count("*").alias("taxis_on_ride"), F.sum("secs").cast("bigint").alias("occupied_secs"))
            .select(from_epoch_seconds(F.col("hour") * 3600).alias("hour_start"), "taxis_on_ride", "occupied_secs"))


FARES_WITH_LICENSE_IN_FORCE_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM fares),
     found AS (
       SELECT f.n, l.last_updated_date || ' ' || l.last_updated_time AS license_updated,
              l.vehicle_type, l.medallion_type, l.agent_number, l.current_status,
              row_number() OVER (PARTITION BY f.n ORDER BY l.last_updated_date || ' ' || l.last_updated_time DESC,
                l.vehicle_type DESC NULLS LAST, l.medallion_type DESC NULLS LAST, l.agent_number DESC NULLS LAST,
                l.current_status DESC NULLS LAST) AS place
       FROM numbered f JOIN licenses l ON l.medallion = f.medallion
        AND l.last_updated_date || ' ' || l.last_updated_time <= strftime(f.pickup_datetime, '%Y-%m-%d %H:%M'))
SELECT f.* EXCLUDE (n), license_updated, vehicle_type, medallion_type, agent_number, current_status
FROM numbered f LEFT JOIN found ON found.n = f.n AND place = 1
"""

RECOVER_UNMATCHED_PAYMENTS_SQL = """
WITH rides AS (SELECT DISTINCT medallion, hack_license, vendor_id, pickup_datetime FROM trips t WHERE NOT EXISTS (
       SELECT 1 FROM fares f WHERE f.medallion = t.medallion AND f.hack_license = t.hack_license
         AND f.vendor_id = t.vendor_id AND f.pickup_datetime = t.pickup_datetime)),
     payments AS (SELECT medallion, hack_license, vendor_id, pickup_datetime,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_charged FROM fares f WHERE NOT EXISTS (
       SELECT 1 FROM trips t WHERE f.medallion = t.medallion AND f.hack_license = t.hack_license
         AND f.vendor_id = t.vendor_id AND f.pickup_datetime = t.pickup_datetime) GROUP BY 1, 2, 3, 4)
SELECT r.medallion, r.hack_license, r.vendor_id AS trip_vendor_id, r.pickup_datetime AS trip_pickup,
       p.vendor_id AS fare_vendor_id, p.pickup_datetime AS fare_pickup,
       date_diff('second', r.pickup_datetime, p.pickup_datetime) AS secs_apart, total_charged
FROM rides r JOIN payments p ON r.medallion = p.medallion AND r.hack_license = p.hack_license
 AND abs(date_diff('second', r.pickup_datetime, p.pickup_datetime)) <= 5
"""

FLEET_OCCUPANCY_BY_HOUR_SQL = """
WITH seconds AS (
  SELECT DISTINCT medallion, unnest(range(epoch(pickup_datetime)::BIGINT, epoch(dropoff_datetime)::BIGINT)) AS s
  FROM trips WHERE dropoff_datetime > pickup_datetime)
SELECT make_timestamp(s // 3600 * 3600 * 1000000) AS hour_start, count(DISTINCT medallion) AS taxis_on_ride,
       count(*) AS occupied_secs
FROM seconds GROUP BY 1
"""
