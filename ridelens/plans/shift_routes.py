"""Routes that many shifts share: zones in which drivers pick up one ride after another."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.geo import grid_cell, inside_area, recorded
from ridelens.operators.sequence import neighbour_times, sessions
from ridelens.plans.drivers import SHIFT_BREAK_SECONDS
from ridelens.session import fresh_folder
from ridelens.sources.sinks import stage_table

SHIFT = ["driver", "shift_start"]

# Zones are cells of a twentieth of a degree, about five kilometres.
ZONES_PER_DEGREE = 20


def shift_stops(trips: DataFrame) -> DataFrame:
    """Where each shift's rides began: one row per shift and second, with the second of the next stop.

    Only positions recorded inside the service area count.  Of several in the
    same second, the most western and then most southern zone stands.  Drivers
    are told apart by a 64-bit hash of their licence number, a third of its
    size, as every later step moves it.
    """
    spark = trips.sparkSession
    trips = trips.where(F.col("hack_license").isNotNull()).withColumn("driver", F.xxhash64("hack_license"))
    shifts = sessions(trips, ["driver"], "pickup_datetime", SHIFT_BREAK_SECONDS, name="shift_start")
    at = ("pickup_longitude", "pickup_latitude")
    zone = F.struct(*[grid_cell(c, ZONES_PER_DEGREE).cast("int").alias(c) for c in at])
    stops = (trips.where(recorded(*at) & inside_area(*at)).groupBy("driver", "pickup_datetime").agg(F.min(zone).alias("zone"))
             .select("driver", "pickup_datetime", F.concat_ws("/", *[F.col(f"zone.{c}") for c in at]).alias("zone"))
             .join(shifts, ["driver", "pickup_datetime"]))
    stops = stage_table(stops, fresh_folder(spark, "stops"))
    return (stops.join(neighbour_times(stops, SHIFT, "pickup_datetime", next_name="next_stop"), [*SHIFT, "pickup_datetime"])
            .select(*SHIFT, F.col("pickup_datetime").alias("stop"), "next_stop", "zone"))


def common_shift_routes(trips: DataFrame, share: float = 0.0005, most_stops: int = 5) -> DataFrame:
    """Routes of two to ``most_stops`` stops in a row that at least ``share`` of all shifts hold, and two at least.

    A route is as common as its rarest part at most.  So each round lengthens
    only places where a common route starts and another starts one stop later,
    and the work shrinks with the length.  Shifts are followed by joins on the
    time of the stop, never gathered, so a licence number that many drivers
    use is spread like any other.  As each shift holds a bounded number of
    routes, few can be common, whatever the number of rides.
    """
    spark = trips.sparkSession
    stops = stage_table(shift_stops(trips), fresh_folder(spark, "shift_stops"))
    least = max(2, math.ceil(share * stops.select(*SHIFT).distinct().count()))
    places, found = stops.withColumnRenamed("zone", "route"), []
    for length in range(1, most_stops + 1):
        per_driver = places.groupBy("route", *SHIFT).agg(F.lit(1)).groupBy("route", "driver").agg(F.count(F.lit(1)).alias("shifts"))
        common = (per_driver.groupBy("route").agg(F.sum("shifts").alias("num_shifts"), F.count(F.lit(1)).alias("num_drivers"))
                  .where(F.col("num_shifts") >= least).select("route", F.lit(length).alias("num_stops"), "num_shifts", "num_drivers"))
        found.append(stage_table(common, fresh_folder(spark, "common_routes")))
        if length == most_stops or found[-1].isEmpty():
            break
        starts = places.join(found[-1].select("route"), "route")
        later = starts.select(*SHIFT, F.col("stop").alias("next_stop"), F.col("next_stop").alias("_after"),
                              F.substring_index("route", " > ", -1).alias("_last"))
        places = stage_table(starts.join(later, [*SHIFT, "next_stop"])
                             .select(*SHIFT, "stop", "next_stop", F.concat_ws(" > ", "route", "_last").alias("route")),
                             fresh_folder(spark, "route_places"))
    routes = found[0].limit(0)
    for more in found[1:]:
        routes = routes.unionByName(more)
    return routes


COMMON_SHIFT_ROUTES_SQL = """
WITH p AS (SELECT DISTINCT hack_license, pickup_datetime FROM trips),
     g AS (SELECT *, lag(pickup_datetime) OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS before FROM p),
     s AS (SELECT hack_license, pickup_datetime,
                  max(CASE WHEN before IS NULL OR epoch(pickup_datetime) - epoch(before) > 21600 THEN pickup_datetime END)
                    OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift_start FROM g),
     z AS (SELECT hack_license, pickup_datetime,
                  min({'x': CAST(floor(CAST(pickup_longitude AS DECIMAL(18,6)) * 20) AS BIGINT),
                       'y': CAST(floor(CAST(pickup_latitude AS DECIMAL(18,6)) * 20) AS BIGINT)}) AS zone
           FROM trips WHERE pickup_longitude BETWEEN -74.30 AND -73.65 AND pickup_latitude BETWEEN 40.45 AND 40.95
           GROUP BY ALL),
     stops AS (SELECT hack_license, shift_start, zone.x || '/' || zone.y AS zone,
                      row_number() OVER (PARTITION BY hack_license, shift_start ORDER BY pickup_datetime) AS n
               FROM z JOIN s USING (hack_license, pickup_datetime)),
     routes AS (SELECT a.hack_license, a.shift_start, k.num_stops, string_agg(b.zone, ' > ' ORDER BY b.n) AS route
                FROM stops a CROSS JOIN (VALUES (2), (3), (4), (5)) k(num_stops)
                JOIN stops b ON a.hack_license = b.hack_license AND a.shift_start = b.shift_start
                            AND b.n BETWEEN a.n AND a.n + k.num_stops - 1
                GROUP BY a.hack_license, a.shift_start, a.n, k.num_stops HAVING count(*) = k.num_stops)
SELECT route, num_stops, CAST(count(DISTINCT (hack_license, shift_start)) AS BIGINT) AS num_shifts,
       CAST(count(DISTINCT hack_license) AS BIGINT) AS num_drivers
FROM routes GROUP BY route, num_stops
HAVING num_shifts >= greatest(2, (SELECT ceil(0.0005 * count(DISTINCT (hack_license, shift_start))) FROM stops))
"""
