"""How drivers and taxis are used over time: overlaps, shifts and shared-taxi networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.time import seconds_between
from ridelens.operators.graph import bipartite_components
from ridelens.operators.sequence import neighbour_times, sessions

SHIFT_BREAK_SECONDS = 6 * 3600


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Rides whose taxi starts its next ride before this one has ended.

    Over distinct whole rides.  The next pickup of a taxi is the smallest later
    pickup time of any of its rides, found with the bucketed sequence operator
    so a busy placeholder taxi is spread over many tasks.
    """
    rides = trips.dropDuplicates()
    nexts = neighbour_times(rides, ["medallion"], "pickup_datetime", next_name="next_pickup_datetime")
    return (rides.where(F.col("dropoff_datetime").isNotNull())
            .join(nexts.select("medallion", "pickup_datetime", "next_pickup_datetime"),
                  ["medallion", "pickup_datetime"])
            .where(F.col("next_pickup_datetime") < F.col("dropoff_datetime"))
            .select("medallion", "hack_license", "pickup_datetime", "dropoff_datetime", "next_pickup_datetime",
                    seconds_between("next_pickup_datetime", "dropoff_datetime").alias("overlap_secs")))


def driver_shifts(trips: DataFrame, break_seconds: int = SHIFT_BREAK_SECONDS) -> DataFrame:
    """Split each driver's rides into shifts separated by breaks longer than ``break_seconds``.

    Shift boundaries come from the distinct pickup times; every ride then
    joins to its shift start, and one grouping per shift counts rides
    (repeats included) and distinct taxis with partial aggregation.
    """
    starts = sessions(trips, ["hack_license"], "pickup_datetime", break_seconds, name="shift_start")
    return (trips.select("hack_license", "pickup_datetime", "medallion")
            .join(starts, ["hack_license", "pickup_datetime"])
            .groupBy("hack_license", "shift_start")
            .agg(F.max("pickup_datetime").alias("last_pickup"), F.count(F.lit(1)).alias("num_trips"),
                 F.countDistinct("medallion").alias("num_medallions")))


def driver_vehicle_components(trips: DataFrame) -> DataFrame:
    """Networks of drivers linked by the taxis they share.

    Per driver: the component's smallest driver id, and how many drivers and
    taxis the component holds.
    """
    edges = trips.select("hack_license", "medallion").distinct()
    labels = bipartite_components(edges, "hack_license", "medallion")
    drivers = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_drivers"))
    taxis = (edges.join(labels, "hack_license").groupBy("component")
             .agg(F.countDistinct("medallion").alias("component_medallions")))
    return (labels.join(drivers, "component").join(taxis, "component")
            .select("hack_license", F.col("component").alias("component_id"),
                    "component_drivers", "component_medallions"))


OVERLAPPING_TRIPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM trips),
     p AS (SELECT DISTINCT medallion, pickup_datetime FROM trips),
     n AS (SELECT medallion, pickup_datetime,
                  lead(pickup_datetime) OVER (PARTITION BY medallion ORDER BY pickup_datetime) AS next_pickup_datetime
           FROM p)
SELECT r.medallion, r.hack_license, r.pickup_datetime, r.dropoff_datetime, n.next_pickup_datetime,
       CAST(epoch(r.dropoff_datetime) - epoch(n.next_pickup_datetime) AS BIGINT) AS overlap_secs
FROM r JOIN n USING (medallion, pickup_datetime)
WHERE r.dropoff_datetime IS NOT NULL AND n.next_pickup_datetime < r.dropoff_datetime
"""

DRIVER_SHIFTS_SQL = """
WITH p AS (SELECT DISTINCT hack_license, pickup_datetime FROM trips),
     g AS (SELECT *, CASE WHEN lag(pickup_datetime) OVER w IS NULL
                           OR epoch(pickup_datetime) - epoch(lag(pickup_datetime) OVER w) > 21600
                          THEN 1 ELSE 0 END AS is_start
           FROM p WINDOW w AS (PARTITION BY hack_license ORDER BY pickup_datetime)),
     s AS (SELECT hack_license, pickup_datetime,
                  max(CASE WHEN is_start = 1 THEN pickup_datetime END)
                    OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift_start
           FROM g)
SELECT t.hack_license, s.shift_start, max(t.pickup_datetime) AS last_pickup, count(*) AS num_trips,
       count(DISTINCT t.medallion) AS num_medallions
FROM trips t JOIN s USING (hack_license, pickup_datetime)
GROUP BY t.hack_license, s.shift_start
"""

