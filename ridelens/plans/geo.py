"""Where rides start and end, on a grid of 0.01-degree cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.geo import grid_cell, recorded


def pickup_grid_counts(trips: DataFrame) -> DataFrame:
    """Rides and distinct taxis per pickup cell, over rides with a recorded pickup."""
    return (trips.where(recorded("pickup_longitude", "pickup_latitude"))
            .groupBy(grid_cell("pickup_longitude").alias("lon_cell"), grid_cell("pickup_latitude").alias("lat_cell"))
            .agg(F.count(F.lit(1)).alias("num_trips"), F.countDistinct("medallion").alias("num_medallions")))


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Rides between pickup and dropoff cells, with mean distance and duration."""
    both = recorded("pickup_longitude", "pickup_latitude") & recorded("dropoff_longitude", "dropoff_latitude")
    return (trips.where(both)
            .groupBy(grid_cell("pickup_longitude").alias("pickup_lon_cell"),
                     grid_cell("pickup_latitude").alias("pickup_lat_cell"),
                     grid_cell("dropoff_longitude").alias("dropoff_lon_cell"),
                     grid_cell("dropoff_latitude").alias("dropoff_lat_cell"))
            .agg(F.count(F.lit(1)).alias("num_trips"), F.avg("trip_distance").alias("avg_distance"),
                 F.avg("trip_time_in_secs").alias("avg_trip_time")))


def _cell(c: str) -> str:
    return f"CAST(floor(CAST({c} AS DECIMAL(38,6)) * 100) AS BIGINT)"


def _recorded(lon: str, lat: str) -> str:
    return f"({lon} IS NOT NULL AND {lat} IS NOT NULL AND NOT ({lon} = 0 AND {lat} = 0))"


PICKUP_GRID_COUNTS_SQL = f"""
SELECT {_cell('pickup_longitude')} AS lon_cell, {_cell('pickup_latitude')} AS lat_cell,
       count(*) AS num_trips, count(DISTINCT medallion) AS num_medallions
FROM trips WHERE {_recorded('pickup_longitude', 'pickup_latitude')} GROUP BY 1, 2
"""

ORIGIN_DESTINATION_FLOWS_SQL = f"""
SELECT {_cell('pickup_longitude')} AS pickup_lon_cell, {_cell('pickup_latitude')} AS pickup_lat_cell,
       {_cell('dropoff_longitude')} AS dropoff_lon_cell, {_cell('dropoff_latitude')} AS dropoff_lat_cell,
       count(*) AS num_trips, avg(trip_distance) AS avg_distance, avg(trip_time_in_secs) AS avg_trip_time
FROM trips
WHERE {_recorded('pickup_longitude', 'pickup_latitude')} AND {_recorded('dropoff_longitude', 'dropoff_latitude')}
GROUP BY 1, 2, 3, 4
"""
