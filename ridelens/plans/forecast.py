"""Hourly pickup forecast for the week after the data ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.time import epoch_seconds, hour_of_day, hour_start, iso_weekday

HOURS_AHEAD = 7 * 24
WEEK_SECONDS = 7 * 24 * 3600


def hourly_demand_forecast(trips: DataFrame, hours_ahead: int = HOURS_AHEAD) -> DataFrame:
    """Seasonal forecast: each future hour gets the mean pickups of the same weekday-hour
    over all weeks since the first pickup (hours without rides count as 0).

    The data ends at the last pickup's hour; forecast hours are the
    ``hours_ahead`` hours after it.  Counting rides per hour is one partial
    aggregation; the forecast grid is derived from the last hour with Spark
    expressions and joined to the hourly counts, so nothing but one timestamp
    per row leaves the executors.
    """
    hour = hour_start("pickup_datetime")
    hourly = trips.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("pickups"))
    last = trips.agg(F.max(hour).alias("last_hour"), F.min(hour).alias("first_hour"))
    grid = (last.select(F.explode(F.sequence(F.lit(1), F.lit(hours_ahead))).alias("step"), "last_hour", "first_hour")
            .select(F.timestamp_add("HOUR", F.col("step"), F.col("last_hour")).alias("forecast_hour"),
                    F.col("first_hour")))
    weeks = F.floor((epoch_seconds("forecast_hour") - epoch_seconds("first_hour")) / WEEK_SECONDS).cast("int")
    lookback = (grid.select("forecast_hour", F.explode(F.sequence(F.lit(1), F.greatest(weeks, F.lit(1)))).alias("w"))
                .withColumn("hour", F.timestamp_add("HOUR", -F.col("w") * 168, F.col("forecast_hour"))))
    counts = lookback.join(hourly, "hour", "left")
    return (counts.groupBy("forecast_hour")
            .agg(F.avg(F.coalesce(F.col("pickups"), F.lit(0))).alias("predicted_pickups"),
                 F.count(F.lit(1)).cast("int").alias("weeks_used"))
            .select("forecast_hour", iso_weekday("forecast_hour").alias("weekday"),
                    hour_of_day("forecast_hour").alias("hour"), "predicted_pickups", "weeks_used"))


HOURLY_DEMAND_FORECAST_SQL = """
WITH hourly AS (SELECT date_trunc('hour', pickup_datetime) AS hour, count(*) AS pickups FROM trips GROUP BY 1),
     grid AS (SELECT (SELECT max(hour) FROM hourly) + to_hours(CAST(s AS BIGINT)) AS forecast_hour
              FROM range(1, 169) t(s)),
     offsets AS (SELECT forecast_hour, 168 * unnest(range(1, 1 + greatest(1, (
                     date_diff('second', (SELECT min(hour) FROM hourly), forecast_hour) // 604800)))) AS back FROM grid),
     look AS (SELECT forecast_hour, forecast_hour - to_hours(CAST(back AS BIGINT)) AS hour FROM offsets)
SELECT forecast_hour, CAST(isodow(forecast_hour) AS INTEGER) AS weekday,
       CAST(hour(forecast_hour) AS INTEGER) AS hour,
       avg(coalesce(pickups, 0)) AS predicted_pickups, CAST(count(*) AS INTEGER) AS weeks_used
FROM look LEFT JOIN hourly USING (hour)
GROUP BY forecast_hour
"""
