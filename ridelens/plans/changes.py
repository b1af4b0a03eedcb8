"""What changes over the year: tariffs that move for good, and drivers who stay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.time import calendar_date, month_start


def best_periods(levels: np.ndarray, shortest: int = 14, penalty: float = 3.0) -> list[int]:
    """Where to cut a series so that squared distances to each part's mean, plus a price per part, are least.

    The price is ``penalty * ln(n)`` times the noise, taken from successive
    differences, which a few jumps hardly move.  ``best[j]`` is the least cost of
    the first ``j`` values; the last part may begin at any ``i`` that leaves
    both sides long enough.  On equal cost the fewest parts win.  Returns the
    end of each part.
    """
    n = len(levels)
    if n < 2 * shortest:
        return [n]
    x = levels - levels[0]  # a steady series is exactly 0, and so is its cost
    noise = np.mean(np.diff(x) ** 2) / 2
    price = penalty * np.log(n) * noise
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    best, parts, came = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0
    for j in range(shortest, n + 1):
        i = np.arange(0, j - shortest + 1)
        cost = best[i] + squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i) + price
        least = np.flatnonzero(cost <= cost.min() + 1e-12 * (1 + squares[n]) * (noise > 0))
        came[j] = least[np.argmin(parts[least])]
        best[j], parts[j] = cost[came[j]], parts[came[j]] + 1
    ends, j = [], n
    while j:
        ends.append(j)
        j = came[j]
    return ends[::-1]


def tariff_changes(trip_fares: DataFrame) -> DataFrame:
    """Periods of one fare per mile for each rate code; every period after the first begins with a change.

    The rides are reduced to one median per rate code and date on the cluster.
    What is cut into periods then is one value per calendar date.
    """
    charged = trip_fares.where("rate_code BETWEEN 1 AND 6 AND fare_amount > 0 AND trip_distance > 0")
    per_mile = (F.col("fare_amount") / F.col("trip_distance")).alias("per_mile")
    # equal values first become one row, so a busy day's median is taken over few
    counted = charged.groupBy("rate_code", calendar_date("pickup_datetime").alias("date"), per_mile).agg(F.count(F.lit(1)).alias("n"))
    daily = counted.groupBy("rate_code", "date").agg(F.percentile("per_mile", F.lit(0.5), F.col("n")).alias("level"))

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        ends = best_periods(np.log(days["level"].to_numpy()))
        parts = [days.iloc[a:b] for a, b in zip([0, *ends], ends)]
        return pd.DataFrame([(p["rate_code"].iloc[0], p["date"].iloc[0], p["date"].iloc[-1], len(p), p["level"].mean()) for p in parts],
                            columns=["rate_code", "first_date", "last_date", "num_dates", "fare_per_mile"])

    return daily.groupBy("rate_code").applyInPandas(
        periods, "rate_code int, first_date date, last_date date, num_dates long, fare_per_mile double")


def driver_retention(trips: DataFrame) -> DataFrame:
    """For each pair of months with rides: drivers active in the first, and how many of them also in the later one.

    Each driver is reduced to a list of months, and drivers with the same list to
    a count, before any pairs are made.
    """
    months = trips.groupBy("hack_license").agg(F.array_sort(F.collect_set(month_start("pickup_datetime"))).alias("months"))
    lists = months.groupBy("months").agg(F.count(F.lit(1)).alias("drivers"))
    active = lists.select(F.explode("months").alias("month"), "drivers").groupBy("month").agg(F.sum("drivers").alias("active_drivers"))
    each = lists.select("months", "drivers", F.explode("months").alias("month"))
    stayed = (each.select("drivers", "month", F.explode(F.filter("months", lambda m: m > F.col("month"))).alias("later_month"))
              .groupBy("month", "later_month").agg(F.sum("drivers").alias("still_active")))
    calendar = active.agg(F.array_sort(F.collect_list("month")).alias("all_months"))  # one row
    pairs = active.crossJoin(F.broadcast(calendar)).select(
        "month", "active_drivers", F.explode(F.filter("all_months", lambda m: m > F.col("month"))).alias("later_month"))
    return pairs.join(stayed, ["month", "later_month"], "left").select(
        "month", "later_month", "active_drivers", F.coalesce("still_active", F.lit(0)).alias("still_active"))


DRIVER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT hack_license, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month FROM trips),
     months AS (SELECT month, count(*) AS active_drivers FROM active GROUP BY 1)
SELECT a.month, b.month AS later_month, a.active_drivers,
       (SELECT count(*) FROM active x JOIN active y USING (hack_license) WHERE x.month = a.month AND y.month = b.month) AS still_active
FROM months a JOIN months b ON b.month > a.month
"""
