"""Revenue by vehicle type, medallion type and managing agent, from ``fare_licenses``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.money import sum_cents
from ridelens.plans.enrich import FARE_LICENSES_CTE


def _tip_metric(metric: str) -> Column:
    """The ratio published as ``avg_tip_percentage``.

    Despite the name it is not an average tip percentage:

    * ``fare_over_tip``: (sum of fares / sum of tips) * (100 / trips)
    * ``tip_over_fare``: (sum of tips / sum of fares) * (100 / trips)

    Both shrink as a group gets more trips.  A zero or null divisor gives null.
    """
    rev, tip = F.col("total_revenue").cast("double"), F.col("total_tip").cast("double")
    per_trip = F.lit(100.0) / F.col("total_trips")
    if metric == "fare_over_tip":
        return F.try_divide(rev, tip) * per_trip
    if metric == "tip_over_fare":
        return F.try_divide(tip, rev) * per_trip
    raise ValueError(f"unknown tip metric {metric!r}")


def _revenue_by(fare_licenses: DataFrame, key: str, tip_metric: str) -> DataFrame:
    return (fare_licenses.groupBy(key)
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 sum_cents("fare_amount").alias("total_revenue"),
                 sum_cents("tip_amount").alias("total_tip"))
            .withColumn("avg_tip_percentage", _tip_metric(tip_metric))
            .orderBy(F.col(key).asc_nulls_first()))


def revenue_by_vehicle_type(fare_licenses: DataFrame, tip_metric: str = "fare_over_tip") -> DataFrame:
    """Per vehicle type: trips, fare revenue, the tip ratio and total tips.

    Revenue is the metered fare alone.  See :func:`_tip_metric` for the ratio.
    """
    return _revenue_by(fare_licenses, "vehicle_type", tip_metric).select(
        "vehicle_type", "total_trips", "total_revenue", "avg_tip_percentage", "total_tip")


def revenue_by_medallion_type(fare_licenses: DataFrame, tip_metric: str = "tip_over_fare") -> DataFrame:
    """Per medallion type: trips, fare revenue and the tip ratio (see :func:`_tip_metric`)."""
    return _revenue_by(fare_licenses, "medallion_type", tip_metric).select(
        "medallion_type", "total_trips", "total_revenue", "avg_tip_percentage")


def top_agents(fare_licenses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agents, grouped by name exactly as stored, with the most fare revenue.

    Ranked by revenue descending (null last), ties by name with null first.
    Planned as a top-k, so no task sorts more than its own groups.
    """
    return (fare_licenses.groupBy("agent_name").agg(sum_cents("fare_amount").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("agent_name").asc_nulls_first())
            .limit(k))


def top_agents_by_number(fare_licenses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agent codes with the most fare revenue, with how many name spellings each has.

    Grouping by code is immune to case and spacing variants of agent names.
    """
    return (fare_licenses.groupBy("agent_number")
            .agg(sum_cents("fare_amount").alias("total_revenue"),
                 F.countDistinct("agent_name").alias("num_names"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("agent_number").asc_nulls_first())
            .limit(k))


def _revenue_sql(key: str, ratio: str, with_tip: bool) -> str:
    tip_col = ", total_tip" if with_tip else ""
    return FARE_LICENSES_CTE + f"""
, g AS (
  SELECT {key}, count(*) AS total_trips,
         CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_tip
  FROM fare_licenses GROUP BY {key})
SELECT {key}, total_trips, total_revenue, {ratio} AS avg_tip_percentage{tip_col}
FROM g ORDER BY {key} NULLS FIRST
"""


_FARE_OVER_TIP = ("CASE WHEN total_tip = 0 THEN NULL ELSE CAST(total_revenue AS DOUBLE) / CAST(total_tip AS DOUBLE) END"
                  " * (100.0 / total_trips)")
_TIP_OVER_FARE = ("CASE WHEN total_revenue = 0 THEN NULL ELSE CAST(total_tip AS DOUBLE) / CAST(total_revenue AS DOUBLE) END"
                  " * (100.0 / total_trips)")

REVENUE_BY_VEHICLE_TYPE_SQL = _revenue_sql("vehicle_type", _FARE_OVER_TIP, True)
REVENUE_BY_VEHICLE_TYPE_TIP_OVER_FARE_SQL = _revenue_sql("vehicle_type", _TIP_OVER_FARE, True)
REVENUE_BY_MEDALLION_TYPE_SQL = _revenue_sql("medallion_type", _TIP_OVER_FARE, False)
REVENUE_BY_MEDALLION_TYPE_FARE_OVER_TIP_SQL = _revenue_sql("medallion_type", _FARE_OVER_TIP, False)

TOP_AGENTS_SQL = FARE_LICENSES_CTE + """
SELECT agent_name, CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_revenue
FROM fare_licenses GROUP BY agent_name
ORDER BY total_revenue DESC NULLS LAST, agent_name ASC NULLS FIRST LIMIT 10
"""

TOP_AGENTS_BY_NUMBER_SQL = FARE_LICENSES_CTE + """
SELECT agent_number, CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT agent_name) AS num_names
FROM fare_licenses GROUP BY agent_number
ORDER BY total_revenue DESC NULLS LAST, agent_number ASC NULLS FIRST LIMIT 10
"""
