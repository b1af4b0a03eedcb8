"""Physical-plan checks: no Cartesian products, no Python in the hot path, no hot-key windows."""

import re

import pytest

from ridelens import catalog

# Jobs whose result is a lazy plan over the scans (the storing, streaming and model jobs run actions).
LAZY_JOBS = [
    "fare_distribution", "passenger_distribution", "daily_revenue", "medallion_activity", "duplicate_pickups",
    "missing_gps_rate", "missing_gps_rate_pickup_longitude", "taxis_per_driver", "revenue_by_vehicle_type",
    "revenue_by_medallion_type", "top_agents", "top_agents_by_number", "unmatched_trips", "unmatched_fares",
    "repeated_trip_keys", "trip_time_anomalies", "total_amount_mismatch", "implausible_speed",
    "passenger_count_out_of_range", "coordinates_out_of_area", "medallions_without_license",
    "daily_quality_scorecard", "zero_distance_charged", "hourly_trip_profile", "monthly_revenue_by_payment_type",
    "driver_earnings", "top_drivers_per_month", "tip_rate_by_payment_type", "revenue_rollup_vendor_payment",
    "monthly_payment_pivot", "rolling_7day_revenue", "daily_revenue_change", "fare_per_mile_by_rate_code",
    "drivers_per_medallion_day", "pickup_grid_counts", "origin_destination_flows", "license_fleet_summary",
    "agent_name_variants", "approx_fare_quantiles_by_vehicle_type", "approx_distinct_drivers_per_day",
    "approx_median_trip_time_by_hour", "landing_file_summary", "infer_landing_schema", "overlapping_trips",
    "driver_shifts", "fare_outlier_scores", "hourly_demand_forecast",
]

HOT_KEYS = ("medallion", "hack_license", "file_name")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(name, spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(catalog, name)(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    for spec, order in re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan):
        keys = [k.split("#")[0].strip() for k in spec.split(",") if k.strip()]
        over_buckets = order.strip().startswith("_bucket#")  # one summary row per non-empty bucket
        assert over_buckets or not (keys and all(k in HOT_KEYS for k in keys)), f"window keyed only by {keys}"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = catalog.daily_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("passenger_count" not in r and "rate_code" not in r for r in read)
