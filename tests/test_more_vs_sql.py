"""Audits, trends, positions and licence jobs against their reference SQL."""

import pytest

from ridelens import catalog
from ridelens.plans import forecast, geo, licensing, outliers, quality, timelines, trends
from ridelens.streaming import jobs as stream_jobs
from tests.compare import assert_rows_match

CASES = {
    "fares_with_license_in_force": (catalog.fares_with_license_in_force, timelines.FARES_WITH_LICENSE_IN_FORCE_SQL),
    "recover_unmatched_payments": (catalog.recover_unmatched_payments, timelines.RECOVER_UNMATCHED_PAYMENTS_SQL),
    "fleet_occupancy_by_hour": (catalog.fleet_occupancy_by_hour, timelines.FLEET_OCCUPANCY_BY_HOUR_SQL),
    "unmatched_trips": (catalog.unmatched_trips, quality.UNMATCHED_TRIPS_SQL),
    "unmatched_fares": (catalog.unmatched_fares, quality.UNMATCHED_FARES_SQL),
    "repeated_trip_keys": (catalog.repeated_trip_keys, quality.REPEATED_TRIP_KEYS_SQL),
    "dedupe_trips": (catalog.dedupe_trips, quality.DEDUPE_TRIPS_SQL),
    "trip_time_anomalies": (catalog.trip_time_anomalies, quality.TRIP_TIME_ANOMALIES_SQL),
    "total_amount_mismatch": (catalog.total_amount_mismatch, quality.TOTAL_AMOUNT_MISMATCH_SQL),
    "implausible_speed": (catalog.implausible_speed, quality.IMPLAUSIBLE_SPEED_SQL),
    "passenger_count_out_of_range": (catalog.passenger_count_out_of_range, quality.PASSENGER_COUNT_OUT_OF_RANGE_SQL),
    "coordinates_out_of_area": (catalog.coordinates_out_of_area, quality.COORDINATES_OUT_OF_AREA_SQL),
    "medallions_without_license": (catalog.medallions_without_license, quality.MEDALLIONS_WITHOUT_LICENSE_SQL),
    "daily_quality_scorecard": (catalog.daily_quality_scorecard, quality.DAILY_QUALITY_SCORECARD_SQL),
    "zero_distance_charged": (catalog.zero_distance_charged, quality.ZERO_DISTANCE_CHARGED_SQL),
    "hourly_trip_profile": (catalog.hourly_trip_profile, trends.HOURLY_TRIP_PROFILE_SQL),
    "monthly_revenue_by_payment_type": (catalog.monthly_revenue_by_payment_type,
                                        trends.MONTHLY_REVENUE_BY_PAYMENT_TYPE_SQL),
    "driver_earnings": (catalog.driver_earnings, trends.DRIVER_EARNINGS_SQL),
    "top_drivers_per_month": (catalog.top_drivers_per_month, trends.TOP_DRIVERS_PER_MONTH_SQL),
    "tip_rate_by_payment_type": (catalog.tip_rate_by_payment_type, trends.TIP_RATE_BY_PAYMENT_TYPE_SQL),
    "revenue_rollup_vendor_payment": (catalog.revenue_rollup_vendor_payment, trends.REVENUE_ROLLUP_VENDOR_PAYMENT_SQL),
    "monthly_payment_pivot": (catalog.monthly_payment_pivot, trends.MONTHLY_PAYMENT_PIVOT_SQL),
    "rolling_7day_revenue": (catalog.rolling_7day_revenue, trends.ROLLING_7DAY_REVENUE_SQL),
    "daily_revenue_change": (catalog.daily_revenue_change, trends.DAILY_REVENUE_CHANGE_SQL),
    "fare_per_mile_by_rate_code": (catalog.fare_per_mile_by_rate_code, trends.FARE_PER_MILE_BY_RATE_CODE_SQL),
    "drivers_per_medallion_day": (catalog.drivers_per_medallion_day, trends.DRIVERS_PER_MEDALLION_DAY_SQL),
    "pickup_grid_counts": (catalog.pickup_grid_counts, geo.PICKUP_GRID_COUNTS_SQL),
    "origin_destination_flows": (catalog.origin_destination_flows, geo.ORIGIN_DESTINATION_FLOWS_SQL),
    "license_fleet_summary": (catalog.license_fleet_summary, licensing.LICENSE_FLEET_SUMMARY_SQL),
    "agent_name_variants": (catalog.agent_name_variants, licensing.AGENT_NAME_VARIANTS_SQL),
    "invalid_rate_codes": (catalog.invalid_rate_codes, quality.INVALID_RATE_CODES_SQL),
    "surcharge_rule_mismatch": (catalog.surcharge_rule_mismatch, quality.SURCHARGE_RULE_MISMATCH_SQL),
    "suspended_medallion_trips": (catalog.suspended_medallion_trips, licensing.SUSPENDED_MEDALLION_TRIPS_SQL),
    "hourly_demand_forecast": (catalog.hourly_demand_forecast, forecast.HOURLY_DEMAND_FORECAST_SQL),
    "fare_outlier_scores": (catalog.fare_outlier_scores, outliers.FARE_OUTLIER_SCORES_SQL),
    "streaming_hourly_pickups_watermark": (catalog.streaming_hourly_pickups_watermark,
                                           stream_jobs.CLOSED_HOURLY_PICKUPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_sf001_matches_sql(name, spark, sf001, duck001):
    job, sql = CASES[name]
    df = job(spark, sf001)
    want = duck001.execute(sql)
    assert df.columns == [d[0] for d in want.description]
    assert_rows_match(df.collect(), want.fetchall(), rel=1e-9, columns=df.columns)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_sql(name, spark, odd, duck_odd):
    job, sql = CASES[name]
    df = job(spark, odd)
    assert_rows_match(df.collect(), duck_odd.execute(sql).fetchall(), rel=1e-9, columns=df.columns)


STREAM_CASES = {
    "streaming_trip_fares_join": (catalog.streaming_trip_fares_join, "JOIN_TRIP_FARES_SQL"),
    "streaming_daily_revenue": (catalog.streaming_daily_revenue, "DAILY_REVENUE_SQL"),
    "streaming_dedupe_trips": (catalog.streaming_dedupe_trips, "DEDUPE_TRIPS_SQL"),
    "streaming_negative_fare_alerts": (catalog.streaming_negative_fare_alerts, "NEGATIVE_FARES_SQL"),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_streams_match_sql(name, spark, sf001, duck001):
    from ridelens.plans import enrich, profiles
    job, const = STREAM_CASES[name]
    sql = next(getattr(m, const) for m in (enrich, profiles, quality) if hasattr(m, const))
    df = job(spark, sf001)
    want = duck001.execute(sql)
    assert df.columns == [d[0] for d in want.description]
    assert_rows_match(df.collect(), want.fetchall(), columns=df.columns)
