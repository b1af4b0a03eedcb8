"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from ridelens import catalog
from ridelens.plans import audits, enrich, profiles, revenue
from tests.compare import assert_rows_match

# (job, reference SQL, whether row order is part of the result)
CASES = {
    "join_trip_fares": (catalog.join_trip_fares, enrich.JOIN_TRIP_FARES_SQL, False),
    "join_fare_licenses": (catalog.join_fare_licenses, enrich.JOIN_FARE_LICENSES_SQL, False),
    "fare_distribution": (catalog.fare_distribution, profiles.FARE_DISTRIBUTION_SQL, True),
    "passenger_distribution": (catalog.passenger_distribution, profiles.PASSENGER_DISTRIBUTION_SQL, True),
    "daily_revenue": (catalog.daily_revenue, profiles.DAILY_REVENUE_SQL, True),
    "medallion_activity": (catalog.medallion_activity, profiles.MEDALLION_ACTIVITY_SQL, True),
    "negative_fare_count": (catalog.negative_fare_count, audits.NEGATIVE_FARE_COUNT_SQL, True),
    "duplicate_pickups": (catalog.duplicate_pickups, audits.DUPLICATE_PICKUPS_SQL, True),
    "missing_gps_rate": (catalog.missing_gps_rate, audits.MISSING_GPS_RATE_SQL, True),
    "missing_gps_rate_pickup_longitude": (catalog.missing_gps_rate_pickup_longitude,
                                          audits.MISSING_GPS_RATE_PICKUP_LONGITUDE_SQL, True),
    "taxis_per_driver": (catalog.taxis_per_driver, audits.TAXIS_PER_DRIVER_SQL, True),
    "revenue_by_vehicle_type": (catalog.revenue_by_vehicle_type, revenue.REVENUE_BY_VEHICLE_TYPE_SQL, True),
    "revenue_by_vehicle_type_tip_over_fare": (catalog.revenue_by_vehicle_type_tip_over_fare,
                                              revenue.REVENUE_BY_VEHICLE_TYPE_TIP_OVER_FARE_SQL, True),
    "revenue_by_medallion_type": (catalog.revenue_by_medallion_type, revenue.REVENUE_BY_MEDALLION_TYPE_SQL, True),
    "revenue_by_medallion_type_fare_over_tip": (catalog.revenue_by_medallion_type_fare_over_tip,
                                                revenue.REVENUE_BY_MEDALLION_TYPE_FARE_OVER_TIP_SQL, True),
    "top_agents": (catalog.top_agents, revenue.TOP_AGENTS_SQL, True),
    "top_agents_by_number": (catalog.top_agents_by_number, revenue.TOP_AGENTS_BY_NUMBER_SQL, True),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_sf001_matches_sql(name, spark, sf001, duck001):
    job, sql, ordered = CASES[name]
    df = job(spark, sf001)
    want = duck001.execute(sql)
    want_cols = [d[0] for d in want.description]
    assert df.columns == want_cols
    assert_rows_match(df.collect(), want.fetchall(), ordered=ordered, columns=df.columns)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_sql(name, spark, odd, duck_odd):
    job, sql, ordered = CASES[name]
    df = job(spark, odd)
    assert_rows_match(df.collect(), duck_odd.execute(sql).fetchall(), ordered=ordered, columns=df.columns)
