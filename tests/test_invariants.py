"""Laws that tie the reports together, and results that must not depend on partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelens import catalog
from ridelens.plans import audits, enrich, profiles, revenue
from ridelens.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf001" else odd


def test_joined_tables_come_back_in_key_order(spark, folder):
    for job in (catalog.join_trip_fares, catalog.join_fare_licenses):
        keys = [(r[0], r[1], r[2]) for r in job(spark, folder).select("medallion", "hack_license",
                                                                      "pickup_datetime").collect()]
        assert keys == sorted(keys)


def test_report_totals_agree(spark, folder):
    tf = catalog.trip_fares(spark, folder)
    rows = tf.count()
    null_fares = tf.where(F.col("fare_amount").isNull()).count()
    bands = sum(r.num_trips for r in profiles.fare_distribution(tf).collect())
    negative = audits.negative_fare_count(tf).first()[0]
    assert bands + negative + null_fares == rows
    assert sum(r.num_of_trips for r in profiles.passenger_distribution(tf).collect()) == rows
    activity = profiles.medallion_activity(tf).collect()
    assert sum(r.total_trips for r in activity) == rows and all(r.average >= 1 for r in activity)
    fl = catalog.fare_licenses(spark, folder)
    by_vehicle = revenue.revenue_by_vehicle_type(fl).collect()
    by_medallion = revenue.revenue_by_medallion_type(fl).collect()
    assert sum(r.total_trips for r in by_vehicle) == sum(r.total_trips for r in by_medallion) == fl.count()
    assert (sum(r.total_revenue or 0 for r in by_vehicle) == sum(r.total_revenue or 0 for r in by_medallion))


@pytest.mark.parametrize("report", [profiles.daily_revenue, profiles.medallion_activity, audits.missing_gps_rate,
                                    audits.duplicate_pickups, audits.taxis_per_driver])
def test_repartitioning_changes_nothing(report, spark, sf001):
    trips, fares = tables.trips(spark, sf001), tables.fares(spark, sf001)
    plain = report(enrich.join_trip_fares(trips, fares)).collect()
    shuffled = report(enrich.join_trip_fares(trips.repartition(13, "vendor_id"), fares.repartition(3))).collect()
    assert Counter(map(tuple, plain)) == Counter(map(tuple, shuffled))
