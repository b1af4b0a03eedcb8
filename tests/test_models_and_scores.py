"""Learned models on held-out months, hot spots, fare scores and the demand forecast."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from ridelens import catalog
from ridelens.plans import models, outliers


@pytest.fixture(scope="module")
def scored(spark, sf001):
    tf = catalog.trip_fares(spark, sf001)
    trips = catalog.tables.trips(spark, sf001)
    return {
        "fare": (catalog.fare_prediction(spark, sf001), "fare_amount", "predicted_fare", models.fare_rides(tf), 0.5),
        "tip": (catalog.tip_amount_prediction(spark, sf001), "tip_amount", "predicted_tip", models.tip_rides(tf), 0.85),
        "duration": (catalog.trip_duration_prediction(spark, sf001), "trip_time_in_secs", "predicted_secs",
                     models.duration_rides(trips), 0.75),
    }


@pytest.mark.parametrize("name", ["fare", "tip", "duration"])
def test_held_out_error_beats_median_baseline(name, scored):
    df, label, prediction, rows, limit = scored[name]
    test_rows = rows.where(rows.pickup_datetime >= "2024-11-01").count()
    assert df.count() == test_rows
    assert models.mean_absolute_error_ratio(df, label, prediction, rows) <= limit


def test_hot_spots_assign_every_recorded_pickup(spark, sf001):
    got = catalog.pickup_location_clusters(spark, sf001)
    trips = catalog.tables.trips(spark, sf001)
    recorded = trips.where("pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL "
                           "AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)").count()
    assert got.count() == recorded
    assert got.select("cluster_id").distinct().count() == 20


def test_fare_scores_match_exact_group_medians(spark, odd):
    tf = catalog.trip_fares(spark, odd)
    got = outliers.fare_outlier_scores(tf).collect()
    assert len(got) == tf.count()
    rows = tf.collect()
    groups = defaultdict(list)

    def key(r):
        def b(v):
            return -1 if v is None or v < 0 else int(np.floor(np.log2(1 + v) * 4))
        return (r.rate_code, b(r.trip_distance), b(None if r.trip_time_in_secs is None else r.trip_time_in_secs / 60))

    for r in rows:
        if r.fare_amount is not None:
            groups[key(r)].append(r.fare_amount)

    def lower_median(vals):
        vals = sorted(vals)
        return vals[int(np.ceil(0.5 * len(vals))) - 1]

    for r in got:
        if r.fare_amount is None:
            assert r.fare_score is None
            continue
        vals = groups[key(r)]
        med = lower_median(vals)
        mad = lower_median([abs(v - med) for v in vals])
        assert r.peer_median_fare == med
        assert r.fare_score == pytest.approx((r.fare_amount - med) / max(mad * 1.4826, 0.5))


def test_forecast_is_the_seasonal_mean(spark, sf001):
    got = catalog.hourly_demand_forecast(spark, sf001).collect()
    pickups = [r[0] for r in catalog.tables.trips(spark, sf001).select("pickup_datetime").collect()]
    per_hour = Counter(p.replace(minute=0, second=0) for p in pickups)
    first, last = min(per_hour), max(per_hour)
    assert len(got) == 168
    for r in got:
        assert last < r.forecast_hour <= last + timedelta(hours=168)
        weeks = (r.forecast_hour - first) // timedelta(weeks=1)
        assert r.weeks_used == weeks > 50
        history = [per_hour.get(r.forecast_hour - timedelta(weeks=w), 0) for w in range(1, weeks + 1)]
        assert r.predicted_pickups == pytest.approx(sum(history) / weeks)
        assert r.weekday == r.forecast_hour.isoweekday() and r.hour == r.forecast_hour.hour
