"""Shared rides against a join of all pairs."""

from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from ridelens import catalog, schemas
from ridelens.plans.sharing import ENDS, SHARED_RIDE_PARTNERS_SQL, _searches, shared_ride_partners
from tests.compare import assert_rows_match


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_all_pairs(spark, which, request):
    duck = request.getfixturevalue("duck001" if which == "sf001" else "duck_odd")
    got = catalog.shared_ride_partners(spark, request.getfixturevalue(which))
    want = duck.execute(SHARED_RIDE_PARTNERS_SQL)
    assert got.columns == [d[0] for d in want.description]
    assert_rows_match(got.collect(), want.fetchall())


def test_edges_ties_and_crowds(spark):
    """Made-up rides in one busy block, many exactly at the limits and many alike."""
    start, rows = datetime(2024, 3, 10, 1, 55), []
    for i in range(600):
        x, y = -74.0 + 0.005 * (i % 5), 40.7 + 0.01 * (i % 3)
        rows.append((f"T{i % 40}", f"D{i % 7}", "CMT", 1, None, start + timedelta(seconds=300 * (i % 11)), None, 1, 60, 1.0, x, y, y - 114.69, y))
    rows += [("T1", "D1", "CMT", 1, None, start, None, 1, 60, 1.0, 0.0, 0.0, -74.0, 40.7), ("T1", "D1", "CMT", 1, None, start, None, 1, 60, 1.0, None, 40.7, -74.0, 40.7)]
    trips = spark.createDataFrame(rows, schemas.TRIPS)
    table = trips.toPandas()
    want = duckdb.connect()
    want.register("trips", table)
    want = want.execute(SHARED_RIDE_PARTNERS_SQL).fetchall()
    got = shared_ride_partners(trips).collect()
    assert_rows_match(got, want)
    assert len(got) > 400 and shared_ride_partners(trips.limit(0)).count() == 0


def test_rides_look_in_few_places(spark):
    rides = spark.range(4000).select(F.col("id").alias("ride"), F.col("id").alias("taxi"), (F.rand(1) * 1e6).cast("long").alias("t"),
                                     *[(F.rand(i) * 1e6).cast("long").alias(n) for i, n in enumerate(ENDS, 2)])
    assert _searches(rides, {"t": 600, **dict.fromkeys(ENDS, 10_000)}).count() < 9 * 4000
