"""Common routes against counting every run of stops, and bucketed joins against plain ones."""

from datetime import datetime, timedelta

import duckdb
import pytest

from ridelens import catalog, schemas
from ridelens.plans.shift_routes import COMMON_SHIFT_ROUTES_SQL, common_shift_routes, shift_stops
from tests.compare import assert_rows_match


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_counting_all_runs(spark, which, request):
    duck = request.getfixturevalue("duck001" if which == "sf001" else "duck_odd")
    got = catalog.common_shift_routes(spark, request.getfixturevalue(which))
    want = duck.execute(COMMON_SHIFT_ROUTES_SQL)
    assert got.columns == [d[0] for d in want.description]
    assert_rows_match(got.collect(), want.fetchall())


def test_one_busy_licence_and_repeated_routes(spark):
    """Made-up rides: one licence without a break for days, others that share a route of four zones."""
    start, rows = datetime(2024, 5, 1, 8), []

    def ride(driver, minutes, x, y):
        rows.append(("T1", driver, "CMT", 1, None, start + timedelta(minutes=minutes), None, 1, 60, 1.0, x, y, -74.0, 40.7))

    for i in range(900):
        ride("BUSY", 10 * i, -74.02 + 0.05 * (i % 3), 40.72)
    for d in range(4):
        for i, x in enumerate((-74.12, -74.07, -73.92, -73.72)):
            ride(f"D{d}", 30 * i + d, x, 40.62)
            ride(f"D{d}", 30 * i + d, x, 40.67)
        ride(f"D{d}", 15, 0.0, 0.0)
        ride(f"D{d}", 45, None, 40.62)
    trips = spark.createDataFrame(rows, schemas.TRIPS)
    got = common_shift_routes(trips).collect()
    duck = duckdb.connect()
    duck.register("trips", trips.toPandas())
    assert_rows_match(got, duck.execute(COMMON_SHIFT_ROUTES_SQL).fetchall())
    assert {(r.num_stops, r.num_shifts, r.num_drivers) for r in got} == {(2, 4, 4), (3, 4, 4), (4, 4, 4)}
    assert common_shift_routes(trips.limit(0)).count() == 0


def test_stops_carry_no_licence_number(spark, sf001):
    """Every later step moves the stops, so they hold a short number for the driver and come from stored rows."""
    stops = shift_stops(catalog.tables.trips(spark, sf001))
    assert dict(stops.dtypes)["driver"] == "bigint" and "hack_license" not in stops.columns
    assert all("/stops/" in f for f in stops.inputFiles())
