"""Cell networks, tariff periods, driver retention and the cleaned ride table."""

import heapq
import itertools
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import median

import numpy as np
import pytest

from ridelens import catalog, schemas
from ridelens.plans.changes import DRIVER_RETENTION_SQL, best_periods, tariff_changes
from ridelens.plans.routes import long_run_shares, rides_between_cells, taxi_drift_by_cell
from ridelens.plans.trusted import TRUSTED_RIDES_SQL
from tests.compare import assert_rows_match


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name, sql", [("driver_retention", DRIVER_RETENTION_SQL), ("trusted_rides", TRUSTED_RIDES_SQL)])
def test_matches_sql(spark, which, name, sql, request):
    duck = request.getfixturevalue("duck001" if which == "sf001" else "duck_odd").execute(sql)
    got = getattr(catalog, name)(spark, request.getfixturevalue(which))
    assert got.columns == [d[0] for d in duck.description]
    assert_rows_match(got.collect(), duck.fetchall())


def test_drift_equals_a_dense_solution():
    rng = np.random.default_rng(2)
    start, end, rides = rng.integers(0, 25, 80), rng.integers(0, 30, 80), rng.integers(1, 9, 80).astype(float)
    step = np.zeros((30, 30))
    np.add.at(step, (start, end), rides)
    leaves = step.sum(1, keepdims=True)
    step = np.where(leaves > 0, 0.85 * step / np.where(leaves > 0, leaves, 1) + 0.15 / 30, 1 / 30)
    want = np.linalg.lstsq(np.vstack([step.T - np.eye(30), np.ones(30)]), np.append(np.zeros(30), 1), rcond=None)[0]
    assert np.allclose(long_run_shares(start, end, rides, 30), want, atol=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drift_adds_up(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = catalog.taxi_drift_by_cell(spark, folder).collect()
    trips = catalog.tables.trips(spark, folder)
    total = rides_between_cells(trips).count()
    assert sum(r.drift for r in rows) == pytest.approx(1)
    assert sum(r.num_pickups for r in rows) == sum(r.num_dropoffs for r in rows) == total
    twice = {(r.lon_cell, r.lat_cell): r.drift for r in taxi_drift_by_cell(trips.unionByName(trips)).collect()}
    assert twice == pytest.approx({(r.lon_cell, r.lat_cell): r.drift for r in rows})
    assert taxi_drift_by_cell(trips.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quickest_ways_equal_dijkstra(spark, which, request):
    folder = request.getfixturevalue(which)
    times = defaultdict(list)
    for r in rides_between_cells(catalog.tables.trips(spark, folder)).where("trip_time_in_secs > 0").collect():
        a, b = (r.pickup_lon_cell, r.pickup_lat_cell), (r.dropoff_lon_cell, r.dropoff_lat_cell)
        if a != b:
            times[a, b].append(r.trip_time_in_secs)
    roads = defaultdict(dict)
    for (a, b), secs in times.items():
        if len(secs) >= 5:
            roads[a][b] = median(secs)

    def reach(a):
        done, queue = {}, [(0, a)]
        while queue:
            t, at = heapq.heappop(queue)
            if at not in done:
                done[at] = t
                for b, secs in roads[at].items():
                    heapq.heappush(queue, (t + secs, b))
        return done

    ways = {a: reach(a) for a in {a for a, _ in times}}
    want = [(*a, *b, len(secs), float(median(secs)), ways[a].get(b)) for (a, b), secs in times.items() if len(secs) < 5]
    assert_rows_match(catalog.quickest_way_between_cells(spark, folder).collect(), want)


def cost(levels, ends):
    noise = np.mean(np.diff(levels) ** 2) / 2
    parts = [levels[a:b] for a, b in zip([0, *ends], ends)]
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(ends) * 3 * np.log(len(levels)) * noise


def test_periods_cost_the_least():
    rng = np.random.default_rng(6)
    for n in (10, 27, 28, 44, 60):
        levels = rng.normal(0, 0.1, n) + 0.2 * (np.arange(n) > n // 2)
        cuts = [c for k in range(4) for c in itertools.combinations(range(14, n - 13), k)
                if all(b - a >= 14 for a, b in zip([0, *c], [*c, n]))] or [()]
        assert cost(levels, best_periods(levels)) == pytest.approx(min(cost(levels, [*c, n]) for c in cuts))
    assert best_periods(np.full(90, 0.1234567)) == [90]
    assert best_periods(np.repeat([1.0, 2.0], 45)) == [45, 90]


def test_planted_tariff_change_is_found_to_the_day(spark):
    """Made-up rides: the standard tariff rises by a tenth on 15 May, the airport tariff stays."""
    rng, rows = random.Random(3), []
    for day in range(200):
        when = datetime(2024, 3, 1, 12) + timedelta(days=day)
        for code in (1, 2, 99):
            for _ in range(9):
                miles = rng.uniform(1, 9)
                rate = 2.5 * (1.1 if code == 1 and when >= datetime(2024, 5, 15) else 1)
                row = dict(pickup_datetime=when, rate_code=code, trip_distance=miles, fare_amount=miles * rate * rng.uniform(0.98, 1.02) if code == 1 else miles * 2)
                rows.append(tuple(row.get(c) for c in schemas.TRIP_FARE_COLUMNS))
    got = {(r.rate_code, r.first_date, r.last_date, r.num_dates) for r in tariff_changes(spark.createDataFrame(rows, schemas.TRIP_FARES)).collect()}
    last = date(2024, 9, 16)
    assert got == {(1, date(2024, 3, 1), date(2024, 5, 14), 75), (1, date(2024, 5, 15), last, 125), (2, date(2024, 3, 1), last, 200)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tariff_periods_cover_each_date_once(spark, which, request):
    folder = request.getfixturevalue(which)
    days = defaultdict(lambda: defaultdict(list))
    for r in catalog.trip_fares(spark, folder).where("rate_code BETWEEN 1 AND 6 AND fare_amount > 0 AND trip_distance > 0").collect():
        days[r.rate_code][r.pickup_datetime.date()].append(r.fare_amount / r.trip_distance)
    got = sorted(map(tuple, catalog.tariff_changes(spark, folder).collect()))
    for code, by_date in days.items():
        dates = sorted(by_date)
        for _, first, final, number, level in [p for p in got if p[0] == code]:
            inside = [d for d in dates if first <= d <= final]
            assert number == len(inside) and level == pytest.approx(np.mean([median(by_date[d]) for d in inside]))
            assert dates.pop(0) == first
            dates = dates[number - 1:]
        assert not dates
    assert {p[0] for p in got} == set(days)
