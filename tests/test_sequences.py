"""Overlaps, shifts and shared-taxi networks: SQL and brute-force checks, plus hand-built cases."""

from datetime import datetime

import pytest

from ridelens import catalog, schemas
from ridelens.plans import drivers
from tests.compare import assert_rows_match


@pytest.mark.parametrize("job,sql", [(catalog.overlapping_trips, drivers.OVERLAPPING_TRIPS_SQL),
                                     (catalog.driver_shifts, drivers.DRIVER_SHIFTS_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(job, sql, which, spark, sf001, odd, duck001, duck_odd):
    folder, duck = (sf001, duck001) if which == "sf001" else (odd, duck_odd)
    df = job(spark, folder)
    want = duck.execute(sql)
    assert df.columns == [d[0] for d in want.description]
    assert_rows_match(df.collect(), want.fetchall(), columns=df.columns)


def _trips(spark, rows):
    """Rides made up for the test: (medallion, hack_license, pickup, dropoff)."""
    full = [(m, h, "VTS", 1, None, p, d, 1, 60, 1.0, 0.0, 0.0, 0.0, 0.0) for m, h, p, d in rows]
    return spark.createDataFrame(full, schemas.TRIPS)


def test_shift_break_is_strictly_more_than_six_hours(spark):
    t = _trips(spark, [
        ("M1", "H1", datetime(2024, 1, 1, 0, 0, 0), datetime(2024, 1, 1, 0, 10, 0)),
        ("M2", "H1", datetime(2024, 1, 1, 6, 0, 0), datetime(2024, 1, 1, 6, 10, 0)),   # exactly 6 h later
        ("M2", "H1", datetime(2024, 1, 1, 6, 0, 0), datetime(2024, 1, 1, 6, 10, 0)),   # repeat
        ("M1", "H1", datetime(2024, 1, 1, 12, 0, 1), datetime(2024, 1, 1, 12, 5, 0)),  # 6 h 1 s later
    ])
    got = sorted(drivers.driver_shifts(t).collect())
    assert [tuple(r) for r in got] == [
        ("H1", datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 6, 0), 3, 2),
        ("H1", datetime(2024, 1, 1, 12, 0, 1), datetime(2024, 1, 1, 12, 0, 1), 1, 1),
    ]


def test_next_pickup_crosses_bucket_and_day_boundaries(spark):
    t = _trips(spark, [
        ("M1", "H1", datetime(2024, 1, 1, 23, 59, 0), datetime(2024, 1, 2, 0, 30, 0)),
        ("M1", "H2", datetime(2024, 1, 2, 0, 10, 0), datetime(2024, 1, 2, 0, 20, 0)),
        ("M1", "H3", datetime(2024, 1, 2, 0, 10, 0), None),
        ("M2", "H1", datetime(2024, 1, 2, 0, 10, 0), datetime(2024, 1, 2, 0, 20, 0)),
    ])
    got = [tuple(r) for r in drivers.overlapping_trips(t).collect()]
    assert got == [("M1", "H1", datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2, 0, 30),
                    datetime(2024, 1, 2, 0, 10), 1200)]


def _components_by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, m in edges:
        a, b = find(("h", h)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for h, m in edges:
        groups.setdefault(find(("h", h)), (set(), set()))
        groups[find(("h", h))][0].add(h)
        groups[find(("h", h))][1].add(m)
    out = []
    for hs, ms in groups.values():
        for h in hs:
            out.append((h, min(hs), len(hs), len(ms)))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(which, spark, sf001, odd):
    folder = sf001 if which == "sf001" else odd
    got = catalog.driver_vehicle_components(spark, folder).collect()
    edges = [tuple(r) for r in spark.read.parquet(f"{folder}/trips.parquet")
             .select("hack_license", "medallion").distinct().collect()]
    assert sorted(tuple(r) for r in got) == sorted(_components_by_union_find(edges))


def test_long_chain_of_shared_taxis_settles_in_few_rounds(spark):
    from ridelens.operators.graph import bipartite_components
    # a chain made up for the test: driver i and driver i+1 share taxi i
    n = 64
    edges = [(f"D{i:03d}", f"T{i:03d}") for i in range(n)] + [(f"D{i + 1:03d}", f"T{i:03d}") for i in range(n)]
    df = spark.createDataFrame(edges, "hack_license string, medallion string")
    labels = bipartite_components(df, "hack_license", "medallion").collect()
    assert len(labels) == n + 1 and {r.component for r in labels} == {"D000"}
