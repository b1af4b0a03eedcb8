"""Licence snapshots and merges; approximate statistics within their stated error."""

import math
from collections import Counter, defaultdict

import pytest

from ridelens import catalog, schemas
from ridelens.plans import licensing
from ridelens.sources import landing, tables

COLS = [n for n, _ in schemas.LICENSE_COLUMNS]


def _newest(rows):
    best = {}
    for r in rows:
        key = (r["last_updated_date"], r["last_updated_time"])
        m = r["medallion"]
        if m not in best or key > best[m][0]:
            best[m] = (key, [tuple(r[c] for c in COLS)])
        elif key == best[m][0]:
            best[m][1].append(tuple(r[c] for c in COLS))
    return best


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_license_is_a_newest_whole_row(which, spark, sf001, odd):
    folder = sf001 if which == "sf001" else odd
    rows = [r.asDict() for r in tables.licenses(spark, folder).collect()]
    best = _newest(rows)
    got = catalog.latest_license_per_medallion(spark, folder).collect()
    assert sorted(r.medallion for r in got) == sorted(best)
    for r in got:
        assert tuple(r[c] for c in COLS) in best[r.medallion][1]


def test_upsert_takes_newest_from_either_side_and_is_idempotent(spark, sf001):
    register = tables.licenses(spark, sf001)
    delivered = landing.parse_source(tables.landing_lines(spark, sf001), "licenses").select(*COLS)
    merged = licensing.merge_license_records(register, delivered)
    usable = [r.asDict() for r in register.unionByName(delivered).collect()
              if r.medallion and r.last_updated_date and r.last_updated_time]
    best = _newest(usable)
    got = merged.collect()
    assert sorted(r.medallion for r in got) == sorted(best)
    for r in got:
        assert tuple(r[c] for c in COLS) in best[r.medallion][1]
    again = licensing.merge_license_records(merged, delivered).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def _rank_ok(value, values, q, tolerance):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(rank - target) <= tolerance * n for rank in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fare_quantiles_within_rank_error(which, spark, sf001, odd):
    folder = sf001 if which == "sf001" else odd
    fl = catalog.fare_licenses(spark, folder).select("vehicle_type", "fare_amount").collect()
    groups = defaultdict(list)
    for r in fl:
        groups[r.vehicle_type]
        if r.fare_amount is not None:
            groups[r.vehicle_type].append(r.fare_amount)
    got = catalog.approx_fare_quantiles_by_vehicle_type(spark, folder).collect()
    assert sorted(map(str, (r.vehicle_type for r in got))) == sorted(map(str, groups))
    for r in got:
        vals = groups[r.vehicle_type]
        assert r.num_fares == len(vals)
        if not vals:
            assert r.p50 is None and r.p90 is None and r.p99 is None
            continue
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, vals, q, 0.01), (r.vehicle_type, q, v)


def test_median_trip_time_within_rank_error(spark, sf001):
    rows = tables.trips(spark, sf001).selectExpr("hour(pickup_datetime) h", "trip_time_in_secs t").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.h]
        if r.t is not None:
            groups[r.h].append(r.t)
    got = catalog.approx_median_trip_time_by_hour(spark, sf001).collect()
    assert sorted(r.hour for r in got) == sorted(groups)
    for r in got:
        assert r.num_trips == len(groups[r.hour])
        assert _rank_ok(r.median_secs, groups[r.hour], 0.5, 0.01)


def test_distinct_drivers_within_five_percent(spark, sf001):
    rows = tables.trips(spark, sf001).selectExpr("to_date(pickup_datetime) d", "hack_license h").collect()
    exact, counts = defaultdict(set), Counter()
    for r in rows:
        exact[r.d].add(r.h)
        counts[r.d] += 1
    got = catalog.approx_distinct_drivers_per_day(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.num_trips == counts[r.date]
        assert abs(r.approx_drivers - len(exact[r.date])) <= 0.05 * len(exact[r.date])


def test_sampled_mean_close_on_a_large_group(spark, sf001):
    fares = tables.fares(spark, sf001)
    big = fares.unionByName(fares).unionByName(fares).unionByName(fares)
    for _ in range(4):
        big = big.unionByName(big)
    from ridelens.plans import approx
    got = {r.payment_type: r for r in approx.sampled_fare_mean_by_payment_type(big, seed=7).collect()}
    exact = {r.payment_type: (r.n, r.m) for r in big.where("fare_amount IS NOT NULL").groupBy("payment_type")
             .agg({"fare_amount": "avg", "*": "count"}).withColumnRenamed("count(1)", "n")
             .withColumnRenamed("avg(fare_amount)", "m").collect()}
    for ptype, (n, mean) in exact.items():
        if n >= 200_000:
            assert abs(got[ptype].mean_fare - mean) <= 0.05 * abs(mean)
            assert abs(got[ptype].sample_rows - 0.01 * n) <= 0.1 * 0.01 * n


def test_register_upsert_rerun_changes_nothing(spark, sf001, tmp_path):
    register = str(tmp_path / "register")
    licensing.upsert_register(spark, register, tables.licenses(spark, sf001))
    delivered = landing.parse_source(tables.landing_lines(spark, sf001), "licenses")
    first = Counter(map(tuple, licensing.upsert_register(spark, register, delivered).collect()))
    second = Counter(map(tuple, licensing.upsert_register(spark, register, delivered).collect()))
    assert first == second
    assert sum(first.values()) == len({m for m, *_ in first})
    assert Counter(map(tuple, catalog.license_snapshot_upsert(spark, sf001).collect())) == first
