"""Streaming jobs: stop after some files, restart from the checkpoint, compare with batch results."""

import os
import tempfile
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ridelens import catalog, schemas
from ridelens.plans import profiles
from ridelens.streaming import jobs

CHUNKS = 4


def _arrivals(src_folder, table, dest, chunks=CHUNKS, source_file=None):
    """Split a table, in stored order, into ``chunks`` consecutive files of arrival order."""
    data = pq.read_table(source_file or os.path.join(src_folder, f"{table}.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-data.num_rows // chunks)
    paths = []
    for i in range(chunks):
        part = data.slice(i * step, step)
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _stage(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _bag(rows):
    return Counter(tuple(r) for r in rows)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def _run_twice(start_query, source_paths, inbox, first):
    """Run on the first files, stop, then restart on all of them with the same checkpoint."""
    for upto in (first, len(source_paths[0])):
        for paths, box in zip(source_paths, inbox):
            _stage(paths, box, upto)
        start_query().awaitTermination()


# The odd-rows copy keeps its rows in no arrival order: some are a year behind newer ones.
@pytest.mark.parametrize("which,chunks,first", [("sf001", CHUNKS, 2), ("odd", 5, 2)])
def test_dedupe_restart_emits_each_row_once(which, chunks, first, spark, sf001, odd, work):
    folder = sf001 if which == "sf001" else odd
    src = _arrivals(folder, "trips", f"{work}/src", chunks=chunks)
    inbox, out, cp = f"{work}/inbox", f"{work}/out", f"{work}/cp"

    def start():
        stream = jobs.read_stream(spark, inbox, schemas.TRIPS, max_files_per_trigger=1)
        return jobs.dedupe_trips(stream, out, cp)

    _run_twice(start, [src], [inbox], first=first)
    got = jobs.read_batches(spark, out, schemas.TRIPS).collect()
    want = catalog.dedupe_trips(spark, folder).collect()
    assert _bag(got) == _bag(want)
    assert max(_bag(got).values()) == 1


def test_dedupe_knows_rides_without_pickup_time_again(spark, work):
    ride = spark.createDataFrame([(None,) * len(schemas.TRIPS)], schemas.TRIPS)
    for _ in range(2):  # one file, and so one batch, each
        ride.coalesce(1).write.mode("append").parquet(f"{work}/inbox")
    stream = jobs.read_stream(spark, f"{work}/inbox", schemas.TRIPS, max_files_per_trigger=1)
    jobs.dedupe_trips(stream, f"{work}/out", f"{work}/cp").awaitTermination()
    assert jobs.read_batches(spark, f"{work}/out", schemas.TRIPS).count() == 1


def test_join_restart_equals_batch_join(spark, sf001, work):
    t_src = _arrivals(sf001, "trips", f"{work}/t")
    f_src = _arrivals(sf001, "fares", f"{work}/f")
    boxes = [f"{work}/tin", f"{work}/fin"]
    out, cp = f"{work}/out", f"{work}/cp"

    def start():
        trips = jobs.read_stream(spark, boxes[0], schemas.TRIPS, max_files_per_trigger=1)
        fares = jobs.read_stream(spark, boxes[1], schemas.FARES, max_files_per_trigger=1)
        return jobs.trip_fares_join(trips, fares, out, cp)

    _run_twice(start, [t_src, f_src], boxes, first=2)
    got = spark.read.schema(schemas.TRIP_FARES).parquet(out).collect()
    want = catalog.trip_fares(spark, sf001).collect()
    assert _bag(got) == _bag(want)


def test_daily_revenue_stream_equals_batch(spark, sf001, work):
    # joined trips arrive in pickup order, a quarter of the year per file
    catalog.trip_fares(spark, sf001).orderBy("pickup_datetime").coalesce(1).write.parquet(f"{work}/tf")
    single = [f for f in os.listdir(f"{work}/tf") if f.endswith(".parquet")][0]
    chunks = _arrivals(None, "trip_fares", f"{work}/src", source_file=os.path.join(work, "tf", single))
    out, cp = f"{work}/daily", f"{work}/cp"

    def start():
        stream = jobs.read_stream(spark, f"{work}/inbox", schemas.TRIP_FARES, max_files_per_trigger=1)
        return jobs.daily_revenue_updates(stream, out, cp)

    _run_twice(start, [chunks], [f"{work}/inbox"], first=2)
    got = jobs.latest_daily_revenue(spark, out).collect()
    want = profiles.daily_revenue(catalog.trip_fares(spark, sf001)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_daily_revenue_is_exact_when_every_file_spans_the_year(spark, sf001, work):
    catalog.trip_fares(spark, sf001).repartition(200).write.parquet(f"{work}/tf")
    stream = jobs.read_stream(spark, f"{work}/tf", schemas.TRIP_FARES, max_files_per_trigger=64)
    jobs.daily_revenue_updates(stream, f"{work}/daily", f"{work}/cp").awaitTermination()
    got = jobs.latest_daily_revenue(spark, f"{work}/daily").collect()
    want = profiles.daily_revenue(catalog.trip_fares(spark, sf001)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_negative_fare_alerts_restart(spark, odd, work):
    src = _arrivals(odd, "fares", f"{work}/src")
    inbox, out, cp = f"{work}/inbox", f"{work}/out", f"{work}/cp"

    def start():
        return jobs.negative_fare_alerts(jobs.read_stream(spark, inbox, schemas.FARES, max_files_per_trigger=1),
                                         out, cp)

    _run_twice(start, [src], [inbox], first=1)
    got = spark.read.schema(schemas.FARES).parquet(out).collect()
    fares = spark.read.parquet(f"{odd}/fares.parquet")
    want = fares.where("fare_amount < 0").collect()
    assert _bag(got) == _bag(want)


def test_trip_lines_ingest_restart(spark, sf001, work):
    src = _arrivals(sf001, "landing_lines", f"{work}/src")
    inbox, out, bad, cp = f"{work}/inbox", f"{work}/out", f"{work}/bad", f"{work}/cp"

    def start():
        lines = jobs.read_stream(spark, inbox, schemas.LANDING_LINES, max_files_per_trigger=1)
        return jobs.trip_lines_ingest(lines, out, bad, cp)

    _run_twice(start, [src], [inbox], first=2)
    got = jobs.read_batches(spark, out, jobs.INGESTED_TRIPS).collect()
    want = catalog.ingest_trip_lines(spark, sf001).collect()
    assert _bag(got) == _bag(want)
    quarantined = jobs.read_batches(spark, bad, jobs.QUARANTINE).collect()
    want_bad = catalog.quarantine_bad_lines(spark, sf001).where("source = 'trips'").collect()
    assert _bag(quarantined) == _bag(want_bad)


def test_hourly_pickups_close_only_finished_hours(spark, sf001):
    rows = catalog.streaming_hourly_pickups_watermark(spark, sf001).collect()
    pickups = [r[0] for r in spark.read.parquet(f"{sf001}/trips.parquet").select("pickup_datetime").collect()]
    exact = Counter(p.replace(minute=0, second=0) for p in pickups)
    closed = {r.hour_start: r.num_pickups for r in rows}
    horizon = max(pickups) - timedelta(hours=2)
    assert closed == {h: n for h, n in exact.items() if h + timedelta(hours=1) <= horizon}


def test_tables_stored_as_folders_stream_too(spark, sf001, work):
    # the same tables, each written as a folder of several Parquet files
    for name in ("trips", "fares"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{work}/{name}.parquet")
    got = catalog.streaming_trip_fares_join(spark, work).collect()
    want = catalog.trip_fares(spark, sf001).collect()
    assert _bag(got) == _bag(want)


def test_registered_streams_are_exact_on_odd_rows(spark, odd):
    joined = catalog.streaming_trip_fares_join(spark, odd).collect()
    assert _bag(joined) == _bag(catalog.trip_fares(spark, odd).collect())
    daily = catalog.streaming_daily_revenue(spark, odd).collect()
    assert sorted(map(tuple, daily)) == sorted(map(tuple, catalog.daily_revenue(spark, odd).collect()))
    dedupe = catalog.streaming_dedupe_trips(spark, odd).collect()
    assert _bag(dedupe) == _bag(catalog.dedupe_trips(spark, odd).collect())
