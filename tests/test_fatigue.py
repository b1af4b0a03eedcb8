"""Fatigue alerts over a stream against a calculation over the whole feed."""

import random
from datetime import datetime, timedelta

import duckdb
import pytest

from ridelens import catalog, schemas
from ridelens.session import STORE
from ridelens.streaming.fatigue import DRIVER_FATIGUE_ALERTS_SQL
from tests.compare import assert_rows_match


def expected(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW meter_feed AS SELECT * FROM read_parquet('{path}')")
    return con.execute(DRIVER_FATIGUE_ALERTS_SQL).fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_the_whole_feed(spark, which, request):
    folder = request.getfixturevalue(which)
    got = catalog.driver_fatigue_alerts(spark, folder)
    assert got.columns == ["hack_license", "shift_start", "over_since", "rides_over"]
    want = expected(f"{folder}/meter_feed.parquet")
    assert_rows_match(got.collect(), want)
    assert want


def test_late_and_repeated_messages_across_restarts(spark, tmp_path):
    """Made-up shifts whose messages come in any order, so that later ones join, lengthen and move shifts."""
    rng, start, rows = random.Random(8), datetime(2024, 12, 2, 20), []
    for driver in range(6):
        at = start
        for _ in range(120):
            at += timedelta(seconds=rng.choice([600, 3600, 9000, 20_000, 21_600, 21_601, 43_200]))
            rows.append((len(rows), "T", f"D{driver}", at, None, at))
    rows += [(10_000 + i, "T", "busy", start + timedelta(seconds=1800 * i), None, start) for i in range(400)]
    rng.shuffle(rows)
    rows += rows[:50]
    spark.conf.set(STORE, str(tmp_path / "store"))
    try:
        feed, size, seen = tmp_path / "data" / "meter_feed.parquet", len(rows) // 4 + 1, set()
        for i in range(0, len(rows), size):
            spark.createDataFrame(rows[i:i + size], schemas.METER_FEED).coalesce(1).write.mode("append").parquet(str(feed))
            got = catalog.driver_fatigue_alerts(spark, str(tmp_path / "data")).collect()
            assert_rows_match(got, expected(f"{feed}/*.parquet"))
            seen.add(len(got))
        assert len(seen) > 1
    finally:
        spark.conf.unset(STORE)
