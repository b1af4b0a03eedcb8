"""Rides and payments in buckets of the trip key."""

import shutil

import pytest

from ridelens import catalog, schemas
from ridelens.plans.enrich import JOIN_TRIP_FARES_SQL
from ridelens.session import STORE
from ridelens.sources import buckets
from ridelens.sources.store import DataStore
from tests.compare import assert_rows_match


@pytest.fixture
def stored(spark, tmp_path):
    spark.conf.set(STORE, str(tmp_path / "store"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset(STORE)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def exchanges(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange ")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_join_moves_no_row(stored, which, request):
    folder, duck = request.getfixturevalue(which), request.getfixturevalue("duck001" if which == "sf001" else "duck_odd")
    assert exchanges(catalog.trip_fares(stored, folder)) == 2
    joined = catalog.bucketed_trip_join(stored, folder)
    assert exchanges(joined) == 0
    assert_rows_match(joined.collect(), duck.execute(JOIN_TRIP_FARES_SQL).fetchall())


def test_later_sessions_and_jobs_read_the_buckets(stored, sf001, tmp_path):
    plain = catalog.unmatched_trips(stored, sf001).collect()
    catalog.bucketed_trip_join(stored, sf001)
    for table in stored.catalog.listTables():  # a new session's catalog knows none of them
        if table.name.startswith("buckets_"):
            stored.sql(f"DROP TABLE {table.name}")
    assert exchanges(catalog.trip_fares(stored, sf001)) == 0
    assert sorted(catalog.unmatched_trips(stored, sf001).collect(), key=str) == sorted(plain, key=str)


def test_changed_files_are_not_served_from_old_buckets(stored, sf001, odd, tmp_path):
    folder = tmp_path / "rides"
    folder.mkdir()
    for name in ("trips", "fares"):
        shutil.copyfile(f"{odd}/{name}.parquet", folder / f"{name}.parquet")
    catalog.bucketed_trip_join(stored, str(folder))
    shutil.copyfile(f"{sf001}/trips.parquet", folder / "trips.parquet")
    assert exchanges(catalog.trip_fares(stored, str(folder))) == 2


def test_a_bucket_of_large_tables_fits_a_task(stored, sf001, monkeypatch):
    monkeypatch.setattr(buckets, "table_bytes", lambda spark, path: 3 << 30 if path.endswith(".parquet") else 0)
    made = buckets.BucketedTables(DataStore(stored, sf001), ["trips", "fares"], schemas.TRIP_KEY)
    assert (6 << 30) / made.buckets <= 64 << 20
