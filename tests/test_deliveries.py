"""Loading deliveries against reference SQL, twice, and from raw CSV files; stored tables and changed data."""

import os

import pytest

from ridelens import catalog
from ridelens.plans.deliveries import LOAD_DELIVERY_SQL, REFRESH_REVENUE_REPORTS_SQL
from ridelens.session import STORE
from ridelens.sources import landing
from ridelens.sources.store import DataStore
from tests.compare import assert_rows_match
from tests.conftest import duck_for


INGEST = {"trips": catalog.ingest_trip_lines, "fares": catalog.ingest_fare_lines, "licenses": catalog.ingest_license_lines}


def expected(spark, folder, sources, sql):
    duck = duck_for(folder)
    bad = {(r.file_name, r.line_no) for r in catalog.quarantine_bad_lines(spark, folder).collect()}
    for source in sources:
        rows = INGEST[source](spark, folder).toPandas()
        good = [key not in bad for key in zip(rows.file_name, rows.line_no)]
        duck.register("typed", rows[good])
        columns = ", ".join(f"CAST({n} AS {t}) AS {n}" for n, t, *_ in duck.execute(f"DESCRIBE {source}").fetchall())
        duck.execute(f"CREATE TABLE delivered_{source} AS SELECT {columns} FROM typed")
    return duck.execute(sql).fetchall()


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set(STORE, str(tmp_path / "store"))
    yield tmp_path / "store"
    spark.conf.unset(STORE)


def files(store):
    return {str(p.relative_to(store)) for p in store.rglob("*.parquet") if "_next-" not in str(p)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_matches_sql_and_second_load_adds_nothing(spark, which, request, store):
    folder = request.getfixturevalue(which)
    spark.conf.unset(STORE)
    want = expected(spark, folder, ["trips", "fares"], LOAD_DELIVERY_SQL)
    spark.conf.set(STORE, str(store))
    first = catalog.load_delivery(spark, folder).collect()
    assert_rows_match(first, want)
    before = files(store)
    again = catalog.load_delivery(spark, folder).collect()
    assert [(r.date, r.num_trips, r.total_revenue, r.total_tolls) for r in again] == [
        (r.date, r.num_trips, r.total_revenue, r.total_tolls) for r in first]
    assert sum(r.added_trips for r in again) == 0 and files(store) == before
    # reports read the joined table with the load, and so does a new join
    assert catalog.trip_fares(spark, folder).count() == sum(r.num_trips for r in first)
    assert catalog._join_trip_fares(spark, folder).count() == sum(r.num_trips for r in first)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refreshed_revenue_matches_sql_and_second_run_changes_nothing(spark, which, request, store):
    folder = request.getfixturevalue(which)
    spark.conf.unset(STORE)
    want = expected(spark, folder, ["fares", "licenses"], REFRESH_REVENUE_REPORTS_SQL)
    spark.conf.set(STORE, str(store))
    first = catalog.refresh_revenue_reports(spark, folder).collect()
    assert_rows_match(first, want)
    before = files(store)
    again = catalog.refresh_revenue_reports(spark, folder).collect()
    assert sorted(map(str, again)) == sorted(str(r).replace(f"added_payments={r.added_payments}", "added_payments=0") for r in first)
    assert files(store) == before


def raw_delivery(path, source, *lines):
    path.mkdir(exist_ok=True)
    header = ",".join(n for n, _ in landing.LAYOUTS[source])
    (path / f"{source}.csv").write_text("\n".join([header, *lines]) + "\n")
    return str(path)


def test_later_deliveries_keep_earlier_bad_lines_and_extend_stored_tables(spark, sf001, store, tmp_path):
    """The payments are made up for the test."""
    payment = "T{0},D1,CMT,2024-12-30 10:00:0{0},CRD,10.0,0.5,0.5,2.0,0.0,13.0"
    one = raw_delivery(tmp_path / "one", "fares", payment.format(1), "T1,oops")
    two = raw_delivery(tmp_path / "two", "fares", payment.format(2), payment.format(1), "T2,oops,oops")
    before = sum(r.num_payments for r in catalog.refresh_revenue_reports(spark, sf001, one).collect()) / 3
    made = len([f for f in files(store) if "/made/" in f])
    got = catalog.refresh_revenue_reports(spark, sf001, two).collect()
    assert sum(r.num_payments for r in got) / 3 == before + 1 and sum(r.added_payments for r in got) == 3
    assert len([f for f in files(store) if "/made/" in f]) == made  # only the new payment was matched
    kept = DataStore(spark, sf001).added("quarantine", landing.bad_lines(catalog.tables.landing_lines(spark, sf001)).schema)
    assert {r.line for r in kept.collect()} == {"T1,oops", "T2,oops,oops"}
    # a report over the raw table has them too
    assert catalog._table(spark, sf001, "fares").where("medallion IN ('T1', 'T2')").count() == 2


def test_each_folder_has_its_own_stored_tables_and_changes_are_noticed(spark, sf001, odd, store, tmp_path):
    spark.conf.unset(STORE)
    want = {folder: catalog.daily_revenue(spark, folder).collect() for folder in (sf001, odd)}
    spark.conf.set(STORE, str(store))
    for folder in (sf001, odd):
        catalog.join_trip_fares(spark, folder).count()
    for folder in (sf001, odd):
        assert catalog.daily_revenue(spark, folder).collect() == want[folder]
    changing = str(tmp_path / "changing")
    for name in ("trips", "fares"):
        catalog.tables.read_table(spark, odd, name).write.parquet(f"{changing}/{name}.parquet")
    catalog.join_trip_fares(spark, changing).count()
    catalog.tables.fares(spark, odd).limit(0).write.mode("overwrite").parquet(f"{changing}/fares.parquet")
    assert catalog.daily_revenue(spark, changing).count() == 0


def test_load_from_raw_csv_files(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet").orderBy("line_id").collect()
    for source in ("trips", "fares"):
        (tmp_path / f"{source}.csv").mkdir()
        for name in {r.file_name for r in lines if r.source == source}:
            text = "".join(r.line + "\n" for r in lines if r.file_name == name)
            (tmp_path / f"{source}.csv" / os.path.basename(name)).write_bytes(text.encode())
    assert catalog.load_delivery(spark, sf001, str(tmp_path)).collect() == catalog.load_delivery(spark, sf001).collect()
