"""Results stay exact when one taxi and one driver hold a third of all rides."""

import duckdb
import pytest
from pyspark.sql import functions as F

from ridelens.plans import audits, drivers, enrich, profiles, quality
from ridelens.sources import tables
from tests.compare import assert_rows_match

HOT_TAXI = "0" * 32
HOT_DRIVER = "F" * 32


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    """sf0.01 rides with a third of them moved onto one placeholder taxi and driver."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    trips = tables.trips(spark, sf001)
    hot = F.abs(F.xxhash64(*trips.columns)) % 3 == 0
    moved = (trips.withColumn("medallion", F.when(hot, F.lit(HOT_TAXI)).otherwise(F.col("medallion")))
             .withColumn("hack_license", F.when(hot, F.lit(HOT_DRIVER)).otherwise(F.col("hack_license"))))
    moved.write.parquet(f"{folder}/trips.parquet")
    fares = tables.fares(spark, sf001)
    fares_hot = F.abs(F.xxhash64(*fares.columns)) % 3 == 0
    (fares.withColumn("medallion", F.when(fares_hot, F.lit(HOT_TAXI)).otherwise(F.col("medallion")))
     .withColumn("hack_license", F.when(fares_hot, F.lit(HOT_DRIVER)).otherwise(F.col("hack_license")))
     .write.parquet(f"{folder}/fares.parquet"))
    con = duckdb.connect()
    for t in ("trips", "fares"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    return folder, con


def test_hot_taxi_holds_a_third(spark, skewed):
    folder, _ = skewed
    trips = tables.trips(spark, folder)
    share = trips.where(F.col("medallion") == HOT_TAXI).count() / trips.count()
    assert 0.3 < share < 0.37


@pytest.mark.parametrize("job,sql", [
    (lambda t, f: drivers.overlapping_trips(t), drivers.OVERLAPPING_TRIPS_SQL),
    (lambda t, f: drivers.driver_shifts(t), drivers.DRIVER_SHIFTS_SQL),
    (lambda t, f: quality.repeated_trip_keys(t, f), quality.REPEATED_TRIP_KEYS_SQL),
    (lambda t, f: quality.daily_quality_scorecard(t, f), quality.DAILY_QUALITY_SCORECARD_SQL),
    (lambda t, f: profiles.medallion_activity(enrich.join_trip_fares(t, f)), profiles.MEDALLION_ACTIVITY_SQL),
    (lambda t, f: audits.missing_gps_rate(enrich.join_trip_fares(t, f)), audits.MISSING_GPS_RATE_SQL),
])
def test_exact_under_skew(job, sql, spark, skewed):
    folder, con = skewed
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(tables.trips(spark, folder), tables.fares(spark, folder))
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert_rows_match(rows, con.execute(sql).fetchall(), columns=df.columns)

