"""Scans, sinks, filters and scalar helpers, on small rows built here."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ridelens import schemas
from ridelens.functions import geo, money, parse, text, time
from ridelens.operators import joins
from ridelens.plans import audits, enrich, profiles, revenue
from ridelens.sources import csv as csv_src
from ridelens.sources import sinks


def _write(tmp_path, name, content):
    p = tmp_path / name
    p.write_text(content)
    return str(p)


def test_csv_scans_and_repeated_headers(spark, tmp_path):
    # a small delivery made up for the test: a header repeated mid-file and a quoted comma
    path = _write(tmp_path, "t.csv", 'id,name,amount\n1,"a, b",2.5\nid,name,amount\n2,,x\n')
    inferred = csv_src.read_csv_inferred(spark, path)
    assert inferred.columns == ["id", "name", "amount"]
    positional = csv_src.read_csv_positional(spark, path)
    cleaned = csv_src.drop_header_rows(positional, ["id", "name", "amount"])
    assert [tuple(r) for r in cleaned.collect()] == [("1", "a, b", "2.5"), ("2", None, "x")]
    assert [tuple(r) for r in csv_src.drop_header_rows(positional, "first").collect()] == [
        ("1", "a, b", "2.5"), ("2", None, "x")]
    typed = csv_src.read_csv_typed(spark, path, "id int, name string, amount double", header=True)
    rows = typed.where("id IS NOT NULL").collect()
    assert [(r.id, r.name, r.amount) for r in rows] == [(1, "a, b", 2.5), (2, None, None)]
    with pytest.raises(Exception):
        csv_src.read_csv_typed(spark, path, "id int, name string, amount double", header=True,
                               mode="FAILFAST").collect()


def test_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("0,5", 3), (">100", 0)], "amount_range string, num_trips bigint")
    sinks.write_formatted(df, str(tmp_path / "fmt"), "%s,%d")
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "fmt")).collect()) == ["0,5,3", ">100,0"]
    sinks.write_scalar(df.agg(F.sum("num_trips")), str(tmp_path / "one"))
    assert [r[0] for r in spark.read.text(str(tmp_path / "one")).collect()] == ["3"]
    staged = sinks.stage_table(df, str(tmp_path / "staged"))
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, df.collect()))
    staged_csv = sinks.stage_table(df, str(tmp_path / "staged_csv"), fmt="csv")
    assert sorted(map(tuple, staged_csv.collect())) == sorted(map(tuple, df.collect()))
    lit = sinks.literal_table(spark, [("x", 1)], "a string, b int")
    assert sinks.sql_over_views(spark, "SELECT b + 1 AS c FROM v", v=lit).collect()[0].c == 2


def test_sentinel_filters(spark):
    # values made up for the test
    df = spark.createDataFrame([("a", 1.0, 0.0), ("a", 5.0, 0.0), ("b", 5.5, None), ("b", None, 0.0)],
                               "k string, x double, y double")
    zero = df.where(geo.all_zero(["y"]))
    assert zero.count() == 3
    assert df.where(geo.any_equals(5.0, ["x", "y"])).count() == 1
    assert df.where(~geo.any_equals(5.0, ["x", "y"])).count() == 3


def test_scalar_helpers(spark):
    # values made up for the test
    row = spark.createDataFrame([("a,b(c)'", datetime(2015, 12, 29, 10, 5, 7), 2.675, 0.125)],
                                "s string, ts timestamp_ntz, v double, w double")
    r = row.select(
        text.replace_text("s", ",", " ").alias("replaced"),
        text.strip_chars("s", "(){}<>'").alias("stripped"),
        text.concat_fields([F.col("s"), F.lit(None).cast("string"), F.lit("z")], "|").alias("joined"),
        text.split_field("s", ",", 2).alias("second"),
        text.char_at("s", 3).alias("third"),
        time.calendar_date("ts").alias("day"),
        time.format_timestamp("ts").alias("fmt"),
        time.epoch_round_trip("ts").alias("round_trip"),
        money.rounded("v", 2).alias("half_up"),
        money.rounded("w", 2, half_even=True).alias("half_even"),
        parse.parse_value(F.lit("1O.5"), schemas.D).alias("bad"),
        parse.parse_value(F.lit("-7"), schemas.I).alias("int_ok"),
        text.canonical_name(F.lit("  Abc \t cab  ")).alias("canon"),
    ).collect()[0]
    assert r.replaced == "a b(c)'" and r.stripped == "a,bc" and r.joined == "a,b(c)'||z"
    assert r.second == "b(c)'" and r.third == "b"
    assert r.day == date(2015, 12, 29) and r.fmt == "2015-12-29 10:05:07" and r.round_trip == "2015-12-29 10:05:07"
    assert r.half_up == 2.68 and r.half_even == 0.12 and r.bad is None and r.int_ok == -7
    assert r.canon == "ABC CAB"


def test_time_helpers_ignore_daylight_saving(spark):
    # 02:30 on 2024-03-10 does not exist in New York, the test session's zone
    df = spark.createDataFrame([(datetime(2024, 3, 10, 1, 30, 0), datetime(2024, 3, 10, 3, 30, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(time.seconds_between("a", "b").alias("secs"),
                  time.epoch_round_trip(F.lit("2024-03-10 02:30:00").cast("timestamp_ntz")).alias("text"),
                  time.wall_clock(time.event_time("a")).alias("back"),
                  time.hour_start(F.lit("2024-03-10 02:30:05").cast("timestamp_ntz")).alias("hour"),
                  time.hour_of_day(F.lit("2024-03-10 02:30:05").cast("timestamp_ntz")).alias("h"),
                  time.format_timestamp(F.lit("2024-03-10 02:30:05").cast("timestamp_ntz")).alias("fmt"),
                  time.calendar_date(F.lit("2024-03-10 02:30:05").cast("timestamp_ntz")).alias("day")).collect()[0]
    assert r.secs == 7200 and r.text == "2024-03-10 02:30:00" and r.back == datetime(2024, 3, 10, 1, 30)
    assert r.hour == datetime(2024, 3, 10, 2, 0) and r.h == 2 and r.fmt == "2024-03-10 02:30:05"
    assert r.day == date(2024, 3, 10)


def _trip_fare(spark, rows):
    """Joined trips made up for the test: (medallion, hack, pickup, passengers, fare, surcharge, tip, tolls)."""
    full = [(m, h, "VTS", p, 1, None, p, n, 60, 1.0, -73.9, 40.7, -73.9, 40.7, "CRD", fare, s, 0.5, tip, tolls, None)
            for m, h, p, n, fare, s, tip, tolls in rows]
    return spark.createDataFrame(full, schemas.TRIP_FARES)


def test_hand_computed_reports(spark):
    d = datetime(2024, 5, 1, 10, 0, 0)
    fares = [-0.5, 0.0, 5.0, 5.5, 15.0, 30.0, 100.0, 100.01, None]
    tf = _trip_fare(spark, [("M", "H", d, 1, f, 0.0, 0.0, 0.0) for f in fares])
    bands = [tuple(r) for r in profiles.fare_distribution(tf).collect()]
    assert bands == [("0,5", 2), ("5,15", 2), ("15,30", 1), ("30,50", 0), ("50,100", 1), (">100", 1)]
    assert audits.negative_fare_count(tf).collect()[0][0] == 1
    assert audits.negative_fare_count(tf.where("false")).collect()[0][0] == 0
    day = _trip_fare(spark, [("M", "H", d, 1, 10.0, 0.5, 2.0, 5.33), ("M", "H", d, 1, 7.0, 1.0, None, 1.0)])
    rev = profiles.daily_revenue(day).collect()[0]
    assert (str(rev.total_revenue), str(rev.total_tolls)) == ("12.50", "6.33")
    pc = _trip_fare(spark, [("M", "H", d, n, 1.0, 0.0, 0.0, 0.0) for n in (2, 10, 0, 2)])
    assert [tuple(r) for r in profiles.passenger_distribution(pc).collect()] == [(0, 1), (2, 2), (10, 1)]


def test_hand_computed_revenue(spark):
    # payments with licences made up for the test: (medallion, fare, tip, vehicle type)
    rows = [("M1", 10.0, 1.0, "HYB"), ("M1", 30.0, 3.0, "HYB"), ("M2", 10.0, 0.0, None)]
    fl = spark.createDataFrame(
        [(m, "H", "VTS", datetime(2024, 1, 1), "CRD", f, 0.0, 0.5, t, 0.0, None, "N", "MEDALLION", "CUR", None, None,
          vt, 2020, "OWNER", None, None, None, None, None, "2024-01-01", "00:00") for m, f, t, vt in rows],
        schemas.FARE_LICENSES)
    by_type = {r.vehicle_type: r for r in revenue.revenue_by_vehicle_type(fl).collect()}
    assert by_type["HYB"].avg_tip_percentage == pytest.approx(500.0)
    assert by_type[None].avg_tip_percentage is None
    flipped = {r.vehicle_type: r for r in revenue.revenue_by_vehicle_type(fl, "tip_over_fare").collect()}
    assert flipped["HYB"].avg_tip_percentage == pytest.approx(5.0) and flipped[None].avg_tip_percentage == 0.0
    # eleven agents made up for the test, one equal fare each
    agents = spark.createDataFrame([(f"agent {i:02d}", 1.0) for i in range(11)], "agent_name string, fare_amount double")
    assert [r.agent_name for r in revenue.top_agents(agents).collect()] == [f"agent {i:02d}" for i in range(10)]


def test_joins_and_key_rules(spark):
    # ride keys made up for the test
    t = spark.createDataFrame([("AAZA", "H", None, datetime(2024, 1, 1)), ("AAAZ", "H", "V", datetime(2024, 1, 1)),
                               ("AAAZ", "H", "V", datetime(2024, 1, 1))], "medallion string, hack_license string, "
                              "vendor_id string, pickup_datetime timestamp_ntz")
    f = t.withColumn("fare_amount", F.lit(1.0))
    joined = joins.join_composite(t, f, schemas.TRIP_KEY)
    assert joined.count() == 4
    assert joins.without_match(t, f, schemas.TRIP_KEY).count() == 1
    safe = joins.join_null_safe(t.distinct(), f.distinct(), schemas.TRIP_KEY)
    assert safe.count() == 2
    ordered = enrich.ordered(t).collect()
    assert [r.medallion for r in ordered][0] == "AAAZ"


def _rides(spark, rows):
    """Joined trips made up for the test: (medallion, hack, pickup, four coordinates)."""
    full = [(m, h, "VTS", p, 1, None, p, 1, 60, 1.0, *coords, "CRD", 5.0, 0.0, 0.5, 0.0, 0.0, 5.5)
            for m, h, p, coords in rows]
    return spark.createDataFrame(full, schemas.TRIP_FARES)


CLEAN = (-73.9, 40.7, -73.95, 40.75)


def test_days_driven_use_calendar_years(spark):
    tf = _rides(spark, [("X", "H", datetime(2012, 12, 30, 9), CLEAN), ("X", "H", datetime(2012, 12, 30, 10), CLEAN),
                        ("X", "H", datetime(2013, 12, 30, 9), CLEAN),
                        ("Y", "H", datetime(2015, 12, 29, 9), CLEAN), ("Y", "H", datetime(2016, 12, 29, 9), CLEAN)])
    got = {r.medallion: (r.total_trips, r.days_driven, r.average) for r in profiles.medallion_activity(tf).collect()}
    assert got == {"X": (3, 2, 1.5), "Y": (2, 2, 1.0)}


def test_duplicate_pickups_regardless_of_driver(spark):
    t = datetime(2024, 2, 1, 10, 5, 7)
    tf = _rides(spark, [("X", "H1", t, CLEAN), ("X", "H2", t, CLEAN), ("X", "H2", t, CLEAN),
                        ("X", "H1", datetime(2024, 2, 1, 10, 6, 7), CLEAN)])
    assert [tuple(r) for r in audits.duplicate_pickups(tf).collect()] == [("X", t)]


def test_missing_gps_rules(spark):
    d = datetime(2024, 2, 1)
    tf = _rides(spark, [("X", "H", d, (0.0, 0.0, 0.0, 0.0)), ("X", "H", d, (0.0, 40.7, -73.95, 40.75)),
                        ("X", "H", d, CLEAN), ("X", "H", d, CLEAN), ("Y", "H", d, CLEAN),
                        ("Z", "H", d, (None, None, None, None))])
    assert [tuple(r) for r in audits.missing_gps_rate(tf).collect()] == [("X", 25.0)]
    pickup = audits.missing_gps_rate(tf, rule="pickup_longitude", keep_clean=True).collect()
    assert [tuple(r) for r in pickup] == [("X", 50.0), ("Y", 0.0), ("Z", 0.0)]


def test_taxis_per_driver_counts_distinct_taxis(spark):
    d = datetime(2024, 2, 1)
    tf = _rides(spark, [("X", "H", d, CLEAN), ("X", "H", d, CLEAN), ("Y", "H", d, CLEAN)])
    assert [tuple(r) for r in audits.taxis_per_driver(tf).collect()] == [("H", 2)]
