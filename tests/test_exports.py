"""Exports and the all-reports run."""

import os
from collections import Counter
from datetime import datetime

from ridelens import catalog, schemas
from ridelens.plans import exports
from ridelens.plans.reports import FARE_LICENSE_REPORTS, TRIP_FARE_REPORTS
from ridelens.sources.sinks import read_delimited, write_delimited


def test_text_lines_match_sql(spark, sf001, duck001):
    got = catalog.export_trip_fares_text(spark, sf001).collect()
    want = duck001.execute(exports.EXPORT_TRIP_FARES_TEXT_SQL).fetchall()
    assert Counter(r[0] for r in got) == Counter(r[0] for r in want)


def test_text_line_format(spark):
    # one joined trip made up for the test
    row = ("M", "H", None, datetime(2024, 3, 5, 7, 8, 9), 1, None, datetime(2024, 3, 5, 7, 18, 9), 2, 600, 1.5,
           -73.9812345, 40.7500004, 0.0, None, "CRD", 12.5, 0.5, 0.5, 2.0, 0.0, 15.5)
    df = spark.createDataFrame([row], schemas.TRIP_FARES)
    line = exports.trip_fares_lines(df).collect()[0][0]
    assert line == ("M,H,,2024-03-05 07:08:09,1,,2024-03-05 07:18:09,2,600,1.50,-73.981235,40.750000,"
                    "0.000000,,CRD,12.50,0.50,0.50,2.00,0.00,15.50")


def test_fare_licenses_csv_round_trip(spark, sf001):
    back = catalog.export_fare_licenses_csv(spark, sf001).collect()
    want = catalog.fare_licenses(spark, sf001).collect()
    assert Counter(map(tuple, back)) == Counter(map(tuple, want))


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    # values made up for the test: commas, quotes, an apostrophe, a line break, empty text and null
    rows = [("a,b", 'say "hi"', "O'NEIL PAT", "x\ny", "", None)]
    schema = "a string, b string, c string, d string, e string, f string"
    df = spark.createDataFrame(rows, schema)
    write_delimited(df, str(tmp_path / "out"))
    assert [tuple(r) for r in read_delimited(spark, str(tmp_path / "out"), df.schema).collect()] == rows


def test_run_all_reports_counts_each_report(spark, sf001):
    got = {r.report: r.num_rows for r in catalog.run_all_reports(spark, sf001).collect()}
    names = ["join_trip_fares", "join_fare_licenses", *TRIP_FARE_REPORTS, *FARE_LICENSE_REPORTS]
    assert sorted(got) == sorted(names)
    for name in names:
        assert got[name] == getattr(catalog, name)(spark, sf001).count(), name


def test_negative_fare_count_writes_one_line(spark, sf001):
    import glob

    from ridelens.session import work_root
    count = catalog.negative_fare_count(spark, sf001).collect()[0][0]
    folders = sorted(glob.glob(os.path.join(work_root(spark), "ridelens", "negative_fare_count", "*")),
                     key=os.path.getmtime)
    lines = spark.read.text(folders[-1]).collect()
    assert [r[0] for r in lines] == [str(count)]
