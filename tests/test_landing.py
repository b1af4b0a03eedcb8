"""Delivered-line parsing against Python's csv module, plus hand-built odd lines."""

import csv
import re
from datetime import datetime

import pytest

from ridelens import catalog, schemas
from ridelens.sources import landing

INT = re.compile(r"^-?[0-9]+$")
DOUBLE = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _value(text, kind):
    if text is None or text == "":
        return None, False
    name = type(kind).__name__
    try:
        if name == "IntegerType":
            ok = bool(INT.match(text)) and -2**31 <= int(text) < 2**31
            return (int(text) if ok else None), not ok
        if name == "DoubleType":
            return (float(text), False) if DOUBLE.match(text) else (None, True)
        if name == "TimestampNTZType":
            return (datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), False) if TS.match(text) else (None, True)
    except ValueError:
        return None, True
    return text, False


def brute_force(rows, source):
    """Parse lines one by one with the csv module; returns (typed rows, bad lines)."""
    layout = landing.LAYOUTS[source]
    typed, bad = [], []
    for r in rows:
        if r.source != source:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        fields = next(csv.reader([text], quotechar='"', doublequote=True))
        if fields and fields[0].strip(" ").lower() == "medallion":
            continue
        values, wrong = [], False
        for i, (_, kind) in enumerate(layout):
            v, w = _value(fields[i] if i < len(fields) else None, kind)
            values.append(v)
            wrong = wrong or w
        typed.append((r.file_name, r.line_no, *values))
        if len(fields) != len(layout):
            bad.append((r.line_id, "field_count"))
        elif wrong:
            bad.append((r.line_id, "bad_value"))
    return typed, bad


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("source,job", [("trips", catalog.ingest_trip_lines), ("fares", catalog.ingest_fare_lines),
                                        ("licenses", catalog.ingest_license_lines)])
def test_ingest_matches_csv_module(which, source, job, spark, sf001, odd):
    folder = sf001 if which == "sf001" else odd
    rows = spark.read.parquet(f"{folder}/landing_lines.parquet").collect()
    want, want_bad = brute_force(rows, source)
    got = job(spark, folder).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1])) == sorted(want, key=lambda r: (r[0], r[1]))
    got_bad = [(r.line_id, r.reason) for r in catalog.quarantine_bad_lines(spark, folder).collect()
               if r.source == source]
    assert sorted(got_bad) == sorted(want_bad)


def _lines(spark, texts, source="trips"):
    """Delivered lines made up for the test, one file."""
    rows = [(i, source, "f.csv", i + 1, t, datetime(2025, 1, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


HEADER = "medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime, dropoff_datetime, " \
         "passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, " \
         "dropoff_latitude"
GOOD = "M1,H1,VTS,1,,2024-12-01 10:00:00,2024-12-01 10:10:00,1,600,1.5,-73.9,40.7,-73.95,40.75"


def test_headers_blank_lines_and_carriage_returns(spark):
    df = _lines(spark, [HEADER, GOOD + "\r", "", "\r", " MEDALLION ,x", GOOD, GOOD.replace(",1,600,", ",NA,600,")])
    got = landing.parse_source(df, "trips").collect()
    assert [r.line_no for r in got] == [2, 6, 7]
    assert got[0].dropoff_latitude == 40.75 and got[2].passenger_count is None
    summary = landing.file_summary(df).collect()[0]
    assert (summary.total_lines, summary.blank_lines, summary.header_lines, summary.data_lines,
            summary.bad_lines, summary.repeated_lines) == (7, 2, 2, 3, 1, 0)


def test_fail_fast_stops_on_bad_line(spark):
    df = _lines(spark, [HEADER, GOOD, GOOD.replace("1.5", "1O.5")])
    with pytest.raises(Exception, match="bad line: f.csv:3"):
        landing.parse_source(df, "trips", fail_fast=True).collect()
    assert len(landing.parse_source(_lines(spark, [HEADER, GOOD]), "trips", fail_fast=True).collect()) == 1


def test_quoted_fields_keep_commas_and_quotes(spark):
    # a licence line made up for the test, with quoted commas and a doubled quote
    line = 'M9,"SMITH,ANA",MEDALLION,CUR,P1,V1,HYB,2020,OWNER,101,"A ""B"" CAB",(212)555,,"1 Main St, Unit 2",' \
           '2024-01-01,10:00'
    got = landing.parse_source(_lines(spark, [line], "licenses"), "licenses").collect()[0]
    assert got.name == "SMITH,ANA" and got.agent_name == 'A "B" CAB' and got.agent_address == "1 Main St, Unit 2"
    assert got.agent_website is None and got.model_year == 2020


def test_repeated_lines_counted_against_previous_line(spark):
    df = _lines(spark, [HEADER, GOOD, GOOD, GOOD, HEADER, GOOD])
    summary = landing.file_summary(df).collect()[0]
    assert summary.repeated_lines == 2


def test_lines_read_with_inferred_types(spark):
    df = _lines(spark, [HEADER, GOOD, GOOD.replace(",1,600,", ",NA,600,")])
    typed = landing.read_with_inferred_schema(df, "trips")
    kinds = dict((f.name, f.dataType.simpleString()) for f in typed.schema.fields)
    assert kinds["rate_code"] == "int" and kinds["passenger_count"] == "string"
    assert kinds["pickup_datetime"] == "timestamp_ntz" and kinds["trip_distance"] == "double"
    assert typed.count() == 2


def test_ingest_job_fail_fast_stops_on_delivered_bad_line(spark, sf001):
    with pytest.raises(Exception, match="bad line"):
        catalog.ingest_trip_lines(spark, sf001, fail_fast=True)
    assert catalog.ingest_license_lines(spark, sf001, fail_fast=True).count() > 0


def _infer_brute_force(rows):
    """Per (source, position): header name and narrowest type of all non-empty data values."""
    values, names = {}, {}
    for r in sorted(rows, key=lambda r: r.line_id):
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        fields = next(csv.reader([text], quotechar='"', doublequote=True))
        if fields and fields[0].strip(" ").lower() == "medallion":
            for i, f in enumerate(fields[:landing.MAX_FIELDS]):
                names.setdefault((r.source, i), f.strip(" "))
            continue
        for i, f in enumerate(fields[:landing.MAX_FIELDS]):
            if f != "":
                values.setdefault((r.source, i), []).append(f)

    def kind(vals):
        if not vals:
            return "string"
        if all(INT.match(v) and -2**31 <= int(v) < 2**31 for v in vals):
            return "int"
        if all(INT.match(v) and -2**63 <= int(v) < 2**63 for v in vals):
            return "bigint"
        if all(DOUBLE.match(v) for v in vals):
            return "double"
        if all(TS.match(v) and _value(v, schemas.TS)[0] is not None for v in vals):
            return "timestamp_ntz"
        return "string"

    return {key: (name, kind(values.get(key, []))) for key, name in names.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inferred_layout_matches_brute_force(which, spark, sf001, odd):
    folder = sf001 if which == "sf001" else odd
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    got = {(r.source, r.position): (r.column_name, r.inferred_type)
           for r in landing.infer_schema(lines).collect()}
    assert got == _infer_brute_force(lines.collect())
