"""Runnable jobs: each reads the raw tables from a folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds
``trips.parquet``, ``fares.parquet``, ``licenses.parquet`` and
``landing_lines.parquet``.  Jobs that store a table write it under the
session's shared work folder (``spark.checkpoint.dir``) and return what they
read back.  With ``spark.ridelens.store`` set they write there, into a folder
of its own for each data folder.  Later jobs over the same data then find the
joined tables, deliveries, models, register and stream progress again; a table
made from files that have changed since isn't used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import schemas
from ridelens.operators.joins import join_null_safe
from ridelens.plans import (adhoc, approx, audits, changes, deliveries, drivers, enrich, exports, forecast, geo, licensing,
                           models, outliers, profiles, quality, reports, revenue, routes, sharing, shift_routes,
                           timelines, trends, trusted)
from ridelens.session import ROCKSDB_STATE_STORE, fresh_folder
from ridelens.sources import landing, tables
from ridelens.sources.buckets import BucketedTables
from ridelens.sources.json_lines import read_json_lines
from ridelens.sources.sinks import exists, is_folder, read_delimited, stage_table, write_delimited, write_lines, write_scalar
from ridelens.sources.store import DataStore, Load
from ridelens.streaming import fatigue
from ridelens.streaming import jobs as stream_jobs

# The tables that each joined table is made from.
RIDES_AND_PAYMENTS, PAYMENTS_AND_LICENSES = ("trips", "fares"), ("fares", "licenses")


def _table(spark, folder, name):
    """A raw table; with a store, deliveries that were loaded are part of it."""
    store = DataStore.of(spark, folder)
    return store.table(name) if store else tables.read_table(spark, folder, name)


def _keep(spark, folder, name, inputs, table):
    """Store a table made from the folder's tables and return it as stored."""
    return DataStore(spark, folder).keep(name, inputs, table)


def _stored_folder(spark, folder, purpose):
    """Where a job keeps what isn't one table: models, registers, the progress of streams."""
    return DataStore(spark, folder).path(purpose)


def _rides_and_payments(spark, folder):
    """The two tables for joining on the trip key: in buckets of it where the store has them, else as they are."""
    store = DataStore.of(spark, folder)
    stored = BucketedTables(store, RIDES_AND_PAYMENTS, schemas.TRIP_KEY).find() if store else None
    return stored or [_table(spark, folder, name) for name in RIDES_AND_PAYMENTS]


def _join_trip_fares(spark, folder):
    return enrich.join_trip_fares(*_rides_and_payments(spark, folder))


def _join_fare_licenses(spark, folder):
    return enrich.join_fare_licenses(_table(spark, folder, "fares"), _table(spark, folder, "licenses"))


def trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The unordered ride-payment join, as the reports read it: the stored one if it is up to date, else joined now."""
    store = DataStore.of(spark, folder)
    stored = store.find("trip_fares", RIDES_AND_PAYMENTS, schemas.TRIP_FARES) if store else None
    return _join_trip_fares(spark, folder) if stored is None else stored


def fare_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The unordered payment-licence join, as the revenue reports read it: the stored one if it is up to date, else joined now."""
    store = DataStore.of(spark, folder)
    stored = store.find("fare_licenses", PAYMENTS_AND_LICENSES, schemas.FARE_LICENSES) if store else None
    return _join_fare_licenses(spark, folder) if stored is None else stored


# -- the two joined tables, stored for later jobs ---------------------------------

def join_trip_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Join rides to payments, store the table for later jobs, return it read back in order.

    The stored table is written as the join produces it; the one global sort is
    applied when reading it back, so the rows are sorted once, not twice.
    """
    return enrich.ordered(_keep(spark, folder, "trip_fares", RIDES_AND_PAYMENTS, _join_trip_fares(spark, folder)))


def join_fare_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Join payments to licences, store the table for later jobs, return it read back in order."""
    return enrich.ordered(_keep(spark, folder, "fare_licenses", PAYMENTS_AND_LICENSES, _join_fare_licenses(spark, folder)))


def bucketed_trip_join(spark: SparkSession, folder: str) -> DataFrame:
    """Store rides and payments in buckets of the trip key, and join them without moving a row.

    With a store, later joins of the two read the buckets as well.
    """
    return enrich.join_trip_fares(*BucketedTables(DataStore(spark, folder), RIDES_AND_PAYMENTS, schemas.TRIP_KEY).keep())


# -- profiles ---------------------------------------------------------------------

def fare_distribution(spark, folder):
    """Trips per fare band, always one row per band and in band order."""
    return profiles.fare_distribution(trip_fares(spark, folder))


def passenger_distribution(spark, folder):
    """Trips per passenger count, every value kept, in numeric order with null first."""
    return profiles.passenger_distribution(trip_fares(spark, folder))


def daily_revenue(spark, folder):
    """Per pickup date: sum of fare + surcharge + tip, and sum of tolls, in exact cents."""
    return profiles.daily_revenue(trip_fares(spark, folder))


def medallion_activity(spark, folder):
    """Per taxi: trips, distinct calendar days driven, and trips per day driven."""
    return profiles.medallion_activity(trip_fares(spark, folder))


# -- audits -----------------------------------------------------------------------

def negative_fare_count(spark, folder):
    """Count negative fares, write the count as a one-line text output, return it."""
    count = audits.negative_fare_count(trip_fares(spark, folder))
    path = fresh_folder(spark, "negative_fare_count")
    write_scalar(count, path)
    return spark.read.text(path).select(F.col("value").cast("bigint").alias(count.columns[0]))


def duplicate_pickups(spark, folder):
    """Each (taxi, pickup second) with two or more joined trips, whoever drove, listed once."""
    return audits.duplicate_pickups(trip_fares(spark, folder))


def missing_gps_rate(spark, folder):
    """Per taxi: 100 * trips missing GPS / all its trips."""
    return audits.missing_gps_rate(trip_fares(spark, folder))


def missing_gps_rate_pickup_longitude(spark, folder):
    """Per taxi: 100 * trips with pickup longitude 0 / all its trips, clean taxis kept at 0."""
    return audits.missing_gps_rate(trip_fares(spark, folder), rule="pickup_longitude", keep_clean=True)


def taxis_per_driver(spark, folder):
    """Distinct taxis per driver, to find drivers who use several vehicles."""
    return audits.taxis_per_driver(trip_fares(spark, folder))


# -- revenue ----------------------------------------------------------------------

def revenue_by_vehicle_type(spark, folder):
    """Per vehicle type: trips, fare revenue, the tip ratio and total tips."""
    return revenue.revenue_by_vehicle_type(fare_licenses(spark, folder))


def revenue_by_vehicle_type_tip_over_fare(spark, folder):
    """Per vehicle type: trips, fare revenue, the tip-over-fare ratio and total tips."""
    return revenue.revenue_by_vehicle_type(fare_licenses(spark, folder), tip_metric="tip_over_fare")


def revenue_by_medallion_type(spark, folder):
    """Per medallion type: trips, fare revenue and the tip ratio (see :func:`_tip_metric`)."""
    return revenue.revenue_by_medallion_type(fare_licenses(spark, folder))


def revenue_by_medallion_type_fare_over_tip(spark, folder):
    """Per medallion type: trips, fare revenue and the fare-over-tip ratio."""
    return revenue.revenue_by_medallion_type(fare_licenses(spark, folder), tip_metric="fare_over_tip")


def top_agents(spark, folder):
    """The ``k`` agents, grouped by name exactly as stored, with the most fare revenue."""
    return revenue.top_agents(fare_licenses(spark, folder))


def top_agents_by_number(spark, folder):
    """The ``k`` agent codes with the most fare revenue, with how many name spellings each has."""
    return revenue.top_agents_by_number(fare_licenses(spark, folder))


# -- raw-record quality -----------------------------------------------------------

def unmatched_trips(spark, folder):
    """Trip keys of rides with no payment record; the inner join drops them silently."""
    return quality.unmatched_trips(*_rides_and_payments(spark, folder))


def unmatched_fares(spark, folder):
    """Trip keys of payment records with no ride record."""
    return quality.unmatched_fares(*_rides_and_payments(spark, folder))


def repeated_trip_keys(spark, folder):
    """Trip keys held by two or more rows of the rides or of the payments."""
    return quality.repeated_trip_keys(_table(spark, folder, "trips"), _table(spark, folder, "fares"))


def dedupe_trips(spark, folder):
    """Store the ride records without exact repeats and return the stored table."""
    return _keep(spark, folder, "trips_deduped", ["trips"], quality.dedupe_trips(_table(spark, folder, "trips")))


def trip_time_anomalies(spark, folder):
    """Rides whose dropoff precedes pickup, or whose clock time and meter time differ by over 60 s."""
    return quality.trip_time_anomalies(_table(spark, folder, "trips"))


def total_amount_mismatch(spark, folder):
    """Payments whose charged total differs from fare + surcharge + tax + tip + tolls, in exact cents."""
    return quality.total_amount_mismatch(_table(spark, folder, "fares"))


def implausible_speed(spark, folder):
    """Rides whose distance over metered time means an average above ``max_mph``."""
    return quality.implausible_speed(_table(spark, folder, "trips"))


def passenger_count_out_of_range(spark, folder):
    """Rides per passenger count that is missing or outside ``low``..``high``."""
    return quality.passenger_count_out_of_range(_table(spark, folder, "trips"))


def coordinates_out_of_area(spark, folder):
    """Per taxi: rides, and rides with a recorded end outside the service area."""
    return quality.coordinates_out_of_area(_table(spark, folder, "trips"))


def medallions_without_license(spark, folder):
    """Taxis seen in rides with no licence record, and how many rides each has."""
    return quality.medallions_without_license(_table(spark, folder, "trips"), _table(spark, folder, "licenses"))


def daily_quality_scorecard(spark, folder):
    """Per pickup date: rides and counts of the main faults."""
    return quality.daily_quality_scorecard(_table(spark, folder, "trips"), _table(spark, folder, "fares"))


def zero_distance_charged(spark, folder):
    """Per taxi: joined trips of zero distance that still charged a positive fare."""
    return quality.zero_distance_charged(trip_fares(spark, folder))


# -- trends -----------------------------------------------------------------------

def hourly_trip_profile(spark, folder):
    """Per (ISO weekday, hour of pickup): trips, fare revenue and mean distance."""
    return trends.hourly_trip_profile(trip_fares(spark, folder))


def monthly_revenue_by_payment_type(spark, folder):
    """Per (month, payment type): payments, fares, tips and totals charged, in exact cents."""
    return trends.monthly_revenue_by_payment_type(_table(spark, folder, "fares"))


def driver_earnings(spark, folder):
    """Per driver: joined trips, distinct days worked, fares, tips and totals charged."""
    return trends.driver_earnings(trip_fares(spark, folder))


def top_drivers_per_month(spark, folder):
    """For each month, the ``k`` drivers with the most fare + tip, ranked 1..k without gaps."""
    return trends.top_drivers_per_month(trip_fares(spark, folder))


def tip_rate_by_payment_type(spark, folder):
    """Per payment type: payments, how many tipped, and tips as a share of fares."""
    return trends.tip_rate_by_payment_type(_table(spark, folder, "fares"))


def revenue_rollup_vendor_payment(spark, folder):
    """Fare revenue per (vendor, payment type), per vendor, and in total."""
    return trends.revenue_rollup_vendor_payment(_table(spark, folder, "fares"))


def monthly_payment_pivot(spark, folder):
    """One row per month, fare revenue in one column per payment type plus ``other``."""
    return trends.monthly_payment_pivot(_table(spark, folder, "fares"))


def rolling_7day_revenue(spark, folder):
    """Per pickup date: revenue over that date and the six calendar days before it."""
    return trends.rolling_revenue(profiles.daily_revenue(trip_fares(spark, folder)))


def daily_revenue_change(spark, folder):
    """Change in revenue against the previous date present."""
    return trends.daily_revenue_change(profiles.daily_revenue(trip_fares(spark, folder)))


def fare_per_mile_by_rate_code(spark, folder):
    """Per rate code, over trips with distance and a fare: trips, miles and fare per mile."""
    return trends.fare_per_mile_by_rate_code(trip_fares(spark, folder))


def drivers_per_medallion_day(spark, folder):
    """Per taxi and pickup date: rides and distinct drivers sharing the taxi."""
    return trends.drivers_per_medallion_day(_table(spark, folder, "trips"))


# -- positions --------------------------------------------------------------------

def pickup_grid_counts(spark, folder):
    """Rides and distinct taxis per pickup cell, over rides with a recorded pickup."""
    return geo.pickup_grid_counts(_table(spark, folder, "trips"))


def origin_destination_flows(spark, folder):
    """Rides between pickup and dropoff cells, with mean distance and duration."""
    return geo.origin_destination_flows(_table(spark, folder, "trips"))


# -- licence register -------------------------------------------------------------

def latest_license_per_medallion(spark, folder):
    """Store the current licence snapshot and return it."""
    snapshot = licensing.latest_per_medallion(_table(spark, folder, "licenses"))
    return _keep(spark, folder, "license_snapshot", ["licenses"], snapshot)


def license_fleet_summary(spark, folder):
    """Licensed taxis per (vehicle type, model year); a taxi counts in each of its combinations."""
    return licensing.license_fleet_summary(_table(spark, folder, "licenses"))


def agent_name_variants(spark, folder):
    """Agent names stored in several spellings that differ only in case or spacing."""
    return licensing.agent_name_variants(_table(spark, folder, "licenses"))


def license_snapshot_upsert(spark, folder):
    """Start a register from the licence table, merge the delivered licence lines into it, return it."""
    register = _stored_folder(spark, folder, "license_register")
    licensing.upsert_register(spark, register, _table(spark, folder, "licenses"))
    delivered = landing.parse_source(tables.landing_lines(spark, folder), "licenses")
    return licensing.upsert_register(spark, register, delivered)


# -- approximate statistics -------------------------------------------------------

def approx_fare_quantiles_by_vehicle_type(spark, folder):
    """Per vehicle type: non-null fares and approximate fare quantiles (median, 90th, 99th)."""
    return approx.approx_fare_quantiles_by_vehicle_type(fare_licenses(spark, folder))


def approx_distinct_drivers_per_day(spark, folder):
    """Per pickup date: exact rides and an approximate count of distinct drivers."""
    return approx.approx_distinct_drivers_per_day(_table(spark, folder, "trips"))


def approx_median_trip_time_by_hour(spark, folder):
    """Per hour of pickup: rides with a metered time and its approximate median."""
    return approx.approx_median_trip_time_by_hour(_table(spark, folder, "trips"))


def sampled_fare_mean_by_payment_type(spark, folder):
    """Mean fare per payment type estimated from an independent per-row sample."""
    return approx.sampled_fare_mean_by_payment_type(_table(spark, folder, "fares"))


# -- delivered CSV lines ----------------------------------------------------------

def _ingest(spark, folder, source, fail_fast):
    typed = landing.parse_source(tables.landing_lines(spark, folder), source, fail_fast=fail_fast)
    return _keep(spark, folder, f"ingested_{source}", ["landing_lines"], typed)


def ingest_trip_lines(spark, folder, fail_fast: bool = False):
    """Parse delivered ride lines, store the typed rows and return them.

    With ``fail_fast`` the job stops at the first bad line instead of nulling its values.
    """
    return _ingest(spark, folder, "trips", fail_fast)


def ingest_fare_lines(spark, folder, fail_fast: bool = False):
    """Parse delivered payment lines, store the typed rows and return them (see ``ingest_trip_lines``)."""
    return _ingest(spark, folder, "fares", fail_fast)


def ingest_license_lines(spark, folder, fail_fast: bool = False):
    """Parse delivered licence lines, store the typed rows and return them (see ``ingest_trip_lines``)."""
    return _ingest(spark, folder, "licenses", fail_fast)


def ingest_inferred_lines(spark, folder, source: str = "trips"):
    """Delivered lines of one source as rows with the header's names and types inferred from the values."""
    return landing.read_with_inferred_schema(tables.landing_lines(spark, folder), source)


def ingest_json_lines(spark, folder, delivery: str | None = None, source: str = "trips"):
    """Store delivered JSON lines as typed rows; what no column can hold stays beside them.

    Reads ``<source>.json``, a file or a folder of files, from ``delivery`` or else from the data folder.
    """
    lines = spark.read.option("lineSep", "\n").text(f"{delivery or folder}/{source}.json")
    return stage_table(read_json_lines(lines, schemas.SCHEMAS[source]), fresh_folder(spark, "ingest_json_lines"))


def quarantine_bad_lines(spark, folder):
    """Store every bad delivered line in a quarantine table and return it."""
    return _keep(spark, folder, "bad_lines", ["landing_lines"], landing.bad_lines(tables.landing_lines(spark, folder)))


def _delivered_lines(spark, folder, delivery, sources):
    """The lines of raw CSV files in ``delivery``, or of the delivered lines table."""
    if not delivery:
        return tables.landing_lines(spark, folder)
    return landing.delivered_files(spark, {s: f"{delivery}/{s}.csv" for s in sources if exists(spark, f"{delivery}/{s}.csv")})


def _add_delivered(store, load, lines, sources):
    """Put bad lines that aren't there yet into quarantine and add the new good rows of each source to its table.

    Returns what each table held before and what it gains.
    """
    bad = landing.bad_lines(lines)
    known = store.added("quarantine", bad.schema)
    if known is not None:
        bad = join_null_safe(bad, known.select(*landing.BAD_LINE_KEY), landing.BAD_LINE_KEY, "left_anti")
    load.add("quarantine", bad)
    held, new = {}, {}
    for name in sources:
        delivered = landing.parse_source(lines, name, skip_bad=True).drop("file_name", "line_no").distinct()
        delivered = stage_table(delivered, fresh_folder(store.spark, f"delivered_{name}"))
        held[name] = store.table(name)
        near = held[name] if name == "licenses" else deliveries.near_pickups(held[name], delivered)
        new[name] = load.add(name, deliveries.new_rows(near, delivered))
    return held, new


def load_delivery(spark, folder, delivery: str | None = None):
    """Add delivered rides and payments to the tables and report revenue per date after the load.

    ``delivery`` is a folder with raw ``trips.csv`` and ``fares.csv`` (each a
    file or a folder of files, with headers); without it the delivered lines
    table is loaded.  Bad lines are added to a quarantine table.  A load stores
    only the rows that it adds to rides, payments and their join, and daily
    totals are brought up to date from those rows and the totals before: the
    old joined table isn't read.  The same delivery again adds nothing.
    """
    store = DataStore(spark, folder)
    joined = store.find("trip_fares", RIDES_AND_PAYMENTS, schemas.TRIP_FARES)
    if joined is None:
        joined = store.keep("trip_fares", RIDES_AND_PAYMENTS,
                            enrich.join_trip_fares(*[store.table(name) for name in RIDES_AND_PAYMENTS]))
    totals = store.find("daily_totals", RIDES_AND_PAYMENTS, deliveries.DAILY_TOTALS)
    if totals is None:
        totals = store.keep("daily_totals", RIDES_AND_PAYMENTS, deliveries.daily_totals(joined))
    load = Load(store)
    held, new = _add_delivered(store, load, _delivered_lines(spark, folder, delivery, RIDES_AND_PAYMENTS), RIDES_AND_PAYMENTS)
    added = deliveries.added_trip_fares(held["trips"], held["fares"], new["trips"], new["fares"])
    load.extend("trip_fares", RIDES_AND_PAYMENTS, added)
    after = deliveries.totals_after_load(totals, load.read(f"trip_fares-{store.state(RIDES_AND_PAYMENTS)}", schemas.TRIP_FARES))
    after = stage_table(after, fresh_folder(spark, "totals_after_load"))
    load.finish()
    store.keep("daily_totals", RIDES_AND_PAYMENTS, after.drop("added_trips"))
    return after.select("date", "num_trips", "added_trips", "total_revenue", "total_tolls").orderBy("date")


def refresh_revenue_reports(spark, folder, delivery: str | None = None):
    """Add delivered payments and licence records, and report revenue by vehicle type, medallion type and agent.

    ``delivery`` is as in :func:`load_delivery`, with ``fares.csv`` and
    ``licenses.csv``.  Every payment counts once, under the licence in force at
    its pickup.  Payments with their licence are stored; while no licence
    record is new, only the new payments are matched and added to them.
    """
    store = DataStore(spark, folder)
    stored = store.find("fares_in_force", PAYMENTS_AND_LICENSES, timelines.FARES_IN_FORCE)
    load = Load(store)
    held, new = _add_delivered(store, load, _delivered_lines(spark, folder, delivery, PAYMENTS_AND_LICENSES), PAYMENTS_AND_LICENSES)
    licenses = held["licenses"].unionByName(new["licenses"])
    added = stage_table(timelines.fares_with_license_in_force(new["fares"], licenses), fresh_folder(spark, "added_payments"))
    if stored is not None and new["licenses"].isEmpty():
        load.extend("fares_in_force", PAYMENTS_AND_LICENSES, added)
    load.finish()
    in_force = store.find("fares_in_force", PAYMENTS_AND_LICENSES, timelines.FARES_IN_FORCE)
    if in_force is None:
        in_force = store.keep("fares_in_force", PAYMENTS_AND_LICENSES, timelines.fares_with_license_in_force(
            *[store.table(name) for name in PAYMENTS_AND_LICENSES]))
    return deliveries.groups_after_load(in_force, added)


def landing_file_summary(spark, folder):
    """Per delivered file: lines by kind, bad lines and lines repeating the one before."""
    return landing.file_summary(tables.landing_lines(spark, folder))


def infer_landing_schema(spark, folder):
    """Per source and column position: the header's name and a type inferred from the data."""
    return landing.infer_schema(tables.landing_lines(spark, folder))


# -- drivers and taxis over time --------------------------------------------------

def overlapping_trips(spark, folder):
    """Rides whose taxi starts its next ride before this one has ended."""
    return drivers.overlapping_trips(_table(spark, folder, "trips"))


def driver_shifts(spark, folder):
    """Split each driver's rides into shifts separated by breaks longer than ``break_seconds``."""
    return drivers.driver_shifts(_table(spark, folder, "trips"))


def driver_vehicle_components(spark, folder):
    """Networks of drivers linked by the taxis they share."""
    return drivers.driver_vehicle_components(_table(spark, folder, "trips"))


# -- streaming --------------------------------------------------------------------
# Each job streams the folder's tables through a checkpointed query until all
# available input is processed, then returns what the sink holds.

# New files taken per micro-batch: a large backlog is processed in several
# batches, so watermarks advance and old state is evicted between them.
FILES_PER_BATCH = 64


def _table_stream(spark, folder, name, schema):
    """Stream a table stored either as a folder of Parquet files or as one Parquet file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return stream_jobs.read_stream(spark, path, schema, max_files_per_trigger=FILES_PER_BATCH)
    return stream_jobs.read_stream(spark, folder, schema, file_glob=f"{name}.parquet",
                                   max_files_per_trigger=FILES_PER_BATCH)


def streaming_trip_lines_ingest(spark, folder):
    """Stream delivered ride lines into a typed table and a quarantine table; return the typed rows."""
    root = _stored_folder(spark, folder, "stream_trip_lines")
    lines = _table_stream(spark, folder, "landing_lines", schemas.LANDING_LINES)
    stream_jobs.trip_lines_ingest(lines, f"{root}/trips", f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return stream_jobs.read_batches(spark, f"{root}/trips", stream_jobs.INGESTED_TRIPS)


def _stream_trip_fares(spark, folder, root):
    trips = _table_stream(spark, folder, "trips", schemas.TRIPS)
    fares = _table_stream(spark, folder, "fares", schemas.FARES)
    stream_jobs.trip_fares_join(trips, fares, f"{root}/joined", f"{root}/join_checkpoint").awaitTermination()
    return f"{root}/joined"


def streaming_trip_fares_join(spark, folder):
    """Join rides and payments as both arrive; return the joined rows written."""
    root = _stored_folder(spark, folder, "stream_trip_fares")
    return spark.read.schema(schemas.TRIP_FARES).parquet(_stream_trip_fares(spark, folder, root))


def streaming_daily_revenue(spark, folder):
    """Keep daily revenue and tolls up to date from the streamed join; return the newest value per date."""
    root = _stored_folder(spark, folder, "stream_daily_revenue")
    joined = stream_jobs.read_stream(spark, _stream_trip_fares(spark, folder, root), schemas.TRIP_FARES,
                                     max_files_per_trigger=FILES_PER_BATCH)
    stream_jobs.daily_revenue_updates(joined, f"{root}/daily", f"{root}/daily_checkpoint").awaitTermination()
    return stream_jobs.latest_daily_revenue(spark, f"{root}/daily")


def streaming_dedupe_trips(spark, folder):
    """Emit each whole ride record once as rides arrive; return what was emitted."""
    root = _stored_folder(spark, folder, "stream_dedupe_trips")
    trips = _table_stream(spark, folder, "trips", schemas.TRIPS)
    stream_jobs.dedupe_trips(trips, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return stream_jobs.read_batches(spark, f"{root}/out", schemas.TRIPS)


def streaming_negative_fare_alerts(spark, folder):
    """Append an alert for every arriving payment with a negative fare; return the alerts."""
    root = _stored_folder(spark, folder, "stream_negative_fares")
    fares = _table_stream(spark, folder, "fares", schemas.FARES)
    stream_jobs.negative_fare_alerts(fares, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(schemas.FARES).parquet(f"{root}/out")


def driver_fatigue_alerts(spark, folder):
    """Follow the meters' feed and warn of drivers over twelve hours at work without a long break; return the alerts that hold.

    The stream runs in a session of its own, with the state store it needs.
    """
    root = _stored_folder(spark, folder, "stream_fatigue")
    own = adhoc.session_of_its_own(spark)
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    feed = _table_stream(own, folder, "meter_feed", schemas.METER_FEED)
    fatigue.fatigue_alerts(feed, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return fatigue.current_alerts(spark, f"{root}/out")


def streaming_hourly_pickups_watermark(spark, folder):
    """Count pickups per clock hour as rides arrive, each hour written once closed; return the closed hours."""
    root = _stored_folder(spark, folder, "stream_hourly_pickups")
    trips = _table_stream(spark, folder, "trips", schemas.TRIPS)
    stream_jobs.hourly_pickups(trips, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out")


# -- exports and the all-reports run ----------------------------------------------

def export_trip_fares_text(spark, folder):
    """Write the joined trips as text lines and return the lines in ``trip_fares`` order.

    The join is staged once; both the written files and the returned lines are
    formatted from the staged table.
    """
    staged = stage_table(trip_fares(spark, folder), fresh_folder(spark, "trip_fares"))
    lines = exports.trip_fares_lines(enrich.ordered(staged))
    write_lines(lines, fresh_folder(spark, "trip_fares_text"))
    return lines


def export_fare_licenses_csv(spark, folder):
    """Write the payment-licence join as quoted CSV and return the files read back."""
    path = fresh_folder(spark, "fare_licenses_csv")
    write_delimited(enrich.ordered(fare_licenses(spark, folder)), path)
    return read_delimited(spark, path, schemas.FARE_LICENSES)


def report_from_sql(spark, folder, sql: str = adhoc.AGENTS_OF_REPEATED_PICKUPS):
    """Run SQL over ``trips``, ``fares``, ``licenses``, ``trip_fares`` and ``fare_licenses``; return the last statement's rows.

    Earlier statements can name their results with ``CREATE TEMPORARY VIEW``.
    Without ``sql``: per agent, the taxis with repeated pickups.
    """
    own = adhoc.session_of_its_own(spark)
    named = {name: _table(own, folder, name) for name in ("trips", "fares", "licenses")}
    return adhoc.run_statements(own, sql, named | {"trip_fares": trip_fares(own, folder), "fare_licenses": fare_licenses(own, folder)})


def run_all_reports(spark, folder):
    """Write both joins and every report to its own folder; return each report's row count."""
    return reports.run_all_reports(spark, _table(spark, folder, "trips"), _table(spark, folder, "fares"),
                                   _table(spark, folder, "licenses"), fresh_folder(spark, "reports"))


# -- learned models ---------------------------------------------------------------

def fare_prediction(spark, folder):
    """Predict the metered fare of November and December rides from distance, time and when."""
    return models.fare_prediction(trip_fares(spark, folder), _stored_folder(spark, folder, "model_fare"))


def tip_amount_prediction(spark, folder):
    """Predict the tip of November and December card payments from the fare and the ride."""
    return models.tip_amount_prediction(trip_fares(spark, folder), _stored_folder(spark, folder, "model_tip"))


def trip_duration_prediction(spark, folder):
    """Predict the metered duration of November and December rides from distance, place and time."""
    return models.trip_duration_prediction(_table(spark, folder, "trips"), _stored_folder(spark, folder, "model_duration"))


def pickup_location_clusters(spark, folder):
    """Cluster recorded pickups inside the service area into ``k`` hot spots; assign each ride."""
    return models.pickup_location_clusters(_table(spark, folder, "trips"), _stored_folder(spark, folder, "model_hot_spots"))


def fare_outlier_scores(spark, folder):
    """A robust z-score of every joined trip's fare within its peer group."""
    rides = trip_fares(spark, folder).select(*outliers.COLUMNS)
    return outliers.fare_outlier_scores(stage_table(rides, fresh_folder(spark, "scored_rides")))


def hourly_demand_forecast(spark, folder):
    """Seasonal forecast: each future hour gets the mean pickups of the same weekday-hour"""
    return forecast.hourly_demand_forecast(_table(spark, folder, "trips"))


# -- further audits ---------------------------------------------------------------

def invalid_rate_codes(spark, folder):
    """Rides per rate code that is missing or outside the tariffs in use, and how many taxis keyed it."""
    return quality.invalid_rate_codes(_table(spark, folder, "trips"))


def surcharge_rule_mismatch(spark, folder):
    """Payments whose recorded surcharge differs from the tariff for their pickup time."""
    return quality.surcharge_rule_mismatch(_table(spark, folder, "fares"))


def suspended_medallion_trips(spark, folder):
    """Taxis whose newest licence version is suspended, with their rides in the ride records."""
    return licensing.suspended_medallion_trips(_table(spark, folder, "trips"), _table(spark, folder, "licenses"))


# -- records matched by time -------------------------------------------------------

def fares_with_license_in_force(spark, folder):
    """Store each payment with the licence version in force at its pickup, for revenue reports; return it."""
    matched = timelines.fares_with_license_in_force(_table(spark, folder, "fares"), _table(spark, folder, "licenses"))
    return _keep(spark, folder, "fares_in_force", PAYMENTS_AND_LICENSES, matched)


def recover_unmatched_payments(spark, folder):
    """Unmatched rides and payments whose pickup times or vendors differ only slightly."""
    return timelines.recover_unmatched_payments(_table(spark, folder, "trips"), _table(spark, folder, "fares"))


def fleet_occupancy_by_hour(spark, folder):
    """Per clock hour: how many taxis carried passengers, and for how many seconds in all."""
    return timelines.fleet_occupancy_by_hour(_table(spark, folder, "trips"))


def shared_ride_partners(spark, folder):
    """For each ride, the ride of another taxi that it could best have been shared with."""
    return sharing.shared_ride_partners(_table(spark, folder, "trips"))


def trusted_rides(spark, folder):
    """Store the cleaned ride table, every ride once with its payment, and return it."""
    return _keep(spark, folder, "trusted_rides", RIDES_AND_PAYMENTS,
                 trusted.trusted_rides(*[_table(spark, folder, name) for name in RIDES_AND_PAYMENTS]))


# -- movement and change -------------------------------------------------------------

def taxi_drift_by_cell(spark, folder):
    """Per grid cell: pickups, dropoffs and where rides lead taxis in the long run."""
    return routes.taxi_drift_by_cell(_table(spark, folder, "trips"))


def quickest_way_between_cells(spark, folder):
    """Travel times between cells with few rides, by chaining well-travelled stretches."""
    return routes.quickest_way_between_cells(_table(spark, folder, "trips"))


def common_shift_routes(spark, folder):
    """Zones in which drivers pick up one ride after another, in many shifts alike."""
    return shift_routes.common_shift_routes(_table(spark, folder, "trips"))


def tariff_changes(spark, folder):
    """Periods of one fare per mile for each rate code."""
    return changes.tariff_changes(trip_fares(spark, folder))


def driver_retention(spark, folder):
    """For each month, how many of its drivers still drive in each later month."""
    return changes.driver_retention(_table(spark, folder, "trips"))
