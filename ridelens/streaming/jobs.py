"""Streaming versions of the ingestion, join, revenue and audit jobs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelens import schemas
from ridelens.functions.money import TOTAL_CENTS, cents, sum_cents, sum_of_parts
from ridelens.functions.time import calendar_date, event_time, wall_clock
from ridelens.operators.joins import join_null_safe
from ridelens.sources import landing
from ridelens.sources.sinks import exists

# Records may arrive this long after records with later pickups.
LATENESS = "31 days"
# Hourly pickup counts close this long after the hour ends.
HOUR_ALLOWANCE = "2 hours"

EVENT = "_event_time"


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream; ``file_glob`` keeps only matching file names."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _with_event_time(df: DataFrame, lateness: str) -> DataFrame:
    return df.withColumn(EVENT, event_time("pickup_datetime")).withWatermark(EVENT, lateness)


def _start(df: DataFrame, checkpoint: str, available_now: bool, output: str | None = None,
           mode: str = "append", batch_writer=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if batch_writer is not None:
        return writer.foreachBatch(batch_writer).start()
    return writer.format("parquet").start(output)


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def start_batches(changes: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the rows that each micro-batch changes to a folder named after it, which a replay overwrites."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    return _start(changes, checkpoint, available_now, mode="update", batch_writer=write_batch)


# -- delivered trip lines -----------------------------------------------------------

def trip_lines_ingest(lines: DataFrame, output: str, quarantine: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse delivered ride lines as they arrive into a typed table and a quarantine table.

    Each micro-batch writes its typed rows and its bad lines to folders named
    after the batch id, overwriting them, so a replayed batch never doubles
    rows and a restart continues from the checkpoint without losing lines.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("source") == "trips").persist()
        try:
            landing.parse_source(lines, "trips").write.mode("overwrite").parquet(_batch_folder(output, batch_id))
            landing.bad_lines(lines).write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        finally:
            lines.unpersist()

    return _start(lines, checkpoint, available_now, batch_writer=write_batch)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything written by a per-batch sink, without the batch id (empty if no batch ran)."""
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


# -- trips joined to fares as both arrive ----------------------------------------------

def trip_fares_join(trips: DataFrame, fares: DataFrame, output: str, checkpoint: str,
                    lateness: str = LATENESS, available_now: bool = True) -> StreamingQuery:
    """Inner join of arriving rides and payments on the trip key.

    Both sides keep their records in state until the watermark, ``lateness``
    behind the latest pickup seen, passes their pickup time; the pickup time is
    part of the key, so state is evicted per key and stays bounded by the
    lateness window.  That window holds about a month of records, so run it
    with the RocksDB state store (``ridelens.session.RECOMMENDED_CONF``), which
    keeps state on executor disk rather than on the heap.  Null key parts
    never match.
    """
    t = _with_event_time(trips, lateness)
    f = _with_event_time(fares, lateness)
    joined = t.join(f, on=schemas.TRIP_KEY + [EVENT], how="inner").select(*schemas.TRIP_FARE_COLUMNS)
    return _start(joined, checkpoint, available_now, output=output)


# -- daily revenue kept up to date ------------------------------------------------------

def daily_revenue_updates(trip_fares: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per pickup date, revenue and tolls updated as joined trips arrive, however late.

    State is one row per calendar date and is never dropped, so no watermark
    is needed and files may hold any mix of dates.  After each batch the dates
    it changed are written to a folder named after the batch id;
    :func:`latest_daily_revenue` reads the newest value of every date.
    """
    by_day = (trip_fares.groupBy(calendar_date("pickup_datetime").alias("date"))
              .agg(F.sum(sum_of_parts("fare_amount", "surcharge", "tip_amount")).cast(TOTAL_CENTS)
                   .alias("total_revenue"),
                   sum_cents("tolls_amount").alias("total_tolls")))
    return start_batches(by_day, output, checkpoint, available_now)


DAILY_UPDATE = T.StructType([T.StructField("date", T.DateType()), T.StructField("total_revenue", TOTAL_CENTS),
                             T.StructField("total_tolls", TOTAL_CENTS), T.StructField("batch_id", T.LongType())])

INGESTED_TRIPS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
                              + schemas.TRIPS.fields)

QUARANTINE = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("source", T.StringType()),
                           T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())])


def latest_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The newest written value of each date."""
    updates = read_batches(spark, output, DAILY_UPDATE)
    newest = F.max_by(F.struct("total_revenue", "total_tolls"), "batch_id").alias("v")
    return (updates.groupBy("date").agg(newest)
            .select("date", "v.total_revenue", "v.total_tolls"))


# -- repeated rides removed as they arrive ------------------------------------------------

def dedupe_trips(trips: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each whole ride record once, the first time it arrives, however late.

    A batch's distinct rows are held against what earlier batches wrote for
    the same pickup dates, so there is no state to expire.  Output lies in one
    folder per batch, partitioned by pickup date; a replayed batch overwrites
    its own folder and ignores what that held.  :func:`read_batches` reads it.
    """
    cols = [n for n, _ in schemas.TRIP_COLUMNS]
    spark = trips.sparkSession
    written = T.StructType(schemas.TRIPS.fields + [T.StructField("batch_id", T.LongType()),
                                                   T.StructField("pickup_date", T.DateType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*cols).distinct().withColumn("pickup_date", calendar_date("pickup_datetime"))
        if batch_id and exists(spark, output):
            # at most one value per calendar date; they select the folders to read
            dates = [r[0] for r in batch.select(calendar_date("pickup_datetime")).distinct().collect()]
            same_date = F.col("pickup_date").isin([d for d in dates if d is not None])
            if None in dates:
                same_date |= F.col("pickup_date").isNull()
            before = spark.read.schema(written).parquet(output).where((F.col("batch_id") < batch_id) & same_date)
            fresh = join_null_safe(fresh, before.select(*cols), cols, "left_anti")
        fresh.hint("rebalance", "pickup_date").write.mode("overwrite").partitionBy("pickup_date").parquet(_batch_folder(output, batch_id))

    return _start(trips, checkpoint, available_now, batch_writer=write_batch)


# -- alerts -----------------------------------------------------------------------------

def negative_fare_alerts(fares: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append every arriving payment with a negative fare, unchanged, to the alert table."""
    alerts = fares.where(cents("fare_amount") < 0)
    return _start(alerts, checkpoint, available_now, output=output)


def hourly_pickups(trips: DataFrame, output: str, checkpoint: str, allowance: str = HOUR_ALLOWANCE,
                   available_now: bool = True) -> StreamingQuery:
    """Pickups per clock hour, each hour written once it closes.

    An hour closes when the watermark, ``allowance`` behind the latest pickup
    seen, passes its end; records for a closed hour are dropped as late.
    """
    counts = (_with_event_time(trips, allowance).groupBy(F.window(EVENT, "1 hour"))
              .agg(F.count(F.lit(1)).alias("num_pickups"))
              .select(wall_clock(F.col("window.start")).alias("hour_start"),
                      wall_clock(F.col("window.end")).alias("hour_end"), "num_pickups"))
    return _start(counts, checkpoint, available_now, output=output)


# Reference SQL (DuckDB) for the hours a run over one batch of rides closes.
CLOSED_HOURLY_PICKUPS_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS hour_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS hour_end, count(*) AS num_pickups
FROM trips GROUP BY 1, 2
HAVING date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR
       <= (SELECT max(pickup_datetime) FROM trips) - INTERVAL 2 HOUR
"""
