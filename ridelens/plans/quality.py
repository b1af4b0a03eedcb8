"""Data-quality audits of the raw ride and payment records.

Faults the joins would hide (unmatched and repeated keys), contradictions
inside a record (times, totals, speeds, positions) and a per-day scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens import schemas
from ridelens.functions import geo
from ridelens.functions.money import TOTAL_CENTS, cents, sum_cents, sum_of_parts
from ridelens.functions.time import calendar_date, hour_of_day, iso_weekday, seconds_between
from ridelens.operators.joins import without_match
from ridelens.plans.enrich import TRIP_FARES_CTE

TRIP_COLS = [n for n, _ in schemas.TRIP_COLUMNS]
FARE_COLS = [n for n, _ in schemas.FARE_COLUMNS]


def _rows_per_key(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*schemas.TRIP_KEY).agg(F.count(F.lit(1)).alias(name))


def unmatched_trips(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Trip keys of rides with no payment record; the inner join drops them silently.

    A key with a null part never matches and is listed (nulls group as one).
    """
    return without_match(_rows_per_key(trips, "trip_rows"), fares, schemas.TRIP_KEY)


def unmatched_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Trip keys of payment records with no ride record."""
    return without_match(_rows_per_key(fares, "fare_rows"), trips, schemas.TRIP_KEY)


def whole_row_counts(df: DataFrame, by=schemas.TRIP_KEY) -> DataFrame:
    """Distinct whole rows with how often each occurs (nulls equal to nulls).

    The rows are first hash-partitioned on ``by`` (a subset of the columns), so
    a later grouping or join on ``by`` reuses this partitioning instead of
    shuffling again.
    """
    return df.repartition(*by).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated_trip_keys(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Trip keys held by two or more rows of the rides or of the payments.

    ``distinct_rows`` of 1 means the rows are exact repeats of one record.
    """
    def per_table(df, label):
        return (whole_row_counts(df).groupBy(*schemas.TRIP_KEY)
                .agg(F.sum("copies").alias("num_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("num_rows") > 1)
                .select(F.lit(label).alias("source_table"), *schemas.TRIP_KEY, "num_rows", "distinct_rows"))
    return per_table(trips, "trips").unionByName(per_table(fares, "fares"))


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct whole ride record; rows differing in any column all stay."""
    return trips.dropDuplicates()


def trip_time_anomalies(trips: DataFrame) -> DataFrame:
    """Rides whose dropoff precedes pickup, or whose clock time and meter time differ by over 60 s."""
    elapsed = seconds_between("pickup_datetime", "dropoff_datetime")
    reason = (F.when(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit("dropoff_before_pickup"))
              .when(F.col("trip_time_in_secs").isNotNull()
                    & (F.abs(elapsed - F.col("trip_time_in_secs")) > 60), F.lit("duration_mismatch")))
    return (trips.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
            .select("medallion", "hack_license", "vendor_id", "pickup_datetime", "dropoff_datetime",
                    "trip_time_in_secs", elapsed.alias("elapsed_secs"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def total_amount_mismatch(fares: DataFrame) -> DataFrame:
    """Payments whose charged total differs from fare + surcharge + tax + tip + tolls, in exact cents."""
    expected = sum_of_parts("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount")
    out = fares.where(F.col("total_amount").isNotNull()).select(
        *schemas.TRIP_KEY,
        cents("total_amount").cast(TOTAL_CENTS).alias("total_amount"),
        expected.cast(TOTAL_CENTS).alias("expected_total"))
    return (out.where(F.col("expected_total").isNotNull()
                      & (F.col("total_amount") != F.col("expected_total")))
            .withColumn("difference", (F.col("total_amount") - F.col("expected_total")).cast(TOTAL_CENTS)))


def implausible_speed(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Rides whose distance over metered time means an average above ``max_mph``."""
    mph = F.col("trip_distance") * 3600 / F.col("trip_time_in_secs")
    return (trips.where((F.col("trip_time_in_secs") > 0) & F.col("trip_distance").isNotNull())
            .select("medallion", "hack_license", "pickup_datetime", "trip_distance", "trip_time_in_secs",
                    mph.alias("mph"))
            .where(F.col("mph") > max_mph))


def passenger_count_out_of_range(trips: DataFrame, low: int = 1, high: int = 6) -> DataFrame:
    """Rides per passenger count that is missing or outside ``low``..``high``."""
    pc = F.col("passenger_count")
    return (trips.where(pc.isNull() | (pc < low) | (pc > high))
            .groupBy("passenger_count").agg(F.count(F.lit(1)).alias("num_trips")))


# Rate codes in use: 1 standard, 2 airport flat, 3 to 6 other tariffs.
VALID_RATE_CODES = (1, 6)


def invalid_rate_codes(trips: DataFrame, valid=VALID_RATE_CODES) -> DataFrame:
    """Rides per rate code that is missing or outside the tariffs in use, and how many taxis keyed it."""
    rc = F.col("rate_code")
    return (trips.where(rc.isNull() | (rc < valid[0]) | (rc > valid[1]))
            .groupBy("rate_code").agg(F.count(F.lit(1)).alias("num_trips"),
                                      F.countDistinct("medallion").alias("num_medallions")))


# Surcharge tariff by pickup time: a night extra from 20:00 to 06:00 and a
# rush-hour extra on weekdays from 16:00 to 20:00, otherwise none.
NIGHT_SURCHARGE, NIGHT_FROM_HOUR, NIGHT_TO_HOUR = "0.50", 20, 6
RUSH_SURCHARGE, RUSH_FROM_HOUR, RUSH_TO_HOUR = "1.00", 16, 20


def expected_surcharge() -> F.Column:
    """The surcharge the tariff sets for a payment's pickup time, as exact cents."""
    hour, weekday = hour_of_day("pickup_datetime"), iso_weekday("pickup_datetime")
    return (F.when((hour >= NIGHT_FROM_HOUR) | (hour < NIGHT_TO_HOUR), F.lit(NIGHT_SURCHARGE))
            .when((weekday <= 5) & (hour >= RUSH_FROM_HOUR) & (hour < RUSH_TO_HOUR), F.lit(RUSH_SURCHARGE))
            .otherwise(F.lit("0.00")).cast(TOTAL_CENTS))


def surcharge_rule_mismatch(fares: DataFrame) -> DataFrame:
    """Payments whose recorded surcharge differs from the tariff for their pickup time."""
    return (fares.where(F.col("surcharge").isNotNull())
            .select(*schemas.TRIP_KEY, "payment_type", cents("surcharge").cast(TOTAL_CENTS).alias("surcharge"),
                    expected_surcharge().alias("expected_surcharge"))
            .where(F.col("surcharge") != F.col("expected_surcharge")))


def _outside_area() -> F.Column:
    ends = [("pickup_longitude", "pickup_latitude"), ("dropoff_longitude", "dropoff_latitude")]
    checks = [geo.recorded(lon, lat) & ~geo.inside_area(lon, lat) for lon, lat in ends]
    return checks[0] | checks[1]


def coordinates_out_of_area(trips: DataFrame) -> DataFrame:
    """Per taxi: rides, and rides with a recorded end outside the service area."""
    return trips.groupBy("medallion").agg(F.count(F.lit(1)).alias("total_trips"),
                                          F.count_if(_outside_area()).alias("outside_trips"))


def medallions_without_license(trips: DataFrame, licenses: DataFrame) -> DataFrame:
    """Taxis seen in rides with no licence record, and how many rides each has."""
    per_taxi = trips.groupBy("medallion").agg(F.count(F.lit(1)).alias("num_trips"))
    return without_match(per_taxi, licenses.select("medallion").distinct(), ["medallion"])


def daily_quality_scorecard(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Per pickup date: rides and counts of the main faults.

    Rides are first reduced to distinct whole rows with their copy counts,
    partitioned on the trip key; the lookup of payment keys then joins on
    that same partitioning, and one more grouping by date finishes the job.
    """
    rows = whole_row_counts(trips)
    fare_keys = fares.select(*schemas.TRIP_KEY).distinct().withColumn("has_fare", F.lit(True))
    flagged = rows.join(fare_keys, on=schemas.TRIP_KEY, how="left")

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))).cast("bigint")

    return (flagged.groupBy(calendar_date("pickup_datetime").alias("date"))
            .agg(F.sum("copies").cast("bigint").alias("trips"),
                 copies_where(geo.all_zero()).alias("zero_gps"),
                 copies_where(F.col("vendor_id").isNull()).alias("null_vendor"),
                 copies_where(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("dropoff_before_pickup"),
                 copies_where(F.col("has_fare").isNull()).alias("no_fare"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("extra_copies")))


def zero_distance_charged(trip_fares: DataFrame) -> DataFrame:
    """Per taxi: joined trips of zero distance that still charged a positive fare."""
    return (trip_fares.where((F.col("trip_distance") == 0) & (cents("fare_amount") > 0))
            .groupBy("medallion")
            .agg(F.count(F.lit(1)).alias("num_trips"), sum_cents("fare_amount").alias("total_fare")))


_KEY_EQ = ("a.medallion = b.medallion AND a.hack_license = b.hack_license "
           "AND a.vendor_id = b.vendor_id AND a.pickup_datetime = b.pickup_datetime")

UNMATCHED_TRIPS_SQL = f"""
SELECT medallion, hack_license, vendor_id, pickup_datetime, trip_rows FROM (
  SELECT medallion, hack_license, vendor_id, pickup_datetime, count(*) AS trip_rows
  FROM trips GROUP BY ALL) a
WHERE NOT EXISTS (SELECT 1 FROM fares b WHERE {_KEY_EQ})
"""

UNMATCHED_FARES_SQL = f"""
SELECT medallion, hack_license, vendor_id, pickup_datetime, fare_rows FROM (
  SELECT medallion, hack_license, vendor_id, pickup_datetime, count(*) AS fare_rows
  FROM fares GROUP BY ALL) a
WHERE NOT EXISTS (SELECT 1 FROM trips b WHERE {_KEY_EQ})
"""

REPEATED_TRIP_KEYS_SQL = """
SELECT 'trips' AS source_table, medallion, hack_license, vendor_id, pickup_datetime,
       CAST(sum(copies) AS BIGINT) AS num_rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM trips GROUP BY ALL) w
GROUP BY medallion, hack_license, vendor_id, pickup_datetime HAVING sum(copies) > 1
UNION ALL
SELECT 'fares', medallion, hack_license, vendor_id, pickup_datetime, CAST(sum(copies) AS BIGINT), count(*)
FROM (SELECT *, count(*) AS copies FROM fares GROUP BY ALL) w
GROUP BY medallion, hack_license, vendor_id, pickup_datetime HAVING sum(copies) > 1
"""

DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

NEGATIVE_FARES_SQL = "SELECT * FROM fares WHERE CAST(fare_amount AS DECIMAL(18,2)) < 0"

TRIP_TIME_ANOMALIES_SQL = """
SELECT medallion, hack_license, vendor_id, pickup_datetime, dropoff_datetime, trip_time_in_secs,
       CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) AS elapsed_secs,
       CASE WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
            ELSE 'duration_mismatch' END AS reason
FROM trips
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND (dropoff_datetime < pickup_datetime
       OR (trip_time_in_secs IS NOT NULL
           AND abs(CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) - trip_time_in_secs) > 60))
"""

TOTAL_AMOUNT_MISMATCH_SQL = """
WITH c AS (
  SELECT medallion, hack_license, vendor_id, pickup_datetime,
         CAST(CAST(total_amount AS DECIMAL(18,2)) AS DECIMAL(20,2)) AS total_amount,
         CAST(CAST(fare_amount AS DECIMAL(18,2)) + CAST(surcharge AS DECIMAL(18,2))
              + CAST(mta_tax AS DECIMAL(18,2)) + CAST(tip_amount AS DECIMAL(18,2))
              + CAST(tolls_amount AS DECIMAL(18,2)) AS DECIMAL(20,2)) AS expected_total
  FROM fares
  WHERE fare_amount IS NOT NULL AND surcharge IS NOT NULL AND mta_tax IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL)
SELECT *, CAST(total_amount - expected_total AS DECIMAL(20,2)) AS difference
FROM c WHERE total_amount <> expected_total
"""

IMPLAUSIBLE_SPEED_SQL = """
SELECT medallion, hack_license, pickup_datetime, trip_distance, trip_time_in_secs,
       trip_distance * 3600 / trip_time_in_secs AS mph
FROM trips
WHERE trip_time_in_secs > 0 AND trip_distance IS NOT NULL
  AND trip_distance * 3600 / trip_time_in_secs > 100
"""

PASSENGER_COUNT_OUT_OF_RANGE_SQL = """
SELECT passenger_count, count(*) AS num_trips FROM trips
WHERE passenger_count IS NULL OR passenger_count < 1 OR passenger_count > 6
GROUP BY passenger_count
"""

SURCHARGE_RULE_MISMATCH_SQL = """
WITH e AS (
  SELECT medallion, hack_license, vendor_id, pickup_datetime, payment_type,
         CAST(CAST(surcharge AS DECIMAL(18,2)) AS DECIMAL(20,2)) AS surcharge,
         CAST(CASE WHEN hour(pickup_datetime) >= 20 OR hour(pickup_datetime) < 6 THEN 0.50
                   WHEN isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) >= 16 AND hour(pickup_datetime) < 20
                   THEN 1.00 ELSE 0.00 END AS DECIMAL(20,2)) AS expected_surcharge
  FROM fares WHERE surcharge IS NOT NULL)
SELECT * FROM e WHERE surcharge <> expected_surcharge
"""

INVALID_RATE_CODES_SQL = """
SELECT rate_code, count(*) AS num_trips, count(DISTINCT medallion) AS num_medallions FROM trips
WHERE rate_code IS NULL OR rate_code < 1 OR rate_code > 6 GROUP BY rate_code
"""

_OUT = """((pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
            AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)
            AND NOT (pickup_longitude BETWEEN CAST(-74.30 AS DOUBLE) AND CAST(-73.65 AS DOUBLE)
                     AND pickup_latitude BETWEEN CAST(40.45 AS DOUBLE) AND CAST(40.95 AS DOUBLE)))
        OR (dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
            AND NOT (dropoff_longitude = 0 AND dropoff_latitude = 0)
            AND NOT (dropoff_longitude BETWEEN CAST(-74.30 AS DOUBLE) AND CAST(-73.65 AS DOUBLE)
                     AND dropoff_latitude BETWEEN CAST(40.45 AS DOUBLE) AND CAST(40.95 AS DOUBLE))))"""

COORDINATES_OUT_OF_AREA_SQL = f"""
SELECT medallion, count(*) AS total_trips, CAST(count(*) FILTER (WHERE {_OUT}) AS BIGINT) AS outside_trips
FROM trips GROUP BY medallion
"""

MEDALLIONS_WITHOUT_LICENSE_SQL = """
SELECT medallion, count(*) AS num_trips FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM licenses l WHERE l.medallion = t.medallion)
GROUP BY medallion
"""

DAILY_QUALITY_SCORECARD_SQL = """
WITH w AS (SELECT *, count(*) AS copies FROM trips GROUP BY ALL),
     k AS (SELECT DISTINCT medallion, hack_license, vendor_id, pickup_datetime FROM fares),
     j AS (SELECT w.*, k.medallion IS NOT NULL AS has_fare FROM w LEFT JOIN k
             ON w.medallion = k.medallion AND w.hack_license = k.hack_license
            AND w.vendor_id = k.vendor_id AND w.pickup_datetime = k.pickup_datetime)
SELECT CAST(pickup_datetime AS DATE) AS date,
       CAST(sum(copies) AS BIGINT) AS trips,
       CAST(sum(CASE WHEN pickup_longitude = 0 AND pickup_latitude = 0 AND dropoff_longitude = 0
                      AND dropoff_latitude = 0 THEN copies ELSE 0 END) AS BIGINT) AS zero_gps,
       CAST(sum(CASE WHEN vendor_id IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_vendor,
       CAST(sum(CASE WHEN dropoff_datetime < pickup_datetime THEN copies ELSE 0 END) AS BIGINT)
         AS dropoff_before_pickup,
       CAST(sum(CASE WHEN NOT has_fare THEN copies ELSE 0 END) AS BIGINT) AS no_fare,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM j GROUP BY 1
"""

ZERO_DISTANCE_CHARGED_SQL = TRIP_FARES_CTE + """
SELECT medallion, count(*) AS num_trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS total_fare
FROM trip_fares WHERE trip_distance = 0 AND CAST(fare_amount AS DECIMAL(18,2)) > 0
GROUP BY medallion
"""
