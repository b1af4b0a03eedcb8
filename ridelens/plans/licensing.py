"""The licence register: current snapshot, fleet make-up, agent spellings and merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens import schemas
from ridelens.functions.text import canonical_name
from ridelens.sources.sinks import latest_version, publish

LICENSE_COLS = [n for n, _ in schemas.LICENSE_COLUMNS]
VERSION = ["last_updated_date", "last_updated_time"]


def latest_per_medallion(licenses: DataFrame) -> DataFrame:
    """The most recently updated licence row of each medallion.

    Versions compare as (date, time) text, whose ISO forms sort in time order.
    The pick is a ``max`` over a struct that leads with the version, so it is
    one hash aggregation with partial results per task: a medallion with many
    versions never gathers them in one place, and a tie between different rows
    on the newest version is broken by the remaining columns, deterministically.
    """
    rest = [c for c in LICENSE_COLS if c not in VERSION and c != "medallion"]
    newest = F.max(F.struct(*[F.col(c) for c in VERSION + rest])).alias("v")
    return licenses.groupBy("medallion").agg(newest).select(
        "medallion", *[F.col(f"v.{c}").alias(c) for c in LICENSE_COLS if c != "medallion"]
    ).select(*LICENSE_COLS)


def license_fleet_summary(licenses: DataFrame) -> DataFrame:
    """Licensed taxis per (vehicle type, model year); a taxi counts in each of its combinations."""
    return (licenses.groupBy("vehicle_type", "model_year")
            .agg(F.countDistinct("medallion").alias("num_medallions")))


def agent_name_variants(licenses: DataFrame) -> DataFrame:
    """Agent names stored in several spellings that differ only in case or spacing."""
    return (licenses.where(F.col("agent_name").isNotNull())
            .groupBy(canonical_name("agent_name").alias("canonical_name"))
            .agg(F.countDistinct("agent_name").alias("num_spellings"), F.count(F.lit(1)).alias("num_rows"))
            .where(F.col("num_spellings") >= 2))


def merge_license_records(register: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered licence rows into the register, keeping the newest version per medallion.

    Rows without a medallion or version are left out.  Taking the newest is
    idempotent, so merging the same delivery twice changes nothing.
    """
    usable = F.col("medallion").isNotNull() & F.col("last_updated_date").isNotNull() \
        & F.col("last_updated_time").isNotNull()
    both = register.select(*LICENSE_COLS).unionByName(delivered.select(*LICENSE_COLS)).where(usable)
    return latest_per_medallion(both)


LICENSE_FLEET_SUMMARY_SQL = """
SELECT vehicle_type, model_year, count(DISTINCT medallion) AS num_medallions
FROM licenses GROUP BY 1, 2
"""

def suspended_medallion_trips(trips: DataFrame, licenses: DataFrame) -> DataFrame:
    """Taxis whose newest licence version is suspended, with their rides in the ride records.

    Rides are first reduced to one row per taxi (partial counts per task), so
    the join with the suspended taxis is between two tables of at most one row
    per taxi.
    """
    suspended = latest_per_medallion(licenses).where(F.col("current_status") == "SUS").select(
        "medallion", "last_updated_date", "last_updated_time")
    per_taxi = trips.groupBy("medallion").agg(F.count(F.lit(1)).alias("num_trips"),
                                              F.min("pickup_datetime").alias("first_pickup"),
                                              F.max("pickup_datetime").alias("last_pickup"))
    return suspended.join(per_taxi, "medallion").select(
        "medallion", "last_updated_date", "last_updated_time", "num_trips", "first_pickup", "last_pickup")


SUSPENDED_MEDALLION_TRIPS_SQL = """
WITH newest AS (
  SELECT medallion, max(last_updated_date || ' ' || last_updated_time) AS version FROM licenses GROUP BY 1),
  latest AS (
    SELECT l.medallion, l.last_updated_date, l.last_updated_time,
           min(CASE WHEN l.current_status = 'SUS' THEN 1 ELSE 0 END) AS all_suspended
    FROM licenses l JOIN newest n
      ON l.medallion = n.medallion AND l.last_updated_date || ' ' || l.last_updated_time = n.version
    GROUP BY 1, 2, 3)
SELECT s.medallion, s.last_updated_date, s.last_updated_time, count(*) AS num_trips,
       min(t.pickup_datetime) AS first_pickup, max(t.pickup_datetime) AS last_pickup
FROM latest s JOIN trips t ON t.medallion = s.medallion
WHERE s.all_suspended = 1
GROUP BY 1, 2, 3
"""

AGENT_NAME_VARIANTS_SQL = r"""
SELECT upper(trim(regexp_replace(agent_name, '\s+', ' ', 'g'))) AS canonical_name,
       count(DISTINCT agent_name) AS num_spellings, count(*) AS num_rows
FROM licenses WHERE agent_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT agent_name) >= 2
"""


def upsert_register(spark, register_path: str, delivered: DataFrame) -> DataFrame:
    """Merge delivered licence rows into the register stored at ``register_path``.

    The register is a folder of numbered versions, of which the highest holds.
    A merge writes a new one beside it and gives it its number by one rename,
    so whenever a run stops, readers find a complete register.  Older versions
    stay as its history.  Merging keeps the newest record per medallion, so
    rerunning with the same delivery gives the same rows.  A missing register
    starts empty.
    """
    version = latest_version(spark, register_path)
    current = read_register(spark, register_path) if version else spark.createDataFrame([], schemas.LICENSES)
    staged = f"{register_path.rstrip('/')}/_next-{uuid.uuid4().hex}"
    merge_license_records(current, delivered).write.parquet(staged)
    publish(spark, staged, f"{register_path.rstrip('/')}/v{version + 1}")
    return read_register(spark, register_path)


def read_register(spark, register_path: str) -> DataFrame:
    """The register as it stands now."""
    path = f"{register_path.rstrip('/')}/v{latest_version(spark, register_path)}"
    return spark.read.parquet(path).select(*LICENSE_COLS)
