"""The two joins every report reads: rides with payments, payments with licences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens import schemas
from ridelens.operators.joins import join_composite, join_dimension


def join_trip_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner join of rides and payments on the trip key, in ``trip_fares`` column order.

    Both inputs are fact tables of about equal size, so the join shuffles both
    on the four key columns; the key is close to unique, so no partition is
    hot even when one taxi holds a large share of the rides.  Repeated keys
    multiply, as an inner join does.  The result is unordered; see
    :func:`ordered`.
    """
    return join_composite(trips, fares, schemas.TRIP_KEY).select(*schemas.TRIP_FARE_COLUMNS)


def join_fare_licenses(fares: DataFrame, licenses: DataFrame) -> DataFrame:
    """Inner join of payments and licence records on medallion.

    A medallion with several licence rows multiplies its payments.  Every comma
    in the holder's name becomes one space; nothing else changes.
    """
    lic = licenses.withColumn("name", F.translate("name", ",", " "))
    return join_dimension(fares, lic, "medallion").select(*schemas.FARE_LICENSE_COLUMNS)


def ordered(joined: DataFrame) -> DataFrame:
    """Order a joined table by medallion, hack licence and pickup time.

    The sort key is composite, so range partitioning splits one busy taxi's
    rows across tasks by driver and time.
    """
    return joined.orderBy(*schemas.JOIN_ORDER)


# Reference SQL (DuckDB) for the joined tables, used as a common table expression.
TRIP_FARES_CTE = """
WITH trip_fares AS (
  SELECT t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime, t.rate_code,
         t.store_and_fwd_flag, t.dropoff_datetime, t.passenger_count, t.trip_time_in_secs,
         t.trip_distance, t.pickup_longitude, t.pickup_latitude, t.dropoff_longitude,
         t.dropoff_latitude, f.payment_type, f.fare_amount, f.surcharge, f.mta_tax,
         f.tip_amount, f.tolls_amount, f.total_amount
  FROM trips t JOIN fares f
    ON t.medallion = f.medallion AND t.hack_license = f.hack_license
   AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime)
"""

FARE_LICENSES_CTE = """
WITH fare_licenses AS (
  SELECT f.medallion, f.hack_license, f.vendor_id, f.pickup_datetime, f.payment_type,
         f.fare_amount, f.surcharge, f.mta_tax, f.tip_amount, f.tolls_amount, f.total_amount,
         replace(l.name, ',', ' ') AS name, l.type, l.current_status, l.dmv_license_plate,
         l.vehicle_vin_number, l.vehicle_type, l.model_year, l.medallion_type, l.agent_number,
         l.agent_name, l.agent_telephone_number, l.agent_website, l.agent_address,
         l.last_updated_date, l.last_updated_time
  FROM fares f JOIN licenses l ON f.medallion = l.medallion)
"""

JOIN_TRIP_FARES_SQL = TRIP_FARES_CTE + """
SELECT * FROM trip_fares ORDER BY medallion, hack_license, pickup_datetime
"""

JOIN_FARE_LICENSES_SQL = FARE_LICENSES_CTE + """
SELECT * FROM fare_licenses ORDER BY medallion, hack_license, pickup_datetime
"""
