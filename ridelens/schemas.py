"""Typed schemas of the input and joined tables, and the keys that tie them."""

from pyspark.sql import types as T

# A ride and its payment share this key; a null part never matches.
TRIP_KEY = ["medallion", "hack_license", "vendor_id", "pickup_datetime"]

# Order of the joined outputs.
JOIN_ORDER = ["medallion", "hack_license", "pickup_datetime"]

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(pairs):
    return T.StructType([T.StructField(name, kind, True) for name, kind in pairs])


TRIP_COLUMNS = [
    ("medallion", S), ("hack_license", S), ("vendor_id", S), ("rate_code", I),
    ("store_and_fwd_flag", S), ("pickup_datetime", TS), ("dropoff_datetime", TS),
    ("passenger_count", I), ("trip_time_in_secs", I), ("trip_distance", D),
    ("pickup_longitude", D), ("pickup_latitude", D), ("dropoff_longitude", D),
    ("dropoff_latitude", D),
]

FARE_COLUMNS = [
    ("medallion", S), ("hack_license", S), ("vendor_id", S), ("pickup_datetime", TS),
    ("payment_type", S), ("fare_amount", D), ("surcharge", D), ("mta_tax", D),
    ("tip_amount", D), ("tolls_amount", D), ("total_amount", D),
]

LICENSE_COLUMNS = [
    ("medallion", S), ("name", S), ("type", S), ("current_status", S),
    ("dmv_license_plate", S), ("vehicle_vin_number", S), ("vehicle_type", S),
    ("model_year", I), ("medallion_type", S), ("agent_number", S), ("agent_name", S),
    ("agent_telephone_number", S), ("agent_website", S), ("agent_address", S),
    ("last_updated_date", S), ("last_updated_time", S),
]

LANDING_COLUMNS = [
    ("line_id", L), ("source", S), ("file_name", S), ("line_no", L), ("line", S),
    ("received_at", TS),
]

METER_COLUMNS = [
    ("message_id", L), ("medallion", S), ("hack_license", S), ("pickup_datetime", TS), ("dropoff_datetime", TS),
    ("arrived_at", TS),
]

TRIPS = _struct(TRIP_COLUMNS)
METER_FEED = _struct(METER_COLUMNS)
FARES = _struct(FARE_COLUMNS)
LICENSES = _struct(LICENSE_COLUMNS)
LANDING_LINES = _struct(LANDING_COLUMNS)

SCHEMAS = {"trips": TRIPS, "fares": FARES, "licenses": LICENSES, "landing_lines": LANDING_LINES}

# trip_fares: the key, the other trip columns, then the payment columns.
TRIP_FARE_COLUMNS = (
    TRIP_KEY
    + [n for n, _ in TRIP_COLUMNS if n not in TRIP_KEY]
    + [n for n, _ in FARE_COLUMNS if n not in TRIP_KEY]
)
# fare_licenses: every payment column, then the licence columns after medallion.
FARE_LICENSE_COLUMNS = [n for n, _ in FARE_COLUMNS] + [n for n, _ in LICENSE_COLUMNS[1:]]

_types = dict(TRIP_COLUMNS + FARE_COLUMNS + LICENSE_COLUMNS)
TRIP_FARES = _struct([(n, _types[n]) for n in TRIP_FARE_COLUMNS])
FARE_LICENSES = _struct([(n, _types[n]) for n in FARE_LICENSE_COLUMNS])

MONEY_COLUMNS = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]
COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
