"""Table schemas and the fixed values the jobs rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The trips fact table, in its stored column order. Dropoff comes before pickup.
TRIPS_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_zone_id", T.IntegerType()),
    T.StructField("dropoff_zone_id", T.IntegerType()),
    T.StructField("rate_code_id", T.DoubleType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("partition_date", T.StringType()),
])
TRIPS_COLUMNS = [f.name for f in TRIPS_SCHEMA.fields]

# Raw trip file columns read by the loader, mapped to their trips-table names.
RAW_TRIP_COLUMNS = [
    ("VendorID", "vendor_id", T.IntegerType()),
    ("PULocationID", "pickup_zone_id", T.IntegerType()),
    ("DOLocationID", "dropoff_zone_id", T.IntegerType()),
    ("RatecodeID", "rate_code_id", T.DoubleType()),
    ("payment_type", "payment_type", T.IntegerType()),
    ("tpep_dropoff_datetime", "dropoff_datetime", T.TimestampNTZType()),
    ("tpep_pickup_datetime", "pickup_datetime", T.TimestampNTZType()),
    ("trip_distance", "trip_distance", T.DoubleType()),
    ("passenger_count", "passenger_count", T.DoubleType()),
    ("total_amount", "total_amount", T.DoubleType()),
]

# The full raw trip record as it lands in monthly files (streaming needs a fixed schema).
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("file_month", T.StringType()),
])

# The zones dimension table.
ZONES_SCHEMA = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("zone", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

# Weekly totals, the stored metric table.
WEEKLY_SCHEMA = T.StructType([
    T.StructField("period", T.TimestampNTZType()),
    T.StructField("num_trips", T.LongType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("week_number", T.LongType()),
    T.StructField("year", T.LongType()),
])

# Request file versions as they land: one row per version of a file.
REQUEST_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("body", T.StringType()),
])

# Directory listings recorded by the request poller.
REQUEST_POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("is_file", T.BooleanType()),
])

# Boroughs a report request may name; matched exactly (case and blanks matter).
REQUEST_BOROUGHS = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island"]

# Weekday names by weekday number, Sunday = 0.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# The partition calendar: first day included, last day excluded.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2024-04-01"

# The Manhattan map viewport: longitude west, east; latitude south, north.
MAP_VIEWPORT = (-74.05, -73.90, 40.70, 40.82)

# Default borough of the zone map.
MAP_BOROUGH = "Manhattan"

# Most rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
