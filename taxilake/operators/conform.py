"""Conforming raw records to the trips and zones tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW_TRIP_COLUMNS, TRIPS_COLUMNS

_FLOATING = (T.FloatType, T.DoubleType, T.DecimalType)


def _conform_column(df: DataFrame, raw: str, target: T.DataType) -> Column:
    """Cast one raw column; floating values bound for an integer are rounded half away from zero."""
    source = df.schema[raw].dataType
    c = F.col(raw)
    if isinstance(target, (T.IntegerType, T.LongType)) and isinstance(source, _FLOATING):
        c = F.round(c, 0)
    return c.cast(target)


def conform_trips(raw: DataFrame, month: str | Column) -> DataFrame:
    """Rename and cast the ten loaded columns of one raw file and tag every row with ``month``.

    No row is dropped or changed beyond the cast. ``month`` is the file's month
    (a ``YYYY-MM`` string or a column), even for pickups outside it. Conform
    each file on its own before combining files: monthly files may differ in
    integer widths or float-typed ids.
    """
    tag = F.lit(month) if isinstance(month, str) else month
    cols = [_conform_column(raw, src, typ).alias(dst) for src, dst, typ in RAW_TRIP_COLUMNS]
    return raw.select(*cols, tag.cast("string").alias("partition_date")).select(*TRIPS_COLUMNS)


def trips_from_records(trip_records: DataFrame) -> DataFrame:
    """The trips table view of raw records that carry their file's month in ``file_month``."""
    return conform_trips(trip_records, F.col("file_month"))


def conform_zones(raw: DataFrame) -> DataFrame:
    """Zone lookup rows as the zones table: ids cast, names and shapes unchanged, duplicates kept."""
    return raw.select(
        F.col("LocationID").cast("int").alias("zone_id"),
        F.col("zone").cast("string").alias("zone"),
        F.col("borough").cast("string").alias("borough"),
        F.col("the_geom").cast("string").alias("geometry"),
    )


# Reference SQL (DuckDB): the trips table view of every raw record.
TRIPS_FROM_RECORDS_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(PULocationID AS INTEGER) AS pickup_zone_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_zone_id, CAST(RatecodeID AS DOUBLE) AS rate_code_id,
       CAST(payment_type AS INTEGER) AS payment_type, tpep_dropoff_datetime AS dropoff_datetime,
       tpep_pickup_datetime AS pickup_datetime, trip_distance, passenger_count, total_amount,
       file_month AS partition_date
FROM trip_records
"""

ZONES_FROM_SHAPES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS zone_id, zone, borough, the_geom AS geometry FROM zone_shapes
"""
