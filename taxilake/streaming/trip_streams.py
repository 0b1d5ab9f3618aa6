"""Streaming trip jobs: appending trip files to the table and keeping running aggregates.

Trip files are read with a fixed schema from a landing folder. Aggregates are
stateful streaming aggregations in update mode: the state store keeps one row
per key (pickup id, week, or zone and hour), checkpointed with the stream's
offsets, so a restart resumes from the last committed batch. No watermark is
set because a trip arriving months late must still update its week; state
therefore grows with the number of keys, never with the number of trips.
Each batch's updated keys go to a batch-id-partitioned changelog
(``changelog.py``), whose newest value per key is the current result.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import calendar_year, week_number, week_period
from ..operators.conform import trips_from_records
from ..schemas import MAP_BOROUGH, RAW_TRIP_SCHEMA, TRIPS_COLUMNS, TRIPS_SCHEMA
from ..session import run_dir
from ..sources.raw import stream_parquet
from ..sources.tables import append_month
from ..plans.zones import filter_mappable_zones, load_zones
from ..operators import conform as _conform
from ..operators.joins import broadcast_if_small
from ..plans import weekly as _weekly
from ..plans import zones as _zones
from .changelog import compact, current_values, write_batch


def trip_record_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip records arriving as Parquet files in ``folder`` (matching ``glob``), fixed schema."""
    return stream_parquet(spark, RAW_TRIP_SCHEMA, folder, glob, max_files_per_trigger)


def _run(writer, available_now: bool = True) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_trip_appends(records: DataFrame, table: str, checkpoint: str) -> None:
    """Append conformed trip records to the partitioned trips table, exactly once.

    Each batch writes load folders of its own, named by the stream's checkpoint
    and the batch id, so a batch that runs again after a restart replaces what it
    wrote before. Months loaded in batches stay as they are, and can be reloaded or
    deleted later like any others.
    """
    trips = trips_from_records(records).select(*TRIPS_COLUMNS)
    stream = f"{zlib.crc32(checkpoint.rstrip('/').encode()):08x}"

    def append(batch: DataFrame, batch_id: int) -> None:
        append_month(batch, table, f"stream-{stream}-{batch_id}")

    _run(trips.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))


def read_streamed_trips(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TRIPS_SCHEMA).parquet(table).select(*TRIPS_COLUMNS)


def stream_trip_appends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_trip_appends")
    stream_trip_appends(trip_record_stream(spark, data_dir, "trip_records.parquet"),
                        f"{root}/trips", f"{root}/checkpoint")
    return read_streamed_trips(spark, f"{root}/trips")


COMPACT_EVERY = 20


def _snapshots(log: str) -> str:
    return f"{log.rstrip('/')}_snapshots"


def _aggregate_stream(agg: DataFrame, log: str, checkpoint: str, keys: list[str],
                      compact_every: int = COMPACT_EVERY) -> None:
    """Run an update-mode aggregation, logging each batch and folding the log every few batches."""
    schema = agg.schema
    values = [f.name for f in schema.fields if f.name not in keys]

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log, batch_id)
        if batch_id % compact_every == compact_every - 1:
            compact(batch.sparkSession, log, _snapshots(log), schema, keys, values, batch_id)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    _run(writer)


ZONE_COUNT_SCHEMA = T.StructType([T.StructField("pickup_zone_id", T.IntegerType()),
                                  T.StructField("id_trips", T.LongType())])


def stream_pickups_per_id(records: DataFrame, log: str, checkpoint: str) -> None:
    """Running pickups per pickup id, the state behind the streaming zone counts."""
    trips = trips_from_records(records)
    agg = (trips.where(F.col("pickup_zone_id").isNotNull()).groupBy("pickup_zone_id")
           .agg(F.count(F.lit(1)).alias("id_trips")))
    _aggregate_stream(agg, log, checkpoint, ["pickup_zone_id"])


def current_trips_by_zone(spark: SparkSession, log: str, zones: DataFrame,
                          borough: str | None = MAP_BOROUGH) -> DataFrame:
    """Pickups per mappable zone of ``borough`` from the newest running counts per id."""
    counts = current_values(spark, log, _snapshots(log), ZONE_COUNT_SCHEMA, ["pickup_zone_id"], ["id_trips"])
    z = filter_mappable_zones(zones, borough).select(
        F.col("zone_id").alias("pickup_zone_id"), "zone", "borough", "geometry")
    pairs = counts.join(broadcast_if_small(z), "pickup_zone_id")
    return pairs.groupBy("zone", "borough", "geometry").agg(F.sum("id_trips").cast("bigint").alias("num_trips"))


def stream_trips_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_trips_by_zone")
    stream_pickups_per_id(trip_record_stream(spark, data_dir, "trip_records.parquet"),
                          f"{root}/changelog", f"{root}/checkpoint")
    return current_trips_by_zone(spark, f"{root}/changelog", load_zones(spark, data_dir))


WEEKLY_STATE_SCHEMA = T.StructType([
    T.StructField("period", T.TimestampNTZType()),
    T.StructField("num_trips", T.LongType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])


def stream_weekly_totals(records: DataFrame, log: str, checkpoint: str,
                         compact_every: int = COMPACT_EVERY) -> None:
    """Running weekly count and sums per Tuesday label; late rows update their week."""
    trips = trips_from_records(records)
    agg = (trips.groupBy(week_period("pickup_datetime").alias("period")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum("passenger_count").alias("passenger_count"),
        F.sum("trip_distance").alias("trip_distance"),
        F.sum("total_amount").alias("total_amount")))
    _aggregate_stream(agg, log, checkpoint, ["period"], compact_every)


def current_weekly_totals(spark: SparkSession, log: str) -> DataFrame:
    cur = current_values(spark, log, _snapshots(log), WEEKLY_STATE_SCHEMA, ["period"],
                         ["num_trips", "passenger_count", "trip_distance", "total_amount"])
    return cur.select("period", "num_trips", "passenger_count", "trip_distance", "total_amount",
                      week_number("period").alias("week_number"), calendar_year("period").alias("year"))


def stream_weekly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_weekly_totals")
    stream_weekly_totals(trip_record_stream(spark, data_dir, "trip_records.parquet"),
                         f"{root}/changelog", f"{root}/checkpoint")
    return current_weekly_totals(spark, f"{root}/changelog")


WINDOW_STATE_SCHEMA = T.StructType([
    T.StructField("pickup_zone_id", T.IntegerType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("num_trips", T.LongType()),
])


def stream_zone_hour_windows(records: DataFrame, log: str, checkpoint: str) -> None:
    """Pickups per zone in one-hour tumbling windows of wall-clock pickup time.

    ``window`` on a ``timestamp_ntz`` column gives wall-clock windows, so
    daylight-saving days have 24 ordinary hours. No watermark: a late trip
    still updates its window.
    """
    trips = trips_from_records(records)
    agg = (trips.groupBy("pickup_zone_id", F.window("pickup_datetime", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("num_trips"))
           .select("pickup_zone_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "num_trips"))
    _aggregate_stream(agg, log, checkpoint, ["pickup_zone_id", "window_start"])


def current_zone_hour_windows(spark: SparkSession, log: str) -> DataFrame:
    return current_values(spark, log, _snapshots(log), WINDOW_STATE_SCHEMA, ["pickup_zone_id", "window_start"],
                          ["window_end", "num_trips"]).select(
        "pickup_zone_id", "window_start", "window_end", "num_trips")


def stream_zone_hour_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_zone_hour_windows")
    stream_zone_hour_windows(trip_record_stream(spark, data_dir, "trip_records.parquet"),
                             f"{root}/changelog", f"{root}/checkpoint")
    return current_zone_hour_windows(spark, f"{root}/changelog")


# Reference SQL (DuckDB): once every record has streamed in, each result equals its batch job.
STREAM_TRIP_APPENDS_SQL = _conform.TRIPS_FROM_RECORDS_SQL
STREAM_TRIPS_BY_ZONE_SQL = _zones.TRIPS_BY_ZONE_SQL
STREAM_WEEKLY_TOTALS_SQL = _weekly.WEEKLY_TOTALS_ALL_SQL
STREAM_ZONE_HOUR_WINDOWS_SQL = """
SELECT PULocationID AS pickup_zone_id, date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end, COUNT(*) AS num_trips
FROM trip_records GROUP BY 1, 2, 3
"""
