"""Reloading a corrected month, with everything stored from the trips brought up to date.

The month's old and new rows are compared first. Trips that both files hold cancel out, so
what is left, with a sign, says which weeks and reports can change, and by how much.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import week_period
from ..operators.conform import conform_trips
from ..session import remove_own_dir
from ..sources.raw import scan_trips_parquet
from ..sources.tables import read_trips_table, stage
from ..streaming.request_stream import revise_reports, stored_reports
from .ingest import load_trip_month, refresh_zone_results
from .weekly import read_weekly_table, refresh_weekly_totals

# What stored results depend on.
_COUNTED = ["pickup_zone_id", "pickup_datetime", "passenger_count", "trip_distance", "total_amount"]


def month_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips that came or went between two versions of a month, as results see them: their columns and n.

    n is how many such trips the new version has more than the old one.
    """
    signed = old.select(*_COUNTED, F.lit(-1).alias("n")).unionByName(new.select(*_COUNTED, F.lit(1).alias("n")))
    return signed.groupBy(*_COUNTED).agg(F.sum("n").cast("int").alias("n")).where("n != 0")


def stored_trip_counts(spark: SparkSession, weekly_path: str, metrics_dir: str, reports_dir: str) -> DataFrame:
    """Trips of every stored week, Manhattan zone name and request report: result, item, trips."""
    parts = [
        read_weekly_table(spark, weekly_path).select(
            F.lit("week").alias("result"), F.col("period").cast("date").cast("string").alias("item"), "num_trips"),
        spark.read.parquet(f"{metrics_dir}/trips_by_zone").select(
            F.lit("zone").alias("result"), F.col("zone").alias("item"), "num_trips"),
        stored_reports(spark, reports_dir).select(
            F.lit("report").alias("result"), F.concat("folder", F.lit("/"), "report_name").alias("item"), "num_trips")]
    return reduce(DataFrame.unionByName, parts).groupBy("result", "item").agg(F.sum("num_trips").alias("trips"))


def reload_corrected_month(spark: SparkSession, raw_path: str, month: str, table: str, zones: DataFrame,
                           weekly_path: str, metrics_dir: str, reports_dir: str) -> DataFrame:
    """Load a month's corrected file and update what is stored from the trips: result, item, trips_before, trips_after.

    - The trips table: only ``month`` is replaced.
    - Weekly totals (``weekly.store_weekly_totals``): weeks with a changed trip are totalled anew.
    - Manhattan zone counts and map layer (``ingest.refresh_zone_results``): the month is recounted.
    - Request reports (``request_stream``): the changes are added to the reports that they fall into.

    Other weeks and reports are not written. Result is ``week``, ``zone`` or ``report``; items
    without trips before and after are left out. Stop answering requests while it runs. Should a run fail after the
    month was replaced, store the results anew: a second run finds no changes any more.
    """
    before, before_path = stage(spark, stored_trip_counts(spark, weekly_path, metrics_dir, reports_dir),
                                f"{metrics_dir}/counts_before")
    old = read_trips_table(spark, table).where(F.col("partition_date") == month)
    changes, changes_path = stage(spark, month_changes(old, conform_trips(scan_trips_parquet(spark, raw_path), month)),
                                  f"{metrics_dir}/month_changes")
    load_trip_month(spark, raw_path, month, table)
    affected = changes.select(week_period("pickup_datetime").alias("period"))
    refresh_weekly_totals(weekly_path, read_trips_table(spark, table), affected)
    refresh_zone_results(spark, table, zones, metrics_dir)
    revise_reports(spark, reports_dir, changes, zones)

    after = stored_trip_counts(spark, weekly_path, metrics_dir, reports_dir)
    compared = before.withColumnRenamed("trips", "trips_before").join(
        after.withColumnRenamed("trips", "trips_after"), ["result", "item"], "full").na.fill(0).where(
        "trips_before > 0 OR trips_after > 0").checkpoint()
    for path in (before_path, changes_path):
        remove_own_dir(spark, path)
    return compared
