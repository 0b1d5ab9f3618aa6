"""Loading jobs: monthly trip files into the trips table, the zone lookup into the zones table.

Loads are repeatable: loading the same file twice leaves the table as after
one load, an empty file leaves its month empty, and a file that fails to read
leaves the month's old rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import table_row_count
from ..operators.conform import conform_trips, conform_zones
from ..session import path_exists, remove_own_dir
from ..sources.raw import scan_trips_parquet, scan_zones_csv
from ..sources.tables import (create_trips_table, delete_month, month_versions, read_trips_table,
                              read_zones_table, replace_months, replace_zones_table, stage,
                              write_metric_table)
from .landing import stale_months
from .zones import (ZONE_MONTH_SCHEMA, refresh_zone_month_pickups, trips_by_zone_from_month_pickups,
                    zone_map_layer)


def load_trip_month(spark: SparkSession, raw_path: str, month: str, table: str) -> tuple[str, int]:
    """Replace month ``month`` of the trips table with the conformed rows of one raw file.

    The table is created if missing. A file that cannot be read leaves it
    untouched. Returns the month and the whole table's row count.
    """
    backfill_trip_months(spark, {month: raw_path}, table)
    return month, table_row_count(read_trips_table(spark, table))


VERSION_SCHEMA = "month string, version string"


def load_zone_table(spark: SparkSession, csv_path: str, table: str) -> int:
    """Rebuild the zones table whole from the lookup CSV; return its row count."""
    zones = conform_zones(scan_zones_csv(spark, csv_path))
    staged, staged_path = stage(spark, zones, f"{table.rstrip('/')}_staging")
    replace_zones_table(staged, table)
    remove_own_dir(spark, staged_path)
    return read_zones_table(spark, table).count()


def backfill_trip_months(spark: SparkSession, month_files: dict[str, str], table: str) -> None:
    """Load a set of monthly files in one table write, replacing exactly those months.

    Each file is conformed on its own (files may differ in integer widths),
    the months are combined with ``unionByName`` and written by one dynamic
    partition overwrite; a month whose file is empty is cleared; months not
    in the set are never touched.
    """
    create_trips_table(spark, table)
    parts = [conform_trips(scan_trips_parquet(spark, path), month) for month, path in sorted(month_files.items())]
    if not parts:
        return
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    replace_months(spark, combined, table, sorted(month_files))


def delete_trip_month(spark: SparkSession, table: str, month: str) -> DataFrame:
    """Remove every row of ``month`` from the trips table; return the table after the delete."""
    delete_month(spark, table, month)
    return read_trips_table(spark, table)


def partition_counts(trips: DataFrame) -> DataFrame:
    """Rows per ``partition_date`` of the trips table."""
    return trips.groupBy("partition_date").agg(F.count(F.lit(1)).alias("num_rows"))


def stale_file_months(landed: DataFrame, loads: DataFrame, feed: str) -> list[str]:
    """Months of ``feed`` landed but never loaded, or landed again since their last successful load."""
    rows = stale_months(landed, loads).where(F.col("feed") == F.lit(feed)).select("fetched_month").collect()
    return sorted(r[0] for r in rows)


def refresh_zone_results(spark: SparkSession, table: str, zones: DataFrame, metrics_dir: str) -> None:
    """Bring the stored Manhattan zone counts and map layer up to date with the trips table.

    Pickups per month and zone are kept under ``metrics_dir`` and recounted for every month
    whose files have changed since, by whatever load, append or delete, so the zone totals
    are right without a scan of the whole table.
    """
    counts_path = f"{metrics_dir}/zone_month_pickups"
    versions_path = f"{metrics_dir}/zone_month_versions"
    versions = month_versions(spark, table)
    if path_exists(spark, counts_path) and path_exists(spark, versions_path):
        counted = {r.month: r.version for r in spark.read.schema(VERSION_SCHEMA).parquet(versions_path).collect()}
        changed = [m for m in sorted(versions.keys() | counted.keys()) if versions.get(m) != counted.get(m)]
    else:
        changed = None
    refresh_zone_month_pickups(read_trips_table(spark, table), counts_path, changed)
    spark.createDataFrame(list(versions.items()), VERSION_SCHEMA).write.mode("overwrite").parquet(versions_path)
    counts = spark.read.schema(ZONE_MONTH_SCHEMA).parquet(counts_path)
    write_metric_table(trips_by_zone_from_month_pickups(counts, zones), f"{metrics_dir}/trips_by_zone")
    by_zone = spark.read.parquet(f"{metrics_dir}/trips_by_zone")
    zone_map_layer(by_zone).write.mode("overwrite").parquet(f"{metrics_dir}/zone_map_layer")


def monthly_refresh(spark: SparkSession, month_files: dict[str, str], zones_csv: str, table: str,
                    zones_table: str, metrics_dir: str, stale_months: list[str] | None = None,
                    landed: DataFrame | None = None, loads: DataFrame | None = None,
                    feed: str | None = None) -> DataFrame:
    """The monthly update: reload stale months, rebuild zones, recompute zone counts and the map layer.

    With the landing and load logs, months of ``feed`` are stale when their file was landed but
    never loaded, or landed again since; file months not yet in the table are stale
    in any case, unless ``stale_months`` says which are. Only those are written; fresh months keep their rows. Writes
    ``trips_by_zone`` (Manhattan) and ``zone_map_layer`` under ``metrics_dir``
    and returns rows per month of the trips table after the refresh.
    """
    create_trips_table(spark, table)
    if stale_months is None:
        loaded = {r[0] for r in read_trips_table(spark, table).select("partition_date").distinct().collect()}
        stale_months = set(month_files) - loaded
        if landed is not None:
            stale_months |= set(stale_file_months(landed, loads, feed))
    to_load = {m: path for m, path in month_files.items() if m in stale_months}
    if to_load:
        backfill_trip_months(spark, to_load, table)
    load_zone_table(spark, zones_csv, zones_table)
    refresh_zone_results(spark, table, read_zones_table(spark, zones_table), metrics_dir)
    return partition_counts(read_trips_table(spark, table))
