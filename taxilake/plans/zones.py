"""Zone jobs: pickups per mappable zone, the zone map layer, and zone lookup audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.wkt import parse_wkt, polygon_count, ring_count, shape_bounds
from ..operators.aggregates import color_scale, count_by_zone, pickups_per_zone_id
from ..operators.conform import conform_zones, trips_from_records
from ..operators.joins import broadcast_if_small
from ..schemas import MAP_BOROUGH, MAP_VIEWPORT
from ..session import run_dir
from ..sources.raw import read_table
from ..sources.tables import write_metric_table


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip record of a folder of tables, as trips-table rows."""
    return trips_from_records(read_table(spark, data_dir, "trip_records"))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone lookup row of a folder of tables, as zones-table rows."""
    return conform_zones(read_table(spark, data_dir, "zone_shapes"))


def filter_mappable_zones(zones: DataFrame, borough: str | None) -> DataFrame:
    """Zone rows with a shape, in ``borough`` (exact text) or in any borough when None."""
    kept = zones.where(F.col("geometry").isNotNull())
    return kept if borough is None else kept.where(F.col("borough") == F.lit(borough))


def trips_by_zone(trips: DataFrame, zones: DataFrame, borough: str | None = MAP_BOROUGH) -> DataFrame:
    """All-time pickups per mappable zone row text (zone, borough, geometry) of one borough.

    A trip counts once per zone row with its pickup id; zones without trips
    are absent. ``borough=None`` keeps every borough in one pass.
    """
    return count_by_zone(trips, filter_mappable_zones(zones, borough))


def publish_trips_by_zone(trips: DataFrame, zones: DataFrame, path: str,
                          borough: str | None = MAP_BOROUGH) -> int:
    """Store ``trips_by_zone`` whole at ``path``, replacing the previous one; return its row count."""
    result = trips_by_zone(trips, zones, borough)
    write_metric_table(result, path)
    return result.sparkSession.read.parquet(path).count()


def trips_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manhattan pickups per zone over a folder of tables, stored and read back."""
    path = f"{run_dir(spark, 'trips_by_zone')}/trips_by_zone"
    publish_trips_by_zone(load_trips(spark, data_dir), load_zones(spark, data_dir), path)
    return spark.read.parquet(path)


def trips_by_zone_all_boroughs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per mappable zone for every borough at once."""
    return trips_by_zone(load_trips(spark, data_dir), load_zones(spark, data_dir), None)


def parse_zone_shapes(zone_shapes: DataFrame) -> DataFrame:
    """Every zone lookup row with its parsed shape, polygon and ring counts and bounding box."""
    parsed = zone_shapes.select(
        F.col("OBJECTID").cast("bigint").alias("object_id"),
        F.col("LocationID").cast("int").alias("zone_id"),
        "zone", "borough", parse_wkt("the_geom").alias("polygons"))
    bounds = shape_bounds("polygons")
    return parsed.select(
        "object_id", "zone_id", "zone", "borough", "polygons",
        polygon_count("polygons").alias("n_polygons"),
        ring_count("polygons").alias("n_rings"),
        *[bounds[k].alias(k) for k in ("min_x", "min_y", "max_x", "max_y")])


def parse_zone_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_zone_shapes(read_table(spark, data_dir, "zone_shapes"))


def filter_viewport(layer: DataFrame, viewport: tuple[float, float, float, float] = MAP_VIEWPORT) -> DataFrame:
    """Shapes whose bounding box meets the viewport (inclusive); null bounds drop."""
    west, east, south, north = viewport
    return layer.where((F.col("min_x") <= east) & (F.col("max_x") >= west)
                       & (F.col("min_y") <= north) & (F.col("max_y") >= south))


def zone_map_layer(by_zone: DataFrame,
                   viewport: tuple[float, float, float, float] = MAP_VIEWPORT) -> DataFrame:
    """Map-ready zone counts: parsed shapes, bounds and colour position, kept to the viewport.

    Colours scale over every input row before the viewport filter, so a
    zone's colour does not depend on what the map shows.
    """
    parsed = by_zone.withColumn("polygons", parse_wkt("geometry"))
    bounds = shape_bounds("polygons")
    layer = parsed.select("zone", "borough", "geometry", "num_trips", "polygons",
                          *[bounds[k].alias(k) for k in ("min_x", "min_y", "max_x", "max_y")])
    # One row per zone: checkpointed so the colour bounds and the layer share one computation.
    return filter_viewport(color_scale(layer.checkpoint()), viewport)


def zone_map_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    by_zone = trips_by_zone(load_trips(spark, data_dir), load_zones(spark, data_dir), MAP_BOROUGH)
    return zone_map_layer(by_zone)


def duplicate_zone_ids(zone_shapes: DataFrame) -> DataFrame:
    """Zone ids held by two or more lookup rows, with their distinct names and boroughs sorted."""
    return (zone_shapes.groupBy(F.col("LocationID").cast("int").alias("zone_id"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("zone")).alias("zones"),
                 F.array_sort(F.collect_set("borough")).alias("boroughs"))
            .where(F.col("n_rows") >= 2))


def duplicate_zone_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_zone_ids(read_table(spark, data_dir, "zone_shapes"))


def zone_rank_by_borough(trips: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """Every zone lookup row ranked within its borough by all-time pickups of its id.

    Equal counts share a rank (1 plus the number of rows with more pickups).
    The window runs over lookup rows only, after trips are reduced per id.
    """
    per_id = pickups_per_zone_id(trips).withColumnRenamed("pickup_zone_id", "zone_id")
    rows = zone_shapes.select(F.col("OBJECTID").cast("bigint").alias("object_id"),
                              F.col("LocationID").cast("int").alias("zone_id"), "zone", "borough")
    # per_id is an aggregate of trips: adaptive execution sees its real size after the
    # aggregation and broadcasts it then, without computing it twice for a count.
    counted = (rows.join(per_id, "zone_id", "left")
               .withColumn("num_trips", F.coalesce(F.col("id_trips"), F.lit(0)).cast("bigint")))
    rank = F.rank().over(Window.partitionBy("borough").orderBy(F.col("num_trips").desc()))
    return counted.select("object_id", "zone_id", "zone", "borough", "num_trips",
                          rank.cast("int").alias("rank"))


def zone_rank_by_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_rank_by_borough(load_trips(spark, data_dir), read_table(spark, data_dir, "zone_shapes"))


def unmatched_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (file month, pickup id) whose id is null or in no zone lookup row."""
    ids = zones.where(F.col("zone_id").isNotNull()).select(
        F.col("zone_id").alias("pickup_zone_id")).distinct()
    unmatched = trips.join(broadcast_if_small(ids), "pickup_zone_id", "left_anti")
    return (unmatched.groupBy("partition_date", "pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("num_trips")))


def unmatched_pickup_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_pickup_zones(load_trips(spark, data_dir), load_zones(spark, data_dir))


def zone_month_pickups(trips: DataFrame) -> DataFrame:
    """Pickups per (file month, pickup id), null id a group of its own.

    Stored per month, these counts let the zone totals be refreshed by
    recounting only reloaded months: the trips table is partitioned by the
    same month, so the recount reads only those partitions.
    """
    return (trips.groupBy("partition_date", "pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("num_trips")))


def zone_month_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_month_pickups(load_trips(spark, data_dir))


ZONE_MONTH_SCHEMA = "pickup_zone_id int, num_trips bigint, partition_date string"


def refresh_zone_month_pickups(trips_table: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Recount the given months (all when None) of the trips table into the stored per-month counts.

    Only the listed months' partitions are read and rewritten; a month that
    became empty is emptied; other months' counts stay as stored.
    """
    rows = trips_table if months is None else trips_table.where(F.col("partition_date").isin(months))
    write_metric_table(zone_month_pickups(rows), path, partition_by="partition_date", replace_values=months)


def trips_by_zone_from_month_pickups(month_counts: DataFrame, zones: DataFrame,
                                     borough: str | None = MAP_BOROUGH) -> DataFrame:
    """``trips_by_zone`` from stored per-month counts: sum per id, then the small zone join."""
    per_id = (month_counts.where(F.col("pickup_zone_id").isNotNull())
              .groupBy("pickup_zone_id").agg(F.sum("num_trips").alias("id_trips")))
    z = filter_mappable_zones(zones, borough).select(
        F.col("zone_id").alias("pickup_zone_id"), "zone", "borough", "geometry")
    return (per_id.join(broadcast_if_small(z), "pickup_zone_id")
            .groupBy("zone", "borough", "geometry")
            .agg(F.sum("id_trips").cast("bigint").alias("num_trips")))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

TRIPS_BY_ZONE_SQL = """
SELECT z.zone, z.borough, z.the_geom AS geometry, COUNT(*) AS num_trips
FROM trip_records t JOIN zone_shapes z ON t.PULocationID = z.LocationID
WHERE z.borough = 'Manhattan' AND z.the_geom IS NOT NULL
GROUP BY 1, 2, 3
"""

TRIPS_BY_ZONE_ALL_BOROUGHS_SQL = """
SELECT z.zone, z.borough, z.the_geom AS geometry, COUNT(*) AS num_trips
FROM trip_records t JOIN zone_shapes z ON t.PULocationID = z.LocationID
WHERE z.the_geom IS NOT NULL
GROUP BY 1, 2, 3
"""

DUPLICATE_ZONE_IDS_SQL = """
SELECT LocationID AS zone_id, COUNT(*) AS n_rows,
       list_sort(list_distinct(list(zone))) AS zones,
       list_sort(list_distinct(list(borough))) AS boroughs
FROM zone_shapes GROUP BY 1 HAVING COUNT(*) >= 2
"""

ZONE_RANK_BY_BOROUGH_SQL = """
WITH c AS (SELECT PULocationID AS id, COUNT(*) AS n FROM trip_records GROUP BY 1)
SELECT z.OBJECTID AS object_id, z.LocationID AS zone_id, z.zone, z.borough,
       COALESCE(c.n, 0) AS num_trips,
       CAST(RANK() OVER (PARTITION BY z.borough ORDER BY COALESCE(c.n, 0) DESC) AS INTEGER) AS rank
FROM zone_shapes z LEFT JOIN c ON c.id = z.LocationID
"""

UNMATCHED_PICKUP_ZONES_SQL = """
SELECT file_month AS partition_date, PULocationID AS pickup_zone_id, COUNT(*) AS num_trips
FROM trip_records
WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM zone_shapes)
GROUP BY 1, 2
"""

ZONE_MONTH_PICKUPS_SQL = """
SELECT file_month AS partition_date, PULocationID AS pickup_zone_id, COUNT(*) AS num_trips
FROM trip_records GROUP BY 1, 2
"""
