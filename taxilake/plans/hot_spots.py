"""Where and when pickups cluster beyond chance: zones and days scored together with their surroundings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CALENDAR_END, CALENDAR_START
from ..sources.raw import read_table
from .zones import load_trips, parse_zone_shapes


def adjoining_zones(shapes: DataFrame) -> DataFrame:
    """Pairs (zone_id, near_id) of zones of which some rows' bounding boxes meet; each zone adjoins itself.

    Boxes are laid on tiles of the average box's size and compared only with boxes on the same tile.
    """
    boxes = shapes.where("min_x IS NOT NULL").select("zone_id", "min_x", "min_y", "max_x", "max_y")
    size = boxes.agg(F.avg(F.expr("max_x - min_x")).alias("x"), F.avg(F.expr("max_y - min_y")).alias("y")).first()
    tiles = {axis: F.explode(F.sequence(*(F.floor(F.col(f"{end}_{axis}") / F.lit(size[axis] or 1.0)) for end in ("min", "max"))))
             for axis in "xy"}
    tiled = boxes.withColumn("tile_x", tiles["x"]).withColumn("tile_y", tiles["y"])
    others = tiled.select("tile_x", "tile_y", F.col("zone_id").alias("near_id"),
                          *[F.col(c).alias(f"near_{c}") for c in ("min_x", "min_y", "max_x", "max_y")])
    meet = "min_x <= near_max_x AND near_min_x <= max_x AND min_y <= near_max_y AND near_min_y <= max_y"
    return tiled.join(others, ["tile_x", "tile_y"]).where(meet).select("zone_id", "near_id").distinct()


def demand_hot_spots(trips: DataFrame, shapes: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """zone_id, pickup_date, num_trips and z_score of every zone with a shape on every day from start up to end.

    ``shapes`` are parsed zone rows. The score is the Getis-Ord statistic of a zone and its adjoining zones on the
    day, the day before and the day after; null where all counts are equal or the surroundings hold every cell.
    """
    counts = (trips.where((F.col("pickup_datetime") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("pickup_datetime") < F.lit(end).cast("timestamp_ntz")))
              .groupBy(F.col("pickup_zone_id").alias("zone_id"), F.col("pickup_datetime").cast("date").alias("pickup_date"))
              .agg(F.count(F.lit(1)).alias("num_trips")))
    days = F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))
    cells = shapes.where("min_x IS NOT NULL").select("zone_id").distinct().withColumn("pickup_date", F.explode(days))
    # One row per zone and day: checkpointed so that trips are read once for the cells, their spread and their surroundings.
    cells = cells.join(counts, ["zone_id", "pickup_date"], "left").fillna(0, ["num_trips"]).checkpoint()

    whole = F.col("num_trips").cast("decimal(19,0)")
    n, total, squares = cells.agg(F.count(F.lit(1)), F.sum(whole), F.sum((whole * whole).cast("decimal(38,0)"))).first()
    total, squares = int(total or 0), int(squares or 0)
    mean = total / max(n, 1)
    deviation = math.sqrt(n * squares - total * total) / max(n, 1)  # of whole numbers, so equal counts give exactly 0

    around = (cells.select("zone_id", "num_trips", F.explode(F.expr("sequence(pickup_date - 1, pickup_date + 1)")).alias("pickup_date"))
              .groupBy(F.col("zone_id").alias("near_id"), "pickup_date").agg(F.count(F.lit(1)).alias("k"), F.sum("num_trips").alias("s")))
    surroundings = (adjoining_zones(shapes).join(around, "near_id").groupBy("zone_id", "pickup_date")
                    .agg(F.sum("k").cast("double").alias("k"), F.sum("s").alias("s")))
    divisor = deviation * F.sqrt((n * F.col("k") - F.col("k") * F.col("k")) / max(n - 1, 1))
    return cells.join(surroundings, ["zone_id", "pickup_date"]).select(
        "zone_id", "pickup_date", "num_trips", F.when(divisor > 0, (F.col("s") - mean * F.col("k")) / divisor).alias("z_score"))


def demand_hot_spots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_hot_spots(load_trips(spark, data_dir), parse_zone_shapes(read_table(spark, data_dir, "zone_shapes")))


# Reference SQL (DuckDB): bounds are read from the shape text, and boxes compared one by one.
DEMAND_HOT_SPOTS_SQL = """
WITH points AS (SELECT LocationID AS zone_id, regexp_extract_all(the_geom, '(-?[0-9.]+) (-?[0-9.]+)', 1)::DOUBLE[] AS xs,
                       regexp_extract_all(the_geom, '(-?[0-9.]+) (-?[0-9.]+)', 2)::DOUBLE[] AS ys
                FROM zone_shapes WHERE the_geom LIKE '%POLYGON%'),
boxes AS (SELECT zone_id, list_min(xs) AS west, list_max(xs) AS east, list_min(ys) AS south, list_max(ys) AS north FROM points),
near AS (SELECT DISTINCT a.zone_id, b.zone_id AS near_id FROM boxes a JOIN boxes b
         ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north),
days AS (SELECT unnest(range(DATE '2023-01-01', DATE '2024-04-01', INTERVAL 1 DAY))::DATE AS pickup_date),
counts AS (SELECT PULocationID AS zone_id, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n FROM trip_records GROUP BY ALL),
cells AS (SELECT zone_id, pickup_date, coalesce(n, 0) AS num_trips
          FROM (SELECT DISTINCT zone_id FROM boxes) CROSS JOIN days LEFT JOIN counts USING (zone_id, pickup_date)),
sums AS (SELECT near.zone_id, c.pickup_date + step AS pickup_date, count(*)::DOUBLE AS k, sum(c.num_trips) AS s
         FROM near JOIN cells c ON c.zone_id = near_id CROSS JOIN (VALUES (-1), (0), (1)) steps(step) GROUP BY ALL),
spread AS (SELECT count(*)::DOUBLE AS n, avg(num_trips) AS m, stddev_pop(num_trips) AS sd FROM cells)
SELECT zone_id, pickup_date, num_trips, (s - m * k) / nullif(sd * sqrt((n * k - k * k) / nullif(n - 1, 0)), 0) AS z_score
FROM cells JOIN sums USING (zone_id, pickup_date) CROSS JOIN spread
"""
