"""Aggregations and reshaping: zone counts, weekly totals, hour-by-weekday cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import (calendar_year, day_of_week_num, hour_of_day, week_number,
                               week_period, weekday_name)
from ..schemas import WEEKDAY_NAMES
from .joins import broadcast_if_small, zone_multiplicity


#: Rows that one task groups at once, so that its memory does not grow with the table.
TASK_ROWS = 250_000


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as ``rows`` rows need; grouping by them and more shuffles nothing else."""
    return df.repartition(max(1, -(-rows // TASK_ROWS)), *keys)


def table_row_count(df: DataFrame) -> int:
    """Global row count; 0 for an empty table."""
    return df.count()


def pickups_per_zone_id(trips: DataFrame) -> DataFrame:
    """Trips per non-null pickup id: the partial aggregate that precedes every zone join."""
    return (trips.where(F.col("pickup_zone_id").isNotNull())
            .groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("id_trips")))


def count_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip-zone pairs per (zone, borough, geometry) text among the given zone rows.

    Equivalent to joining every trip to every zone row with its pickup id and
    counting by the zone row's text, but trips are first reduced to one row
    per id, so the join and the grouping on long shape text touch only a few
    hundred rows whatever the trip volume.
    """
    per_id = pickups_per_zone_id(trips)
    z = zones.select(F.col("zone_id").alias("pickup_zone_id"), "zone", "borough", "geometry")
    pairs = per_id.join(broadcast_if_small(z), "pickup_zone_id")
    return (pairs.groupBy("zone", "borough", "geometry")
            .agg(F.sum("id_trips").cast("bigint").alias("num_trips")))


def with_period(trips: DataFrame) -> DataFrame:
    """Add ``period``: the Tuesday label of each trip's Monday-to-Sunday pickup week."""
    return trips.withColumn("period", week_period("pickup_datetime"))


def weekly_sums(trips_with_period: DataFrame, *keys: str) -> DataFrame:
    """Count and null-skipping sums of passengers, distance and amount per period (and keys)."""
    return (trips_with_period.groupBy("period", *keys).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum("passenger_count").alias("passenger_count"),
        F.sum("trip_distance").alias("trip_distance"),
        F.sum("total_amount").alias("total_amount")))


def weekly_totals(trips: DataFrame) -> DataFrame:
    """Weekly totals with ISO week number and calendar year of the Tuesday label."""
    sums = weekly_sums(with_period(trips))
    return sums.select("period", "num_trips", "passenger_count", "trip_distance", "total_amount",
                       week_number("period").alias("week_number"),
                       calendar_year("period").alias("year"))


def count_by_hour_weekday(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Report cells (hour, weekday) counting each trip once per zone row of its pickup id.

    Trips are counted per (pickup id, hour, weekday) first; the id's zone-row
    count then weights each partial count, which equals a left join to the
    lookup without moving trip rows. Ids with no zone row count once.
    """
    cells = (trips.groupBy("pickup_zone_id",
                           hour_of_day("pickup_datetime").alias("hour_of_day"),
                           day_of_week_num("pickup_datetime").alias("day_of_week_num"))
             .agg(F.count(F.lit(1)).alias("cell_trips")))
    weights = broadcast_if_small(zone_multiplicity(zones))
    weighted = cells.join(weights, "pickup_zone_id", "left")
    return (weighted.groupBy("hour_of_day", "day_of_week_num")
            .agg(F.sum(F.col("cell_trips") * F.coalesce(F.col("zone_rows"), F.lit(1)))
                 .cast("bigint").alias("num_trips"))
            .select("hour_of_day", "day_of_week_num",
                    weekday_name("day_of_week_num").alias("day_of_week"), "num_trips"))


def pivot_hour_weekday(report: DataFrame) -> DataFrame:
    """One row per observed hour, one count column per weekday (Sunday first); missing cells null."""
    return (report.groupBy("hour_of_day")
            .pivot("day_of_week", WEEKDAY_NAMES)
            .agg(F.first("num_trips"))
            .select("hour_of_day", *[F.col(d).cast("bigint").alias(d) for d in WEEKDAY_NAMES]))


def color_scale(df: DataFrame, column: str = "num_trips", out: str = "color_position") -> DataFrame:
    """Linear colour position ``(v - min) / (max - min)`` over all rows; 0 when all are equal.

    The two bounds are one global aggregate (partial per task, then final),
    fetched as two scalars and applied as literals.
    """
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None or hi == lo:
        return df.withColumn(out, F.lit(0.0))
    return df.withColumn(out, (F.col(column) - F.lit(lo)).cast("double") / F.lit(float(hi - lo)))
