"""Joins of trips with the zone lookup.

The zone lookup is a dimension: a few hundred rows in practice, but nothing
promises that. ``broadcast_if_small`` counts it and only then hints a
broadcast; a larger lookup falls back to a shuffle join that adaptive
execution may still convert at run time.

Trips are never joined row by row to zones when the zone columns are only
needed per zone: jobs pre-aggregate trips per pickup id first (partial
aggregation absorbs a hot zone), then join the small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only when it has at most ``limit`` rows."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def join_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join of trips, or counts of them, to every zone row with the pickup id; unmatched and null ids keep one row."""
    z = zones.withColumnRenamed("zone_id", "_zone_id")
    joined = trips.join(broadcast_if_small(z), trips["pickup_zone_id"] == z["_zone_id"], "left")
    return joined.drop("_zone_id")


def semi_join_borough(trips: DataFrame, zones: DataFrame, borough: str) -> DataFrame:
    """Trips whose pickup id is the id of some zone row in ``borough``; never multiplies rows."""
    ids = zones.where(F.col("borough") == F.lit(borough)).select(
        F.col("zone_id").alias("pickup_zone_id")).distinct()
    return trips.join(broadcast_if_small(ids), "pickup_zone_id", "left_semi")


def zone_multiplicity(zones: DataFrame) -> DataFrame:
    """Rows per zone id: how many times a left join to the lookup repeats a trip."""
    return (zones.where(F.col("zone_id").isNotNull())
            .groupBy(F.col("zone_id").alias("pickup_zone_id"))
            .agg(F.count(F.lit(1)).alias("zone_rows")))


def borough_zone_weights(zones: DataFrame) -> DataFrame:
    """Per (borough, zone id): the id's zone row count in any borough.

    A trip of that id qualifies for the borough and counts once per zone row
    of its id, so reports weight per-id counts by ``zone_rows``.
    """
    pairs = zones.where(F.col("zone_id").isNotNull()).select(
        "borough", F.col("zone_id").alias("pickup_zone_id")).distinct()
    return pairs.join(zone_multiplicity(zones), "pickup_zone_id")
