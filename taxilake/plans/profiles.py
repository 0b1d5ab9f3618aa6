"""Pickup zones grouped by the shape of their demand over the week, with a result that runs can be compared by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .demand import zone_hour_weekday_counts
from .zones import load_trips

#: Hours of day times weekdays.
_CELLS = 168
#: Reassignments after which the clusters must have settled; each lowers the summed squared distance.
MOST_ROUNDS = 1000
_MEAN = "decimal(38, 20)"  # sums of shares that do not depend on the order of rows


def demand_profiles(trips: DataFrame) -> DataFrame:
    """Per pickup id its trips and the share of them in each hour of day and weekday: pickup_zone_id, num_trips, profile."""
    cells = zone_hour_weekday_counts(trips.where("pickup_zone_id IS NOT NULL"))
    # At most 168 cells per id.
    held = cells.groupBy("pickup_zone_id").agg(F.sum("num_trips").alias("num_trips"), F.map_from_entries(F.collect_list(
        F.struct((F.col("day_of_week_num") * 24 + F.col("hour_of_day")).cast("int").alias("cell"), "num_trips"))).alias("cells"))
    share = F.transform(F.sequence(F.lit(0), F.lit(_CELLS - 1)), lambda cell: F.coalesce(
        F.element_at("cells", cell), F.lit(0)) / F.col("num_trips"))
    return held.select("pickup_zone_id", "num_trips", share.alias("profile"))


def _nearest(centres: list[list[float]]):
    """Distance and number of the nearest centre; of equally near ones the smaller number."""
    def squared(centre: list[float]):
        return F.aggregate(F.zip_with("profile", F.lit(centre), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda x, y: x + y)

    return F.array_min(F.array(*(F.struct(F.sqrt(squared(centre)).alias("distance"), F.lit(number).alias("cluster"))
                                 for number, centre in enumerate(centres, 1))))


def zone_profile_clusters(trips: DataFrame, k: int = 5) -> DataFrame:
    """Lloyd's clusters of the zones' demand profiles: pickup_zone_id, num_trips, cluster (1 to k), distance.

    The first centres are the profiles of the k busiest zones (of equally busy ones the smaller id). Zones join the
    nearest centre and centres move to their zones' mean, in turn, until no zone changes; a centre without
    zones stays. Only the k centres come to the driver. The order of rows does not change the result.
    """
    profiles = demand_profiles(trips).checkpoint()
    centres = [r.profile for r in profiles.orderBy(F.col("num_trips").desc(), "pickup_zone_id").limit(k).collect()]
    if not centres:
        return profiles.select("pickup_zone_id", "num_trips", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    before = profiles.withColumn("cluster", F.lit(0))
    for _ in range(MOST_ROUNDS):
        placed = before.withColumnRenamed("cluster", "previous").withColumn("nearest", _nearest(centres)).select(
            "pickup_zone_id", "num_trips", "profile", "previous", "nearest.*").checkpoint()
        if not placed.where("cluster != previous").count():
            return placed.select("pickup_zone_id", "num_trips", "cluster", "distance")
        means = placed.select("cluster", F.posexplode("profile").alias("cell", "share")).groupBy("cluster", "cell").agg(
            (F.sum(F.col("share").cast(_MEAN)).cast("double") / F.count(F.lit(1))).alias("share"))
        for cluster, cell, share in means.collect():
            centres[cluster - 1] = [*centres[cluster - 1][:cell], share, *centres[cluster - 1][cell + 1:]]
        before = placed.select("pickup_zone_id", "num_trips", "profile", "cluster")
    raise RuntimeError(f"clusters have not settled after {MOST_ROUNDS} rounds")


def zone_profile_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_profile_clusters(load_trips(spark, data_dir))
