"""How many pickups a taxi could serve that had just become free in the same zone.

Serving pickups in time order, each by the taxi that has waited longest, serves the most. The
number of taxis already taken then only rises, between those that have left and those that have
come, so what a stretch of time does to it is one shift between two bounds. Stretches are worked
out side by side and joined per zone afterwards: no task sees all the trips of a busy zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .zones import load_trips

_MINUTE = 60_000_000  # microseconds


def _serve(taken: Column, call: Column) -> Column:
    """What the stretch up to and with the pickups of one instant does, from what it did before them.

    ``taken`` turns the taxis taken at the start, t, into those taken now: t kept between ``low`` and ``high``, plus
    ``shift``. ``served`` counts the pickups served if t is 0; each taxi above ``high`` at the start is one fewer.
    """
    low = F.least(F.greatest(taken["low"], call["gone"] - taken["shift"]), taken["high"])
    left = F.greatest(taken["shift"], call["gone"] - taken["high"])
    shift = F.least(left + call["pickups"], call["come"] - low)
    high = F.greatest(low, F.least(taken["high"], call["come"] - call["pickups"] - left))
    return F.struct(low.alias("low"), high.alias("high"), shift.alias("shift"), (taken["served"] + shift - left).alias("served"))


def _follow(so_far: Column, stretch: Column) -> Column:
    """Pickups served up to and with a stretch, and how many of its own dropoffs are taken at its end."""
    zero = F.lit(0).cast("bigint")
    taken = F.when(stretch["stretch"] == so_far["stretch"] + 1, so_far["taken"]).otherwise(zero)
    after = F.least(F.greatest(taken, stretch["low"]), stretch["high"]) + stretch["shift"] - stretch["earlier"]
    return F.struct(stretch["stretch"].alias("stretch"), F.greatest(after, zero).alias("taken"),
                    (so_far["served"] + stretch["served"] - F.greatest(taken - stretch["high"], zero)).alias("served"))


def taxi_reuse_by_zone(trips: DataFrame, wait_minutes: int = 30) -> DataFrame:
    """zone_id, num_pickups, num_dropoffs and num_reused of every zone in which a trip begins or ends.

    A taxi can serve a pickup in the zone of its dropoff, at that instant or up to ``wait_minutes`` after it;
    num_reused is the greatest number of pickups served so. The number of trips less the sum of num_reused is
    the smallest fleet. Trips without both zone ids, or that do not end after they begin, are left out.
    """
    wait = wait_minutes * _MINUTE
    length = max(wait, 60 * _MINUTE)  # taxis wait no longer than into the next stretch
    zero = F.lit(0).cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ends = F.array(
        F.struct(F.col("pickup_zone_id").alias("zone_id"), F.col("pickup_datetime").alias("at"), F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs")),
        F.struct(F.col("dropoff_zone_id").alias("zone_id"), F.col("dropoff_datetime").alias("at"), F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs")))
    instants = (trips.where("dropoff_datetime > pickup_datetime AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL")
                .select(F.inline(ends)).groupBy("zone_id", F.timestamp_diff("MICROSECOND", epoch, "at").alias("at"))
                .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")))

    # Dropoffs count in their own stretch and, as earlier ones, in the next.
    placed = (instants.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).where("later = 0 OR dropoffs > 0")
              .select("zone_id", "at", "later", "dropoffs", F.expr("IF(later = 0, pickups, 0)").alias("pickups"),
                      F.expr(f"(at - pmod(at, {length})) div {length} + later").alias("stretch")))
    by_time = Window.partitionBy("zone_id", "stretch").orderBy("at")
    seen = placed.withColumns({
        "come": F.sum("dropoffs").over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "gone": F.coalesce(F.sum("dropoffs").over(by_time.rangeBetween(Window.unboundedPreceding, -wait - 1)), zero)})
    # A stretch has as many calls as instants with a pickup, however many trips there are.
    stretches = seen.groupBy("zone_id", "stretch").agg(
        F.sum("pickups").alias("num_pickups"), F.sum(F.expr("IF(later = 0, dropoffs, 0)")).alias("num_dropoffs"),
        F.sum(F.expr("IF(later = 1, dropoffs, 0)")).alias("earlier"),
        F.array_sort(F.collect_list(F.when(F.col("pickups") > 0, F.struct("at", "pickups", "gone", "come")))).alias("calls"))
    start = F.struct(zero.alias("low"), F.col("earlier").alias("high"), zero.alias("shift"), zero.alias("served"))
    effects = stretches.withColumn("effect", F.aggregate("calls", start, _serve))

    none_yet = F.struct(F.lit(None).cast("bigint").alias("stretch"), zero.alias("taken"), zero.alias("served"))
    return (effects.groupBy("zone_id").agg(
                F.sum("num_pickups").alias("num_pickups"), F.sum("num_dropoffs").alias("num_dropoffs"),
                F.array_sort(F.collect_list(F.when(F.size("calls") > 0, F.struct("stretch", "earlier", "effect.*")))).alias("stretches"))
            .select("zone_id", "num_pickups", "num_dropoffs",
                    F.aggregate("stretches", none_yet, _follow, lambda end: end["served"]).alias("num_reused")))


def taxi_reuse_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi_reuse_by_zone(load_trips(spark, data_dir))
