"""Flow jobs: origin-destination matrices, busiest pairs, and zone ranking on the flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import week_period
from ..operators.graph import pagerank
from ..operators.joins import broadcast_if_small
from .zones import load_trips, load_zones


def _both_ids(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull())


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    """Trips and amount per (pickup id, dropoff id); null ids are groups of their own."""
    return (trips.groupBy("pickup_zone_id", "dropoff_zone_id")
            .agg(F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_amount")))


def zone_pair_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_flows(load_trips(spark, data_dir))


def borough_pair_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip pairings per (pickup borough, dropoff borough) through the zone lookup.

    Each trip pairs with every zone row of its pickup id and, separately, of
    its dropoff id (one null-borough pairing for a side without a match); it
    yields every combination. Trips are counted per id pair first, so the
    lookup joins touch one row per observed pair.
    """
    pairs = trips.groupBy("pickup_zone_id", "dropoff_zone_id").agg(F.count(F.lit(1)).alias("n"))
    lookup = broadcast_if_small(zones.where(F.col("zone_id").isNotNull()).select("zone_id", "borough"))
    pu = lookup.select(F.col("zone_id").alias("pickup_zone_id"), F.col("borough").alias("pickup_borough"))
    do = lookup.select(F.col("zone_id").alias("dropoff_zone_id"), F.col("borough").alias("dropoff_borough"))
    paired = pairs.join(pu, "pickup_zone_id", "left").join(do, "dropoff_zone_id", "left")
    return (paired.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.sum("n").cast("bigint").alias("num_trips")))


def borough_pair_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_pair_flows(load_trips(spark, data_dir), load_zones(spark, data_dir))


def top_zone_pairs(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest (pickup id, dropoff id) pairs, ties to smaller ids, ranked 1..n.

    The limit is the feature: a top-k over the pair counts, taken per task and
    merged, never a sort of every trip.
    """
    counts = _both_ids(trips).groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("num_trips"))
    top = counts.orderBy(F.col("num_trips").desc(), "pickup_zone_id", "dropoff_zone_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("num_trips").desc(), "pickup_zone_id", "dropoff_zone_id")).cast("int"))
    return ranked.select("rank", "pickup_zone_id", "dropoff_zone_id", "num_trips")


def top_zone_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_zone_pairs(load_trips(spark, data_dir))


def approx_top_zone_pairs(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter pairs: every (pickup id, dropoff id) pair with at least ``share`` of the trips.

    Pair counts are aggregated with map-side combining, so each task ships at
    most one row per pair it saw; on a bounded id domain this costs no more
    than a sketch and the counts are exact.
    """
    both = _both_ids(trips)
    # One row per observed pair, kept so the total and the filter share a single pass over trips.
    counts = (both.groupBy("pickup_zone_id", "dropoff_zone_id").agg(F.count(F.lit(1)).alias("est_trips"))
              .checkpoint())
    total = counts.agg(F.sum("est_trips")).first()[0] or 0
    return counts.where(F.col("est_trips") >= F.lit(share * total))


def approx_top_zone_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_zone_pairs(load_trips(spark, data_dir))


def approx_distinct_zone_pairs_weekly(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per week: exact trips and a HyperLogLog++ estimate of distinct (pickup, dropoff) id pairs."""
    pair = F.when(F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull(),
                  F.struct("pickup_zone_id", "dropoff_zone_id"))
    return (trips.groupBy(week_period("pickup_datetime").alias("period"))
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.approx_count_distinct(pair, rsd).cast("bigint").alias("approx_distinct_pairs")))


def approx_distinct_zone_pairs_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_zone_pairs_weekly(load_trips(spark, data_dir))


def zone_flow_rank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of zones over the pickup-to-dropoff graph weighted by trip counts."""
    edges = (_both_ids(trips).groupBy(F.col("pickup_zone_id").alias("src"), F.col("dropoff_zone_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight")))
    return pagerank(edges, damping, tol).select(F.col("node").cast("int").alias("zone_id"), "score")


def zone_flow_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_flow_rank(load_trips(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

ZONE_PAIR_FLOWS_SQL = """
SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, COUNT(*) AS num_trips,
       SUM(total_amount) AS total_amount
FROM trip_records GROUP BY 1, 2
"""

BOROUGH_PAIR_FLOWS_SQL = """
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, COUNT(*) AS num_trips
FROM trip_records t
LEFT JOIN zone_shapes p ON t.PULocationID = p.LocationID
LEFT JOIN zone_shapes d ON t.DOLocationID = d.LocationID
GROUP BY 1, 2
"""

TOP_ZONE_PAIRS_SQL = """
WITH c AS (SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, COUNT(*) AS num_trips
           FROM trip_records WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_trips DESC, pickup_zone_id, dropoff_zone_id) AS INTEGER) AS rank, *
      FROM c)
SELECT rank, pickup_zone_id, dropoff_zone_id, num_trips FROM r WHERE rank <= 20
"""

APPROX_TOP_ZONE_PAIRS_SQL = """
WITH c AS (SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, COUNT(*) AS est_trips
           FROM trip_records WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE est_trips >= 0.01 * (SELECT SUM(est_trips) FROM c)
"""
