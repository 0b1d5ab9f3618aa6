"""Weekly jobs: totals per Tuesday-labelled Monday-to-Sunday week, and their variants.

A week has three dates: its Sunday key, its Monday-to-Sunday pickup span and
its Tuesday label (``period``). Key K covers pickups in ``[K+1 day, K+8 days)``
and is labelled ``K+2 days``. Trips are placed by pickup time, never by the
month of the file they came in.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import week_period
from ..operators.aggregates import weekly_sums, weekly_totals, with_period
from ..operators.calendar import week_keys
from ..operators.joins import broadcast_if_small, join_pickup_zone
from ..operators.sorts import sort_results
from ..schemas import WEEKLY_SCHEMA
from ..session import run_dir
from ..sources.tables import write_metric_table
from .zones import load_trips, load_zones

WEEKLY_COLUMNS = [f.name for f in WEEKLY_SCHEMA.fields]


def _ntz(day: dt.date):
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def filter_week_keys(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Trips in the weeks of the given Sunday keys, with their ``period`` label.

    The outer pickup range is written on the raw column so it reaches the
    Parquet scan; the exact week test is on the label.
    """
    days = sorted(dt.date.fromisoformat(k) for k in keys)
    lo, hi = days[0] + dt.timedelta(days=1), days[-1] + dt.timedelta(days=8)
    labels = [(d + dt.timedelta(days=2)).isoformat() for d in days]
    ranged = trips.where((F.col("pickup_datetime") >= _ntz(lo)) & (F.col("pickup_datetime") < _ntz(hi)))
    return with_period(ranged).where(F.col("period").cast("date").cast("string").isin(labels))


def trips_by_week(trips: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Weekly count and sums for the given Sunday keys (default: the calendar's weeks), by period."""
    keys = keys if keys is not None else week_keys()
    if not keys:
        return trips.sparkSession.createDataFrame([], WEEKLY_SCHEMA)
    return sort_results(weekly_totals(filter_week_keys(trips, keys)), ["period"])


def publish_trips_by_week(trips: DataFrame, path: str, keys: list[str] | None = None) -> int:
    """Write each key's row to that key's week partition, replacing only those keys; return rows written."""
    keys = keys if keys is not None else week_keys()
    result = trips_by_week(trips, keys).withColumn(
        "week_key", F.date_sub(F.col("period").cast("date"), 2).cast("string"))
    write_metric_table(result, path, partition_by="week_key", replace_values=keys)
    return read_weekly_table(trips.sparkSession, path).where(F.col("week_key").isin(keys)).count()


def read_weekly_table(spark: SparkSession, path: str, partition_column: str = "week_key") -> DataFrame:
    """A stored weekly table, its partition key kept as text."""
    schema = T.StructType(WEEKLY_SCHEMA.fields + [T.StructField(partition_column, T.StringType())])
    return spark.read.schema(schema).parquet(path)


def trips_by_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals of the 65 calendar weeks, stored per week key and read back in period order."""
    path = f"{run_dir(spark, 'trips_by_week')}/trips_by_week"
    publish_trips_by_week(load_trips(spark, data_dir), path)
    return read_weekly_table(spark, path).select(*WEEKLY_COLUMNS).orderBy("period")


def weekly_totals_all(trips: DataFrame) -> DataFrame:
    """Weekly totals over every trip, one row per period that holds a pickup."""
    return weekly_totals(trips)


def weekly_totals_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_totals_all(load_trips(spark, data_dir))


def weekly_totals_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Weekly count and sums per pickup borough, a trip counting once per zone row of its id.

    Trips are summed per (period, pickup id) first, then joined to the small
    lookup; unmatched and null ids keep one pairing with a null borough.
    """
    per_id = weekly_sums(with_period(trips), "pickup_zone_id")
    paired = join_pickup_zone(per_id, zones.select("zone_id", F.col("borough").alias("pickup_borough")))
    return (paired.groupBy("period", "pickup_borough").agg(
        F.sum("num_trips").cast("bigint").alias("num_trips"),
        F.sum("passenger_count").alias("passenger_count"),
        F.sum("trip_distance").alias("trip_distance"),
        F.sum("total_amount").alias("total_amount")))


def weekly_totals_by_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_totals_by_borough(load_trips(spark, data_dir), load_zones(spark, data_dir))


def weekly_payment_mix(trips: DataFrame) -> DataFrame:
    """Trips and amount per (period, payment type); a null type is a group of its own."""
    return (with_period(trips).groupBy("period", "payment_type")
            .agg(F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_amount")))


def weekly_payment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_payment_mix(load_trips(spark, data_dir))


def weekly_zone_counts(trips: DataFrame) -> DataFrame:
    """Pickups per (period, pickup id); a null id is a group of its own."""
    return (with_period(trips).groupBy("period", "pickup_zone_id")
            .agg(F.count(F.lit(1)).alias("num_trips")))


def weekly_zone_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_zone_counts(load_trips(spark, data_dir))


def top_zones_per_week(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup ids of every week, ties to the smaller id.

    The ranking window runs over the per-week zone counts, one row per
    (week, id), never over trips.
    """
    counts = weekly_zone_counts(trips.where(F.col("pickup_zone_id").isNotNull()))
    order = Window.partitionBy("period").orderBy(F.col("num_trips").desc(), F.col("pickup_zone_id"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n)
            .select("period", "rank", "pickup_zone_id", "num_trips"))


def top_zones_per_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_zones_per_week(load_trips(spark, data_dir))


def week_over_week_change(weekly: DataFrame) -> DataFrame:
    """Each week's count beside the count of the week exactly seven days earlier.

    Every count is sent to its own week and to the next one and both are put together per
    week, so a missing week gives null rather than the previous row, and weeks are computed once.
    """
    sent = weekly.select(F.explode(F.array(
        F.struct("period", "num_trips", F.lit(None).cast("bigint").alias("prev_num_trips")),
        F.struct((F.col("period") + F.expr("INTERVAL 7 DAYS")).alias("period"),
                 F.lit(None).cast("bigint").alias("num_trips"), F.col("num_trips").alias("prev_num_trips")))).alias("w"))
    return (sent.select("w.*").groupBy("period")
            .agg(F.max("num_trips").alias("num_trips"), F.max("prev_num_trips").alias("prev_num_trips"))
            .where(F.col("num_trips").isNotNull())
            .withColumn("change", F.col("num_trips") - F.col("prev_num_trips")))


def week_over_week_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return week_over_week_change(weekly_totals_all(load_trips(spark, data_dir)))


def cumulative_weekly_trips(weekly: DataFrame) -> DataFrame:
    """Running total of trips over weeks in time order.

    The window has one row per calendar week, however many trips there are.
    """
    so_far = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select("period", "num_trips", F.sum("num_trips").over(so_far).alias("running_trips"))


def cumulative_weekly_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_weekly_trips(weekly_totals_all(load_trips(spark, data_dir)))


def affected_weeks(trip_versions: list[DataFrame], months: list[str]) -> DataFrame:
    """Distinct periods of every row tagged with a reloaded month, over old and new versions."""
    if not months:
        return trip_versions[0].sparkSession.createDataFrame([], "period timestamp_ntz")
    rows = None
    for df in trip_versions:
        part = df.where(F.col("partition_date").isin(months)).select("pickup_datetime")
        rows = part if rows is None else rows.unionByName(part)
    return rows.select(week_period("pickup_datetime").alias("period")).distinct()


def latest_month(trips: DataFrame) -> list[str]:
    """The newest file month present, as a one-item list (empty for an empty table)."""
    m = trips.agg(F.max("partition_date")).first()[0]
    return [m] if m else []


def affected_weeks_after_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks touched by reloading the newest file month of the trips."""
    trips = load_trips(spark, data_dir)
    return affected_weeks([trips], latest_month(trips))


#: Pickup ranges that are pushed to one scan; beyond that the closest ones are merged.
MOST_RANGES = 32


def pickups_of_periods(trips: DataFrame, periods: DataFrame) -> DataFrame:
    """Trips in ranges of pickup times that cover the given periods, for the scan to skip the rest.

    Weeks in a row make one range. ``periods`` has one row per week.
    """
    epoch = F.lit("1970-01-01").cast("date")
    days = sorted(r[0] for r in periods.where("period IS NOT NULL").select(
        F.datediff(F.col("period").cast("date"), epoch)).distinct().collect())
    if not days:
        return trips.where(F.lit(False))
    gaps = sorted((i for i in range(1, len(days)) if days[i] - days[i - 1] > 7),
                  key=lambda i: days[i - 1] - days[i])[:MOST_RANGES - 1]
    starts = [0, *sorted(gaps), len(days)]

    def midnight(day: int) -> Column:
        return F.date_add(epoch, day).cast("timestamp_ntz")

    # A period is labelled with its Tuesday and begins on the Monday before.
    ranges = [(F.col("pickup_datetime") >= midnight(days[a] - 1)) & (F.col("pickup_datetime") < midnight(days[b - 1] + 6))
              for a, b in zip(starts, starts[1:], strict=False)]
    return trips.where(reduce(or_, ranges))


def weekly_totals_for_periods(trips: DataFrame, periods: DataFrame) -> DataFrame:
    """Weekly totals restricted to the given periods (a small list), reading only their pickup ranges."""
    return weekly_totals(with_period(pickups_of_periods(trips, periods))
                         .join(broadcast_if_small(periods), "period", "left_semi").drop("period"))


def refresh_weekly_totals(stored_path: str, trips_after: DataFrame, affected: DataFrame) -> None:
    """Recompute only the affected periods of a stored weekly table partitioned by ``week_key``.

    Affected periods are recomputed from the trips after the reload and
    written over their own partitions; an affected period that lost all its
    trips is emptied; every other stored partition is left untouched.
    """
    periods = affected.select("period").distinct().checkpoint()
    fresh = weekly_totals_for_periods(trips_after, periods)
    keyed = fresh.withColumn("week_key", F.col("period").cast("date").cast("string"))
    values = [r[0] for r in periods.select(F.col("period").cast("date").cast("string")).collect()]
    write_metric_table(keyed, stored_path, partition_by="week_key", replace_values=values)


def store_weekly_totals(trips: DataFrame, path: str) -> None:
    """Write the full weekly totals table partitioned by ``week_key`` (the Tuesday label's date)."""
    keyed = weekly_totals(trips).withColumn("week_key", F.col("period").cast("date").cast("string"))
    write_metric_table(keyed, path, partition_by="week_key")


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

_PERIOD = "CAST(CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) + 1 AS TIMESTAMP)"

WEEKLY_TOTALS_ALL_SQL = f"""
WITH w AS (SELECT {_PERIOD} AS period, COUNT(*) AS num_trips, SUM(passenger_count) AS passenger_count,
                  SUM(trip_distance) AS trip_distance, SUM(total_amount) AS total_amount
           FROM trip_records GROUP BY 1)
SELECT period, num_trips, passenger_count, trip_distance, total_amount,
       CAST(weekofyear(period) AS BIGINT) AS week_number, CAST(year(period) AS BIGINT) AS year
FROM w
"""

TRIPS_BY_WEEK_SQL = f"""
WITH keys AS (SELECT CAST(k AS DATE) AS k FROM range(DATE '2023-01-01', DATE '2024-03-25', INTERVAL 7 DAY) r(k)),
w AS (SELECT CAST(keys.k + 2 AS TIMESTAMP) AS period, COUNT(*) AS num_trips,
             SUM(passenger_count) AS passenger_count, SUM(trip_distance) AS trip_distance,
             SUM(total_amount) AS total_amount
      FROM trip_records t JOIN keys
        ON t.tpep_pickup_datetime >= CAST(keys.k + 1 AS TIMESTAMP)
       AND t.tpep_pickup_datetime < CAST(keys.k + 8 AS TIMESTAMP)
      GROUP BY 1)
SELECT period, num_trips, passenger_count, trip_distance, total_amount,
       CAST(weekofyear(period) AS BIGINT) AS week_number, CAST(year(period) AS BIGINT) AS year
FROM w ORDER BY period
"""

WEEKLY_TOTALS_BY_BOROUGH_SQL = f"""
SELECT {_PERIOD} AS period, z.borough AS pickup_borough, COUNT(*) AS num_trips,
       SUM(passenger_count) AS passenger_count, SUM(trip_distance) AS trip_distance,
       SUM(total_amount) AS total_amount
FROM trip_records t LEFT JOIN zone_shapes z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""

WEEKLY_PAYMENT_MIX_SQL = f"""
SELECT {_PERIOD} AS period, CAST(payment_type AS INTEGER) AS payment_type, COUNT(*) AS num_trips,
       SUM(total_amount) AS total_amount
FROM trip_records GROUP BY 1, 2
"""

WEEKLY_ZONE_COUNTS_SQL = f"""
SELECT {_PERIOD} AS period, PULocationID AS pickup_zone_id, COUNT(*) AS num_trips
FROM trip_records GROUP BY 1, 2
"""

TOP_ZONES_PER_WEEK_SQL = f"""
WITH c AS (SELECT {_PERIOD} AS period, PULocationID AS pickup_zone_id, COUNT(*) AS num_trips
           FROM trip_records WHERE PULocationID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY period ORDER BY num_trips DESC, pickup_zone_id)
                     AS INTEGER) AS rank FROM c)
SELECT period, rank, pickup_zone_id, num_trips FROM r WHERE rank <= 10
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH w AS (SELECT {_PERIOD} AS period, COUNT(*) AS num_trips FROM trip_records GROUP BY 1)
SELECT a.period, a.num_trips, b.num_trips AS prev_num_trips, a.num_trips - b.num_trips AS change
FROM w a LEFT JOIN w b ON b.period = a.period - INTERVAL 7 DAY
"""

CUMULATIVE_WEEKLY_TRIPS_SQL = f"""
WITH w AS (SELECT {_PERIOD} AS period, COUNT(*) AS num_trips FROM trip_records GROUP BY 1)
SELECT period, num_trips,
       CAST(SUM(num_trips) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_trips
FROM w
"""

AFFECTED_WEEKS_AFTER_RELOAD_SQL = f"""
SELECT DISTINCT {_PERIOD} AS period FROM trip_records
WHERE file_month = (SELECT MAX(file_month) FROM trip_records)
"""
