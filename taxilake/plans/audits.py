"""Load audits and data-quality profiles of raw trip records, per file month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_label, month_start
from ..schemas import CALENDAR_END, CALENDAR_START
from ..operators.aggregates import deal_rows
from ..sources.raw import read_table
from .zones import load_trips


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def file_month_totals(trips: DataFrame) -> DataFrame:
    """Per file month: row count, pickup time range and the amount total."""
    return (trips.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        F.sum("total_amount").alias("total_amount")))


def file_month_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_month_totals(load_trips(spark, data_dir))


def pickup_month_totals(trips: DataFrame) -> DataFrame:
    """Trip count and sums per calendar month of pickup, whatever file each row came in."""
    return (trips.groupBy(month_label("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum("passenger_count").alias("passenger_count"),
        F.sum("trip_distance").alias("trip_distance"),
        F.sum("total_amount").alias("total_amount")))


def pickup_month_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_month_totals(load_trips(spark, data_dir))


def late_pickup_audit(records: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Per file month: pickups in the month, before it, after it, or outside the calendar."""
    ts = F.col("tpep_pickup_datetime")
    first = month_start("file_month")
    nxt = F.add_months(first, 1).cast("timestamp_ntz")
    outside = (ts < F.lit(f"{start} 00:00:00").cast("timestamp_ntz")) | \
              (ts >= F.lit(f"{end} 00:00:00").cast("timestamp_ntz"))
    cls = (F.when(outside, "outside").when((ts >= first) & (ts < nxt), "in")
           .when(ts < first, "before").otherwise("after"))
    c = records.select("file_month", cls.alias("cls"))
    return c.groupBy("file_month").agg(
        _count_if(F.col("cls") == "in").alias("in_month"),
        _count_if(F.col("cls") == "before").alias("before_month"),
        _count_if(F.col("cls") == "after").alias("after_month"),
        _count_if(F.col("cls") == "outside").alias("outside_calendar"))


def late_pickup_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_pickup_audit(read_table(spark, data_dir, "trip_records"))


def duplicate_trip_rows(records: DataFrame) -> DataFrame:
    """Per file month: rows, row values occurring twice or more, and surplus copies.

    Rows are equal when every column is (null equal to null). They are dealt over as many tasks as
    their number needs, so that the distinct rows a task remembers do not grow with the table; a row repeated
    millions of times takes the memory of one.
    """
    # Floating values are left out: zeros and NaNs of different bits are equal, but need not be dealt alike.
    exact = [f.name for f in records.schema.fields if not isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    dealt = deal_rows(records, records.count(), *exact)
    copies = dealt.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("file_month").agg(
        F.sum("_copies").alias("num_rows"),
        _count_if(F.col("_copies") >= 2).alias("repeated_groups"),
        F.sum(F.col("_copies") - 1).alias("extra_rows"))


def duplicate_trip_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_trip_rows(read_table(spark, data_dir, "trip_records"))


def trip_quality_profile(records: DataFrame) -> DataFrame:
    """Per file month: counts of common raw-data defects; a row may count under several."""
    pickup = F.col("tpep_pickup_datetime")
    first = month_start("file_month")
    nxt = F.add_months(first, 1).cast("timestamp_ntz")
    return records.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("num_rows"),
        _count_if(F.col("PULocationID").isNull()).alias("null_pickup_zone"),
        _count_if(F.col("passenger_count").isNull()).alias("null_passenger_count"),
        _count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        _count_if(F.col("total_amount") < 0).alias("negative_total"),
        _count_if(F.col("tpep_dropoff_datetime") < pickup).alias("dropoff_before_pickup"),
        _count_if(~((pickup >= first) & (pickup < nxt))).alias("pickup_outside_month"))


def trip_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_quality_profile(read_table(spark, data_dir, "trip_records"))


def duration_seconds() -> F.Column:
    """Dropoff minus pickup in whole seconds (negative when the meter clock is wrong)."""
    return F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")).cast("bigint")


def zone_trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Per non-null pickup id: trips and the mean, least and greatest meter time in seconds."""
    d = trips.where(F.col("pickup_zone_id").isNotNull()).select(
        "pickup_zone_id", duration_seconds().alias("d"))
    return d.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.avg("d").alias("mean_duration_s"),
        F.min("d").alias("min_duration_s"),
        F.max("d").alias("max_duration_s"))


def zone_trip_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_trip_duration_stats(load_trips(spark, data_dir))


def approx_amount_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total amount per file month.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    shuffle carries one summary per month and task; its rank error is at
    most ``n / accuracy``.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (records.where(F.col("total_amount").isNotNull()).groupBy("file_month")
           .agg(F.count(F.lit(1)).alias("num_values"), q.alias("_q")))
    return agg.select("file_month", "num_values", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles(read_table(spark, data_dir, "trip_records"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

FILE_MONTH_TOTALS_SQL = """
SELECT file_month AS partition_date, COUNT(*) AS num_rows, MIN(tpep_pickup_datetime) AS first_pickup,
       MAX(tpep_pickup_datetime) AS last_pickup, SUM(total_amount) AS total_amount
FROM trip_records GROUP BY 1
"""

PICKUP_MONTH_TOTALS_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS num_trips,
       SUM(passenger_count) AS passenger_count, SUM(trip_distance) AS trip_distance,
       SUM(total_amount) AS total_amount
FROM trip_records GROUP BY 1
"""

LATE_PICKUP_AUDIT_SQL = """
WITH c AS (
  SELECT file_month,
         CASE WHEN tpep_pickup_datetime < TIMESTAMP '2023-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2024-04-01'
                THEN 'outside'
              WHEN tpep_pickup_datetime >= CAST(strptime(file_month || '-01', '%Y-%m-%d') AS TIMESTAMP)
               AND tpep_pickup_datetime < CAST(strptime(file_month || '-01', '%Y-%m-%d') AS TIMESTAMP) + INTERVAL 1 MONTH
                THEN 'in'
              WHEN tpep_pickup_datetime < CAST(strptime(file_month || '-01', '%Y-%m-%d') AS TIMESTAMP) THEN 'before'
              ELSE 'after' END AS cls
  FROM trip_records)
SELECT file_month, COUNT(*) FILTER (WHERE cls = 'in') AS in_month,
       COUNT(*) FILTER (WHERE cls = 'before') AS before_month,
       COUNT(*) FILTER (WHERE cls = 'after') AS after_month,
       COUNT(*) FILTER (WHERE cls = 'outside') AS outside_calendar
FROM c GROUP BY 1
"""

DUPLICATE_TRIP_ROWS_SQL = """
WITH g AS (SELECT file_month, COUNT(*) AS copies FROM trip_records
           GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
                    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
                    tip_amount, total_amount, congestion_surcharge, file_month)
SELECT file_month, CAST(SUM(copies) AS BIGINT) AS num_rows, COUNT(*) FILTER (WHERE copies >= 2) AS repeated_groups,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_rows
FROM g GROUP BY 1
"""

TRIP_QUALITY_PROFILE_SQL = """
SELECT file_month, COUNT(*) AS num_rows,
       COUNT(*) FILTER (WHERE PULocationID IS NULL) AS null_pickup_zone,
       COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
       COUNT(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
       COUNT(*) FILTER (WHERE NOT (tpep_pickup_datetime >= CAST(strptime(file_month || '-01', '%Y-%m-%d') AS TIMESTAMP)
             AND tpep_pickup_datetime < CAST(strptime(file_month || '-01', '%Y-%m-%d') AS TIMESTAMP) + INTERVAL 1 MONTH))
         AS pickup_outside_month
FROM trip_records GROUP BY 1
"""

ZONE_TRIP_DURATION_STATS_SQL = """
WITH d AS (SELECT PULocationID AS pickup_zone_id,
                  date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS d
           FROM trip_records WHERE PULocationID IS NOT NULL)
SELECT pickup_zone_id, COUNT(*) AS num_trips, AVG(d) AS mean_duration_s,
       CAST(MIN(d) AS BIGINT) AS min_duration_s, CAST(MAX(d) AS BIGINT) AS max_duration_s
FROM d GROUP BY 1
"""
