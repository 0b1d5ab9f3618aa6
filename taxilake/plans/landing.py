"""Landing-log jobs: which feed months are stale, and a summary of download attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import month_keys
from ..sources.raw import read_table


def stale_months(landed: DataFrame, loads: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Feed months landed but never loaded successfully, or landed again after their last successful load.

    Only calendar months count (default: the partition calendar). Equal times
    are not stale; loads without a landing give nothing.
    """
    months = months if months is not None else month_keys()
    last_landed = (landed.where(F.col("fetched_month").isin(months))
                   .groupBy("feed", "fetched_month").agg(F.max("landed_at").alias("last_landed_at")))
    last_loaded = (loads.where(F.col("status") == "success")
                   .groupBy("feed", "fetched_month").agg(F.max("loaded_at").alias("last_loaded_at")))
    joined = last_landed.join(last_loaded, ["feed", "fetched_month"], "left")
    return joined.where(F.col("last_loaded_at").isNull() | (F.col("last_landed_at") > F.col("last_loaded_at")))


def stale_trip_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_months(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "trip_loads"))


def latest_landings(landed: DataFrame) -> DataFrame:
    """Per (feed, month): attempts, failures, and the time, status and size of the latest attempt."""
    latest = F.max(F.struct("landed_at", "landing_id", "http_status", "size_bytes")).alias("_l")
    agg = landed.groupBy("feed", "fetched_month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).alias("failures"),
        latest)
    return agg.select("feed", "fetched_month", "attempts", "failures",
                      F.col("_l.landed_at").alias("last_landed_at"),
                      F.col("_l.http_status").alias("last_status"),
                      F.col("_l.size_bytes").alias("last_size_bytes"))


def latest_landings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_landings(read_table(spark, data_dir, "landed_files"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

STALE_TRIP_MONTHS_SQL = """
WITH l AS (SELECT feed, fetched_month, MAX(landed_at) AS last_landed_at FROM landed_files
           WHERE fetched_month IN (SELECT strftime(m, '%Y-%m') FROM range(TIMESTAMP '2023-01-01',
                                   TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) r(m))
           GROUP BY 1, 2),
s AS (SELECT feed, fetched_month, MAX(loaded_at) AS last_loaded_at FROM trip_loads
      WHERE status = 'success' GROUP BY 1, 2)
SELECT l.feed, l.fetched_month, l.last_landed_at, s.last_loaded_at
FROM l LEFT JOIN s USING (feed, fetched_month)
WHERE s.last_loaded_at IS NULL OR l.last_landed_at > s.last_loaded_at
"""

LATEST_LANDINGS_SQL = """
SELECT feed, fetched_month, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE http_status <> 200) AS failures,
       arg_max(landed_at, (landed_at, landing_id)) AS last_landed_at,
       arg_max(http_status, (landed_at, landing_id)) AS last_status,
       arg_max(size_bytes, (landed_at, landing_id)) AS last_size_bytes
FROM landed_files GROUP BY 1, 2
"""
