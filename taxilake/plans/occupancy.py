"""How many taxis carry passengers at the same time, per clock hour.

Trips become changes of the number of occupied taxis, summed per instant. Each hour's course
is worked out by itself and starts from the number carried over from the hours before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .zones import load_trips

_HOUR = 3_600_000_000  # microseconds
#: Hours whose carried numbers are summed in one task; a longer time is summed from their totals.
_HOURS_TOGETHER = 1000


def occupied_taxis_by_hour(trips: DataFrame) -> DataFrame:
    """hour_start, peak_taxis and mean_taxis of every clock hour in which a taxi is occupied.

    A trip occupies its taxi from pickup up to, but not including, dropoff; trips that do not end after
    they begin are left out. Hours within a long trip have rows even if no trip begins or ends in them.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ends = F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))
    changes = (trips.where("dropoff_datetime > pickup_datetime").select(F.inline(ends))
               .groupBy(F.timestamp_diff("MICROSECOND", epoch, "at").alias("at")).agg(F.sum("change").alias("change"))
               .where("change != 0")
               .select("change", F.expr(f"pmod(at, {_HOUR})").alias("into"), F.expr(f"(at - pmod(at, {_HOUR})) div {_HOUR}").alias("hour")))
    # An hour has as many rows as instants at which the number changes, however many trips there are.
    course = changes.withColumn("taxis", F.sum("change").over(Window.partitionBy("hour").orderBy("into")))
    hours = course.groupBy("hour").agg(
        F.sum("change").alias("change"), F.max("taxis").alias("most"), F.min("into").alias("first"),
        F.sum(F.col("change") * (_HOUR - F.col("into"))).alias("occupied"))

    # What earlier hours carry over, and the hour of the next change: within a stretch of hours, then between stretches.
    own = Window.partitionBy("stretch").orderBy("hour")
    placed = hours.withColumn("stretch", F.expr(f"(hour - pmod(hour, {_HOURS_TOGETHER})) div {_HOURS_TOGETHER}"))
    along = Window.orderBy("stretch")
    stretches = placed.groupBy("stretch").agg(F.sum("change").alias("total"), F.min("hour").alias("start")).select(
        "stretch", (F.sum("total").over(along) - F.col("total")).alias("carried"), F.lead("start").over(along).alias("beyond"))
    carried = (placed.withColumn("before", F.sum("change").over(own) - F.col("change"))
               .withColumn("next", F.lead("hour").over(own)).join(stretches, "stretch")
               .withColumn("before", F.col("before") + F.col("carried")).withColumn("next", F.coalesce("next", "beyond")))

    # Without a change right at its start, an hour begins with the number carried over.
    peak = F.col("before") + F.when(F.col("first") > 0, F.greatest("most", F.lit(0))).otherwise(F.col("most"))
    changing = carried.select("hour", peak.alias("peak_taxis"), (F.col("before") * _HOUR + F.col("occupied")).alias("occupied"))
    after = F.col("before") + F.col("change")
    steady = carried.where((after > 0) & (F.col("next") > F.col("hour") + 1)).select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), after.alias("peak_taxis"),
        (after * _HOUR).alias("occupied"))
    return changing.unionByName(steady).where("peak_taxis > 0").select(
        F.timestamp_add("HOUR", "hour", epoch).alias("hour_start"), F.col("peak_taxis").cast("bigint").alias("peak_taxis"),
        (F.col("occupied") / F.lit(float(_HOUR))).alias("mean_taxis"))


def occupied_taxis_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupied_taxis_by_hour(load_trips(spark, data_dir))


# Reference SQL (DuckDB): every trip is counted in each hour it touches, at the instants when one begins there.
OCCUPIED_TAXIS_BY_HOUR_SQL = """
WITH trips AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trip_records
               WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
parts AS (SELECT h AS hour_start, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
          FROM (SELECT a, b, unnest(range(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h FROM trips)),
peaks AS (SELECT hour_start, max(n) AS peak_taxis
          FROM (SELECT x.hour_start, x.a, count(*) AS n
                FROM (SELECT DISTINCT hour_start, a FROM parts) x
                JOIN parts y ON y.hour_start = x.hour_start AND y.a <= x.a AND y.b > x.a GROUP BY ALL)
          GROUP BY 1)
SELECT hour_start, peak_taxis, mean_taxis FROM peaks
JOIN (SELECT hour_start, sum(epoch_us(b) - epoch_us(a)) / 3600000000 AS mean_taxis FROM parts GROUP BY 1) USING (hour_start)
"""
