"""Partition calendars: complete months and complete Sunday-start weeks of a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CALENDAR_END, CALENDAR_START


def month_calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Complete months in ``[start, end)`` as ``(key, window_start, window_end)``; keys are first days."""
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("s"), F.lit(end).cast("date").alias("e"))
    months = bounds.select(F.explode(F.sequence("s", "e", F.expr("interval 1 month"))).alias("window_start"), "e")
    return (months.withColumn("window_end", F.add_months("window_start", 1))
            .where(F.col("window_end") <= F.col("e"))
            .select(F.date_format("window_start", "yyyy-MM-dd").alias("key"), "window_start", "window_end"))


def week_keys(start: str = CALENDAR_START, end: str = CALENDAR_END) -> list[str]:
    """Sundays that start a complete week inside ``[start, end)``, as ``YYYY-MM-DD``."""
    s = dt.date.fromisoformat(start)
    e = dt.date.fromisoformat(end)
    first = s + dt.timedelta(days=(6 - s.weekday()) % 7)
    keys = []
    k = first
    while k + dt.timedelta(days=7) <= e:
        keys.append(k.isoformat())
        k += dt.timedelta(days=7)
    return keys


def month_keys(start: str = CALENDAR_START, end: str = CALENDAR_END) -> list[str]:
    """``YYYY-MM`` labels of the complete months inside ``[start, end)``."""
    s = dt.date.fromisoformat(start)
    e = dt.date.fromisoformat(end)
    y, m = (s.year, s.month) if s.day == 1 else ((s.year + (s.month == 12)), s.month % 12 + 1)
    out = []
    while True:
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        if dt.date(ny, nm, 1) > e:
            break
        out.append(f"{y:04d}-{m:02d}")
        y, m = ny, nm
    return out


def week_calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Complete Sunday-start weeks in ``[start, end)`` as ``(key, window_start, window_end)``."""
    bounds = spark.range(1).select(
        F.next_day(F.date_sub(F.lit(start).cast("date"), 1), "Sun").alias("s"),
        F.lit(end).cast("date").alias("e"))
    weeks = bounds.select(F.explode(F.sequence("s", "e", F.expr("interval 7 day"))).alias("window_start"), "e")
    return (weeks.withColumn("window_end", F.date_add("window_start", 7))
            .where(F.col("window_end") <= F.col("e"))
            .select(F.date_format("window_start", "yyyy-MM-dd").alias("key"), "window_start", "window_end"))
