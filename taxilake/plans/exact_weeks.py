"""Weekly totals that are the same to the last bit, however trips are ordered, divided or reloaded.

Adding doubles rounds at each step, so the result depends on the order. Here every value is
taken apart into a whole number and a power of two. Whole numbers of one power add up
exactly in any order, so tasks and months can be summed apart; each total is rounded
once, at the end. The stored parts are kept by file month, so that a reloaded month
replaces its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import week_period
from ..session import run_dir
from ..sources.tables import write_metric_table
from .zones import load_trips

SUMMED = ["passenger_count", "trip_distance", "total_amount"]
PARTS_SCHEMA = "period timestamp_ntz, item string, power int, high bigint, low bigint, partition_date string"

#: Powers that stand for values without one.
_NAN, _PLUS, _MINUS = 10_000, 10_001, 10_002
_HALF = 1 << 26


def _exact_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values as power and whole number, the number in two halves whose sums over 2 ** 36 rows fit 64 bits."""
    for batch in batches:
        values = batch["value"].to_numpy(zero_copy_only=False)
        finite = np.isfinite(values)
        fraction, power = np.frexp(np.where(finite, values, 0.0))
        number = np.ldexp(fraction, 53).astype(np.int64)
        power = np.select([np.isnan(values), values == np.inf, values == -np.inf], [_NAN, _PLUS, _MINUS], power - 53)
        high = number >> 26
        yield pa.RecordBatch.from_arrays(
            [batch["partition_date"], batch["period"], batch["item"], pa.array(power.astype(np.int32)), pa.array(high),
             pa.array(number - high * _HALF), batch["n"]], ["partition_date", "period", "item", "power", "high", "low", "n"])


def weekly_parts(trips: DataFrame) -> DataFrame:
    """What a file month's trips add to each week, exactly: per column the sum for every power of two, and the trips."""
    keys = ["partition_date", "period"]
    items = [F.struct(F.lit(name).alias("item"), F.col(name).alias("value")) for name in SUMMED]
    placed = trips.select("partition_date", week_period("pickup_datetime").alias("period"), *SUMMED)
    # Equal values of a week are counted before they leave the JVM.
    values = placed.select(*keys, F.inline(F.array(*items))).where("value IS NOT NULL").groupBy(
        *keys, "item", "value").agg(F.count(F.lit(1)).alias("n"))
    parts = values.mapInArrow(_exact_parts, "partition_date string, period timestamp_ntz, item string, power int, "
                                            "high bigint, low bigint, n bigint")
    sums = parts.groupBy(*keys, "item", "power").agg(F.sum(F.col("high") * F.col("n")).alias("high"),
                                                     F.sum(F.col("low") * F.col("n")).alias("low"))
    counts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("low")).select(
        *keys, F.lit("num_trips").alias("item"), F.lit(0).alias("power"), F.lit(0).cast("bigint").alias("high"), "low")
    return counts.unionByName(sums).select("period", "item", "power", "high", "low", "partition_date")


def refresh_weekly_parts(trips: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Store the parts, or replace only those of the given file months; a month without trips is emptied."""
    rows = trips if months is None else trips.where(F.col("partition_date").isin(months))
    write_metric_table(weekly_parts(rows), path, partition_by="partition_date", replace_values=months)


def rounded_total(parts: list[tuple[int, int, int]]) -> float:
    """The nearest double to the sum of (high * 2 ** 26 + low) * 2 ** power, ties to even."""
    special = {power for power, _, _ in parts if power >= _NAN}
    if special:
        return float("nan") if _NAN in special or len(special) > 1 else float("inf") if _PLUS in special else float("-inf")
    total = sum((Fraction(high * _HALF + low) * Fraction(2) ** power for power, high, low in parts), Fraction(0))
    try:
        return float(total)
    except OverflowError:
        return float("inf") if total > 0 else float("-inf")


def exact_weekly_totals(parts: DataFrame) -> DataFrame:
    """period, num_trips and the rounded sums of passengers, distance and amount; null where all values are null."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: [] for name in ("num_trips", *SUMMED)}
            for items in batch["parts"].to_pylist():
                by_item: dict[str, list] = {name: [] for name in columns}
                for part in items:
                    by_item[part["item"]].append((part["power"], part["high"], part["low"]))
                for name, own in by_item.items():
                    columns[name].append(rounded_total(own) if own else None)
            counts = pa.array([int(n) for n in columns.pop("num_trips")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["period"], counts, *(pa.array(x, pa.float64()) for x in columns.values())],
                                             ["period", "num_trips", *SUMMED])

    sums = parts.groupBy("period", "item", "power").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    # A week has one entry per column and power of two: some thousands at the very most.
    weeks = sums.groupBy("period").agg(F.collect_list(F.struct("item", "power", "high", "low")).alias("parts"))
    return weeks.mapInArrow(total, "period timestamp_ntz, num_trips bigint, " + ", ".join(f"{n} double" for n in SUMMED))


def exact_weekly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible totals of every week, from parts stored by file month."""
    path = f"{run_dir(spark, 'exact_weekly_totals')}/parts"
    refresh_weekly_parts(load_trips(spark, data_dir), path)
    return exact_weekly_totals(spark.read.schema(PARTS_SCHEMA).parquet(path))
