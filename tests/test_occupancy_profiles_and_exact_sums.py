"""Occupied taxis, demand clusters and exact weekly totals against plain computations."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random
import struct

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilake.operators.aggregates import weekly_totals
from taxilake.plans import exact_weeks, occupancy, profiles
from taxilake.plans.zones import load_trips


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def bits(x):
    return None if x is None else struct.pack("<d", x)


def test_occupied_taxis_equal_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trip_records AS SELECT * FROM read_parquet('{folder}/trip_records.parquet')")
    expected = {r[0]: r[1:] for r in con.sql(occupancy.OCCUPIED_TAXIS_BY_HOUR_SQL).fetchall()}
    found = occupancy.occupied_taxis_by_hour_job(spark, folder).collect()
    assert len(found) == len(expected)
    for row in found:
        peak, mean = expected[row.hour_start]
        assert row.peak_taxis == peak and math.isclose(row.mean_taxis, mean) and mean <= peak + 1e-9


def test_long_and_adjoining_trips(spark):
    def at(*when):
        return dt.datetime(*when)

    # Made-up trips: one over four years, one before 1970, and two where one ends as the other begins on the hour.
    rows = [(at(2020, 1, 1, 0, 30), at(2024, 1, 1, 0, 15)), (at(1960, 5, 1, 9), at(1960, 5, 1, 10)), (at(2024, 2, 1), at(2024, 2, 1)),
            (at(2024, 3, 1, 9, 30), at(2024, 3, 1, 10)), (at(2024, 3, 1, 10), at(2024, 3, 1, 10, 45)), (at(2024, 3, 2), at(2024, 3, 1))]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {r.hour_start: (r.peak_taxis, r.mean_taxis) for r in occupancy.occupied_taxis_by_hour(trips).collect()}
    assert len(found) == 4 * 365 * 24 + 24 + 1 + 1 + 2
    assert found[at(1960, 5, 1, 9)] == (1, 1.0) and found[at(2022, 7, 7, 7)] == (1, 1.0)
    assert found[at(2024, 3, 1, 9)] == (1, 0.5) and found[at(2024, 3, 1, 10)] == (1, 0.75)
    hours = sum((b - a).total_seconds() for a, b in rows if b > a) / 3600
    assert math.isclose(sum(mean for _, mean in found.values()), hours)
    assert occupancy.occupied_taxis_by_hour(trips.where("false")).count() == 0


def lloyd(counts, k):
    """The same clusters by NumPy; ``counts`` has an array of 168 counts for each id."""
    ids = sorted(counts, key=lambda i: (-counts[i].sum(), i))
    shapes = np.array([counts[i] / counts[i].sum() for i in ids])
    centres, before = shapes[:k].copy(), None
    while True:
        far = np.sqrt(((shapes[:, None] - centres) ** 2).sum(2))
        own = far.argmin(1)
        if before is not None and (own == before).all():
            return {i: (int(counts[i].sum()), int(c) + 1, d) for i, c, d in zip(ids, own, far.min(1), strict=True)}
        before = own
        for c in set(own):
            centres[c] = shapes[own == c].mean(0)


@pytest.mark.parametrize("k", [1, 5])
def test_clusters_equal_numpy(spark, folder, k):
    trips = load_trips(spark, folder)
    counts = {}
    for zone, when in trips.where("pickup_zone_id IS NOT NULL").select("pickup_zone_id", "pickup_datetime").collect():
        counts.setdefault(zone, np.zeros(168))[(when.isoweekday() % 7) * 24 + when.hour] += 1
    found = {r.pickup_zone_id: tuple(r)[1:] for r in profiles.zone_profile_clusters(trips.repartition(7), k).collect()}
    expected = lloyd(counts, k)
    assert {zone: row[:2] for zone, row in found.items()} == {zone: row[:2] for zone, row in expected.items()}
    assert all(math.isclose(found[zone][2], row[2], abs_tol=1e-12) for zone, row in expected.items())


def test_fewer_zones_than_clusters(spark):
    rows = [(4, dt.datetime(2024, 1, 1, 5)), (3, dt.datetime(2024, 1, 8, 5)), (9, dt.datetime(2024, 1, 1, 6))]
    trips = spark.createDataFrame(rows, "pickup_zone_id int, pickup_datetime timestamp_ntz")
    found = sorted(map(tuple, profiles.zone_profile_clusters(trips).collect()))
    assert found == [(3, 1, 1, 0.0), (4, 1, 1, 0.0), (9, 1, 3, 0.0)]  # equal profiles share the first centre
    assert profiles.zone_profile_clusters(trips.where("false")).count() == 0


def test_exact_totals(spark, folder, scratch):
    trips = load_trips(spark, folder)
    week = F.date_trunc("week", "pickup_datetime")
    held = {}
    for r in trips.select(week.alias("week"), *exact_weeks.SUMMED).collect():
        held.setdefault(r.week.date() + dt.timedelta(days=1), []).append(tuple(r)[1:])
    expected = {day: (len(rows), *(bits(math.fsum(own) + 0.0 if (own := [x for x in column if x is not None]) else None)
                                   for column in zip(*rows, strict=True))) for day, rows in held.items()}
    path = f"{scratch}/parts"
    exact_weeks.refresh_weekly_parts(trips.withColumn("total_amount", F.lit(1.0)), path)
    for months in (["2023-01", "2023-05"], [r[0] for r in trips.select("partition_date").distinct().collect()]):
        exact_weeks.refresh_weekly_parts(trips.repartition(5), path, months)  # months reloaded with their true amounts
    found = exact_weeks.exact_weekly_totals(spark.read.schema(exact_weeks.PARTS_SCHEMA).parquet(path)).collect()
    assert {r.period.date(): (r.num_trips, *map(bits, tuple(r)[2:])) for r in found} == expected
    assert {r.period: r.num_trips for r in found} == {r.period: r.num_trips for r in weekly_totals(trips).collect()}


@pytest.mark.parametrize(("values", "total"), [
    ([1e308, 1e308, -1e308], 1e308), ([1e308, 1e308], math.inf), ([0.1] * 10, 1.0), ([5e-324, 1.0, -1.0], 5e-324), ([-0.0], 0.0),
    ([math.inf, 1.0], math.inf), ([math.inf, -math.inf], math.nan), ([math.nan, 1.0], math.nan), ([None], None), ([1e16, 1.0, 1e-9], 1e16 + 2)])
def test_awkward_values(spark, values, total):
    random.shuffle(values)
    rows = [("2024-01", dt.datetime(2024, 1, 3), x, x, x) for x in values]
    trips = spark.createDataFrame(rows, "partition_date string, pickup_datetime timestamp_ntz, passenger_count double, "
                                        "trip_distance double, total_amount double")
    row = exact_weeks.exact_weekly_totals(exact_weeks.weekly_parts(trips)).first()
    assert row.num_trips == len(values)
    if total is not None and math.isnan(total):
        assert math.isnan(row.total_amount)
    else:
        assert bits(row.total_amount) == bits(total)
