"""Reuse of taxis against a matching found by augmenting paths, and against a queue of waiting taxis."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pytest

from taxilake.plans.fleet import taxi_reuse_by_zone
from taxilake.plans.zones import load_trips

SCHEMA = "pickup_zone_id int, dropoff_zone_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def usable(rows):
    return [r for r in rows if r[0] is not None and r[1] is not None and r[3] > r[2]]


def most_matched(rows, wait):
    """Successors by augmenting paths over all pairs of trips: the most, whatever order they are served in."""
    served_by = {}

    def place(a, tried):
        for b, (zone, _, begins, _) in enumerate(rows):
            if zone == rows[a][1] and rows[a][3] <= begins <= rows[a][3] + wait and b not in tried:
                tried.add(b)
                if b not in served_by or place(served_by[b], tried):
                    served_by[b] = a
                    return True
        return False

    for a in range(len(rows)):
        place(a, set())
    return Counter(rows[b][0] for b in served_by)


def queued(rows, wait):
    """The same number from one queue of free taxis per zone."""
    events = sorted([(r[3], 0, r[1]) for r in rows] + [(r[2], 1, r[0]) for r in rows])
    free, served = defaultdict(deque), Counter()
    for at, is_pickup, zone in events:
        if not is_pickup:
            free[zone].append(at)
            continue
        while free[zone] and free[zone][0] < at - wait:
            free[zone].popleft()
        if free[zone]:
            free[zone].popleft()
            served[zone] += 1
    return served


def check(found, rows, served):
    begins, ends = Counter(r[0] for r in rows), Counter(r[1] for r in rows)
    assert {tuple(r) for r in found} == {(z, begins[z], ends[z], served[z]) for z in begins | ends}
    assert len(found) == len(begins | ends)


@pytest.mark.parametrize(("seed", "wait"), [(1, 30), (2, 30), (3, 0), (4, 90), (5, 7), (6, 60)])
def test_reuse_is_the_greatest_matching(spark, seed, wait):
    rng = random.Random(seed)
    rows = []
    for _ in range(300):  # made-up trips, crowded around whole five minutes and before and after 1970
        begins = dt.datetime(1970, 1, 1) + dt.timedelta(minutes=5 * rng.randint(-60, 60), microseconds=rng.choice([0, 0, 1]))
        rows.append((rng.choice([1, 1, 2, None]), rng.choice([1, 2, 2, 3]), begins, begins + dt.timedelta(minutes=5 * rng.randint(-1, 12))))
    found = taxi_reuse_by_zone(spark.createDataFrame(rows, SCHEMA), wait).collect()
    kept, most = usable(rows), dt.timedelta(minutes=wait)
    served = most_matched(kept, most)
    assert served == queued(kept, most)
    check(found, kept, served)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_reuse_over_the_tables(spark, tables_root, which):
    trips = load_trips(spark, f"{tables_root}/{which}")
    rows = usable(map(tuple, trips.select("pickup_zone_id", "dropoff_zone_id", "pickup_datetime", "dropoff_datetime").collect()))
    check(taxi_reuse_by_zone(trips).collect(), rows, queued(rows, dt.timedelta(minutes=30)))
    assert taxi_reuse_by_zone(trips.where("false")).count() == 0
