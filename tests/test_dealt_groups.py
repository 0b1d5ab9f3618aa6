"""Groupings over many distinct rows are dealt over as many tasks as the rows need."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from taxilake.operators import aggregates
from taxilake.plans.audits import duplicate_trip_rows
from taxilake.schemas import RAW_TRIP_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_are_counted_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "TASK_ROWS", 10)
    start = dt.datetime(2023, 1, 1)
    # Made-up trips; every seventh differs from another only in the sign of a zero, which does not count.
    rows = [(1, start + dt.timedelta(minutes=i % 40), start + dt.timedelta(hours=1), None, -0.0 if i % 7 == 0 else 0.0, 1.0, "N",
             5, None, 1, 1.0, 1.0, 1.0, 1.0, f"2023-0{1 + i % 2}") for i in range(95)]
    found = duplicate_trip_rows(spark.createDataFrame(rows, RAW_TRIP_SCHEMA))
    plan = plan_of(found)
    copies = Counter(rows)
    expected = {month: (sum(n for row, n in copies.items() if row[-1] == month),
                        sum(n > 1 for row, n in copies.items() if row[-1] == month),
                        sum(n - 1 for row, n in copies.items() if row[-1] == month)) for month in ("2023-01", "2023-02")}
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == expected
    assert ", 10), REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 2
