"""Refreshes that follow every load, and jobs that read the trips once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from taxilake.plans import audits, weekly
from taxilake.plans.zones import load_trips, load_zones, trips_by_zone


@pytest.mark.parametrize("job", [
    audits.duplicate_trip_rows_job, weekly.week_over_week_change_job, weekly.cumulative_weekly_trips_job,
    ])
def test_trips_are_scanned_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def _requests(spark, rows):
    return spark.createDataFrame(rows, "path string, borough string, start_date string, end_date string").withColumn(
        "modified_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


def test_affected_weeks_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # show all filters
    trips = load_trips(spark, small_dir)
    periods = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'0202-01-05', TIMESTAMP_NTZ'2023-01-10', "
                        "TIMESTAMP_NTZ'2023-01-17')) AS period")
    totals = weekly.weekly_totals_for_periods(trips, periods)
    pushed = [line for line in totals._jdf.queryExecution().executedPlan().toString().splitlines()
              if "PushedFilters" in line and "2023-01-09" in line]
    assert pushed and "2023-01-23" in pushed[0] and "0202-01-0" in pushed[0]
    every = weekly.weekly_totals(trips).join(periods, "period", "left_semi")
    assert sorted(totals.select("period", "num_trips").collect()) == sorted(every.select("period", "num_trips").collect())
