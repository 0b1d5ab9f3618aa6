"""Table replacement rules, request validation and change detection, and stream restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxilake.operators.conform import trips_from_records
from taxilake.plans.weekly import weekly_totals_all
from taxilake.schemas import RAW_TRIP_SCHEMA, REQUEST_POLL_SCHEMA
from taxilake.sources.raw import read_table
from taxilake.streaming import trip_streams

T = dt.datetime


def raw_rows(spark, month, n, start=0):
    rows = [(1, T(2023, int(month[-2:]), 1 + i % 28, 8), T(2023, int(month[-2:]), 1 + i % 28, 8, 30), 1.0, 2.0,
             1.0, "N", 100 + i % 3, 200, 1, 10.0, 1.0, 12.0, 2.5, month) for i in range(start, start + n)]
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def write_raw(df, path):
    df.drop("file_month").write.mode("overwrite").parquet(path)
    return path


def polls_df(spark):
    rows = [
        (1, T(2023, 1, 1, 0), "d/a.json", T(2022, 12, 31), True),
        (1, T(2023, 1, 1, 0), "d/b.json", T(2022, 12, 31), True),
        (1, T(2023, 1, 1, 0), "d/archive", T(2022, 12, 31), False),
        (2, T(2023, 1, 2, 0), "d/a.json", T(2023, 1, 1, 12), True),
        (2, T(2023, 1, 2, 0), "d/note.txt", T(2023, 1, 1, 12), True),
        (3, T(2023, 1, 3, 0), "d/a.json", T(2023, 1, 1, 6), True),
        (3, T(2023, 1, 3, 0), "d/b.json", T(2022, 12, 31), True),
        (4, T(2023, 1, 4, 0), "d/note.txt", T(2023, 1, 1, 12), True),
        (5, T(2023, 1, 5, 0), "d/b.json", T(2022, 12, 31), True),
        (6, T(2023, 1, 1, 0), "e/x.json", T(2022, 12, 31), True),
    ]
    return spark.createDataFrame(rows, REQUEST_POLL_SCHEMA)


def test_trip_streams_resume_exactly_once(spark, scratch, small_dir):
    records = read_table(spark, small_dir, "trip_records")
    months = sorted(r[0] for r in records.select("file_month").distinct().collect())
    land = f"{scratch}/landing"
    records.where(F.col("file_month").isin(months[:5])).write.parquet(f"{land}/a")
    table, cp = f"{scratch}/trips", f"{scratch}/cp"
    log, cp2 = f"{scratch}/weekly", f"{scratch}/cp2"
    stream_src = spark.readStream.schema(RAW_TRIP_SCHEMA).option("recursiveFileLookup", "true")
    trip_streams.stream_trip_appends(stream_src.parquet(land), table, cp)
    trip_streams.stream_weekly_totals(stream_src.parquet(land), log, cp2, compact_every=2)
    records.where(F.col("file_month").isin(months[5:10])).write.parquet(f"{land}/b")
    trip_streams.stream_trip_appends(stream_src.parquet(land), table, cp)
    trip_streams.stream_trip_appends(stream_src.parquet(land), table, cp)
    for m in months[10:]:
        records.where(F.col("file_month") == m).write.parquet(f"{land}/c{m}")
        trip_streams.stream_weekly_totals(stream_src.parquet(land), log, cp2, compact_every=2)
    trip_streams.stream_trip_appends(stream_src.parquet(land), table, cp)
    assert trip_streams.read_streamed_trips(spark, table).count() == records.count()
    streamed = {r["period"]: (r["num_trips"], round(r["total_amount"] or 0, 4))
                for r in trip_streams.current_weekly_totals(spark, log).collect()}
    batch = {r["period"]: (r["num_trips"], round(r["total_amount"] or 0, 4))
             for r in weekly_totals_all(trips_from_records(records)).collect()}
    assert streamed == batch


def test_stale_file_months_follow_the_landing_and_load_logs(spark):
    from taxilake.plans.ingest import stale_file_months

    landed = spark.createDataFrame(
        [(1, "f", "2023-01", T(2023, 2, 1)), (2, "f", "2023-02", T(2023, 3, 1)), (3, "f", "2023-02", T(2023, 5, 1)),
         (4, "g", "2023-03", T(2023, 4, 1)), (5, "f", "2022-12", T(2023, 1, 1))],
        "landing_id bigint, feed string, fetched_month string, landed_at timestamp_ntz")
    loads = spark.createDataFrame(
        [(1, "f", "2023-01", T(2023, 2, 2), "success"), (2, "f", "2023-02", T(2023, 3, 2), "success"),
         (3, "f", "2023-02", T(2023, 6, 1), "failure")],
        "load_id bigint, feed string, fetched_month string, loaded_at timestamp_ntz, status string")
    assert stale_file_months(landed, loads, "f") == ["2023-02"]
    assert stale_file_months(landed, loads, "g") == ["2023-03"]
