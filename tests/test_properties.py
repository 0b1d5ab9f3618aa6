"""Properties: calendar expressions agree with Python's calendar, and results ignore the session time zone."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from taxilake.functions.dates import (day_of_week_num, epoch_millis, hour_of_day, hour_start, parse_request_time,
                                      week_number, week_period)

stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2099, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=60))
def test_calendar_expressions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    rows = df.select("ts", week_period("ts").alias("p"), hour_of_day("ts").alias("h"),
                     day_of_week_num("ts").alias("d"), hour_start("ts").alias("hs"),
                     epoch_millis("ts").alias("ms")).collect()
    for r in rows:
        ts = r["ts"]
        monday = ts.date() - dt.timedelta(days=ts.weekday())
        assert r["p"] == dt.datetime.combine(monday + dt.timedelta(days=1), dt.time())
        assert r["h"] == ts.hour and r["d"] == (ts.weekday() + 1) % 7
        assert r["hs"] == ts.replace(minute=0, second=0, microsecond=0)
        assert r["ms"] == (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
    weeks = df.select(week_period("ts").alias("p")).select("p", week_number("p").alias("w")).collect()
    assert all(r["w"] == r["p"].isocalendar()[1] for r in weeks)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda v: v.strftime("%Y-%m-%d %H:%M:%S")),
    st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 1, 1)).map(lambda v: v.isoformat()),
    st.text(alphabet="0123456789-: /T", min_size=0, max_size=20)), min_size=1, max_size=40))
def test_request_time_parsing_matches_python(spark, texts):
    import re

    shape = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")

    def python_parse(t):
        if not shape.match(t):
            return None
        try:
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S" if len(t) == 19 else "%Y-%m-%d")
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", parse_request_time("s").alias("t")).collect():
        assert r["t"] == python_parse(r["s"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="POLYGNMUTI (),.-0123456789eE ", min_size=0, max_size=60), min_size=1, max_size=30))
def test_wkt_parser_never_fails_and_keeps_shape_invariants(spark, texts):
    from taxilake.functions.wkt import parse_wkt

    df = spark.createDataFrame([(t,) for t in texts], "g string")
    for r in df.select("g", parse_wkt("g").alias("p")).collect():
        if r["p"] is not None:
            assert r["g"].strip().upper().startswith(("POLYGON", "MULTIPOLYGON"))
            assert all(len(ring) >= 1 for poly in r["p"] for ring in poly)
            assert all(pt["x"] is not None and pt["y"] is not None for poly in r["p"] for ring in poly for pt in ring)
