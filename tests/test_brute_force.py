"""Jobs without reference SQL, checked against brute-force Python over the same rows or round trips."""

from __future__ import annotations

import json
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilake.functions.wkt import parse_wkt
from taxilake.plans import audits, flows, zones
from taxilake.sources.raw import read_table

BOROUGHS = {"Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island"}
TIME_SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")


def _python_time_ok(text):
    import datetime as dt

    if not isinstance(text, str) or not TIME_SHAPE.match(text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if len(text) == 19 else "%Y-%m-%d")
        return True
    except ValueError:
        return False


def _python_validate(path, body):
    name = path.split("/", 1)[1]
    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (name.split(".")[0], None, None, None, False)
    fields = [obj.get(k) if isinstance(obj.get(k), str) else None for k in ("borough", "start_date", "end_date")]
    label = obj["filename"] if isinstance(obj.get("filename"), str) else name
    ok = fields[0] in BOROUGHS and _python_time_ok(fields[1]) and _python_time_ok(fields[2])
    return (label.split(".")[0], *fields, ok)


def _is_request_file(path, size):
    parts = path.split("/")
    return (len(parts) == 2 and parts[1].endswith(".json") and not parts[1].startswith(("_", "."))
            and size > 0)


def test_shapes_round_trip_through_wkt(spark):
    rng = random.Random(5)
    shapes, texts = [], []
    for _ in range(40):
        polys = []
        for _ in range(rng.randint(1, 3)):
            rings = []
            for _ in range(rng.randint(1, 3)):
                pts = [(round(rng.uniform(-74.3, -73.6), rng.randint(0, 15)), round(rng.uniform(40.4, 41.0), 14))
                       for _ in range(rng.randint(3, 30))]
                rings.append(pts + [pts[0]])
            polys.append(rings)
        shapes.append(polys)

        def ring_text(ring):
            return "(" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + ")"

        if len(polys) == 1 and rng.random() < 0.5:
            texts.append("POLYGON (" + ", ".join(ring_text(r) for r in polys[0]) + ")")
        else:
            texts.append("MULTIPOLYGON (" + ", ".join("(" + ", ".join(ring_text(r) for r in p) + ")"
                                                      for p in polys) + ")")
    df = spark.createDataFrame(list(enumerate(texts)), "id int, g string")
    parsed = {r["id"]: r["p"] for r in df.select("id", parse_wkt("g").alias("p")).collect()}
    for i, polys in enumerate(shapes):
        got = [[[(pt["x"], pt["y"]) for pt in ring] for ring in poly] for poly in parsed[i]]
        assert got == polys


def test_map_layer_matches_python_bounds_and_colours(spark, small_dir):
    by_zone = zones.trips_by_zone(zones.load_trips(spark, small_dir), zones.load_zones(spark, small_dir))
    rows = by_zone.collect()
    lo, hi = min(r["num_trips"] for r in rows), max(r["num_trips"] for r in rows)
    parsed = {r["geometry"]: r["p"] for r in by_zone.select("geometry", parse_wkt("geometry").alias("p")).collect()}
    expected = set()
    for r in rows:
        polys = parsed[r["geometry"]]
        if polys is None:
            continue
        xs = [p["x"] for poly in polys for ring in poly for p in ring]
        ys = [p["y"] for poly in polys for ring in poly for p in ring]
        if min(xs) <= -73.90 and max(xs) >= -74.05 and min(ys) <= 40.82 and max(ys) >= 40.70:
            colour = 0.0 if hi == lo else (r["num_trips"] - lo) / (hi - lo)
            expected.add((r["zone"], r["num_trips"], min(xs), max(ys), round(colour, 12)))
    got = {(r["zone"], r["num_trips"], r["min_x"], r["max_y"], round(r["color_position"], 12))
           for r in zones.zone_map_layer(by_zone).collect()}
    assert got == expected and got


def test_parsed_zone_shapes_counts_agree_with_text(spark, small_dir):
    for r in zones.parse_zone_shapes_job(spark, small_dir).collect():
        if r["polygons"] is None:
            assert r["n_polygons"] is None and r["min_x"] is None
        else:
            assert r["n_polygons"] == len(r["polygons"])
            assert r["n_rings"] == sum(len(p) for p in r["polygons"])
            assert all(ring[0] == ring[-1] for poly in r["polygons"] for ring in poly)


def test_pagerank_matches_power_iteration(spark, small_dir):
    trips = zones.load_trips(spark, small_dir)
    got = {r["zone_id"]: r["score"] for r in flows.zone_flow_rank(trips).collect()}
    edges = (trips.where("pickup_zone_id is not null and dropoff_zone_id is not null")
             .groupBy("pickup_zone_id", "dropoff_zone_id").count().collect())
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    while True:
        nr = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
        change, r = np.abs(nr - r).sum(), nr
        if change < 1e-10:
            break
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_sketches_meet_their_error_bounds(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    trips = zones.load_trips(spark, folder)
    exact = {r["period"]: r["d"] for r in trips.where("pickup_zone_id is not null and dropoff_zone_id is not null")
             .withColumn("period", F.date_add(F.trunc(F.col("pickup_datetime").cast("date"), "week"), 1)
                         .cast("timestamp_ntz"))
             .groupBy("period").agg(F.countDistinct("pickup_zone_id", "dropoff_zone_id").alias("d")).collect()}
    for r in flows.approx_distinct_zone_pairs_weekly(trips).collect():
        e = exact.get(r["period"], 0)
        assert (r["approx_distinct_pairs"] == 0) if e == 0 else abs(r["approx_distinct_pairs"] - e) <= 0.05 * e

    values = {}
    for r in read_table(spark, folder, "trip_records").select("file_month", "total_amount").collect():
        if r["total_amount"] is not None:
            values.setdefault(r["file_month"], []).append(r["total_amount"])
    for r in audits.approx_amount_quantiles_job(spark, folder).collect():
        vals = sorted(values[r["file_month"]])
        n = len(vals)
        assert r["num_values"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_duplicate_rows_survive_hash_collisions_and_nulls(spark):
    from collections import Counter

    # Rows built so that nulls in different columns hash alike.
    rows = [("2023-01", None, 5), ("2023-01", 5, None), ("2023-01", 5, None), ("2023-01", None, None),
            ("2023-01", None, None), ("2023-01", None, None), ("2023-02", 1, 1), ("2023-02", 1, 2)]
    df = spark.createDataFrame(rows, "file_month string, a int, b int")
    got = {r["file_month"]: (r["num_rows"], r["repeated_groups"], r["extra_rows"])
           for r in audits.duplicate_trip_rows(df).collect()}
    expected = {}
    for month in {r[0] for r in rows}:
        c = Counter(r for r in rows if r[0] == month)
        n = sum(c.values())
        expected[month] = (n, sum(1 for v in c.values() if v >= 2), n - len(c))
    assert got == expected
