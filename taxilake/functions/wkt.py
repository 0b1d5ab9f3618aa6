"""Parsing 2-D ``POLYGON`` and ``MULTIPOLYGON`` WKT text with column expressions.

The result type is ``array<array<array<struct<x:double,y:double>>>>``:
polygons, each a list of rings (outer first, then holes, in text order), each
ring its points in order including the closing point. Coordinates are read
exactly from the decimal text. Text that is not a 2-D polygon or multipolygon
(``POINT``, ``EMPTY``, 3-D points, garbage) gives null.

Everything runs as built-in expressions (regular expressions, ``transform``,
``split``), so parsing stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One coordinate: a decimal number, optionally with an exponent.
_NUMBER = r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wkt(geometry: Column | str) -> Column:
    """Nested polygon coordinates of a WKT shape, or null when it is not one."""
    g = F.upper(F.trim(_c(geometry)))
    kind = F.regexp_extract(g, r"^(MULTIPOLYGON|POLYGON)\s*\(", 1)
    # The structure alone: r for each ring, then p for each polygon. Only character classes repeat, so
    # shapes of any size are matched without recursion.
    rings = F.regexp_replace(F.regexp_replace(g, r"\([^()]*\)", "r"), r"\s+", "")
    shell = F.regexp_replace(rings, r"\(r[r,]*\)", "p")
    shell_ok = (~rings.rlike(r"rr|,,|\(,|,\)") & ~shell.rlike("pp")
                & F.when(kind == "POLYGON", shell == "POLYGONp")
                .otherwise((kind == "MULTIPOLYGON") & shell.rlike(r"^MULTIPOLYGON\(p[p,]*\)$")))

    def ring_points(ring_text: Column) -> Column:
        pairs = F.split(F.trim(ring_text), r"\s*,\s*")
        return F.transform(pairs, lambda p: F.split(F.trim(p), r"\s+"))

    inner = F.regexp_replace(F.regexp_replace(g, r"^[A-Z]+[\s(]*", ""), r"[\s)]*$", "")
    tokens = F.transform(F.split(inner, r"\)\s*\)\s*,\s*\(\s*\("), lambda polygon: F.transform(
        F.split(polygon, r"\)\s*,\s*\("), ring_points))
    flat = F.flatten(F.flatten(tokens))
    well_formed = F.forall(
        flat, lambda t: (F.size(t) == 2) & t[0].rlike(_NUMBER) & t[1].rlike(_NUMBER))
    coords = F.transform(tokens, lambda poly: F.transform(poly, lambda ring: F.transform(
        ring, lambda t: F.struct(t[0].cast("double").alias("x"), t[1].cast("double").alias("y")))))
    return F.when(_c(geometry).isNotNull() & shell_ok & well_formed, coords)


def shape_bounds(polygons: Column | str) -> dict[str, Column]:
    """``min_x``, ``min_y``, ``max_x``, ``max_y`` over every point of parsed polygons."""
    points = F.flatten(F.flatten(_c(polygons)))
    xs = F.transform(points, lambda p: p["x"])
    ys = F.transform(points, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }


def polygon_count(polygons: Column | str) -> Column:
    """Number of polygons in parsed polygons (null stays null)."""
    return F.when(_c(polygons).isNotNull(), F.size(_c(polygons)).cast("int"))


def ring_count(polygons: Column | str) -> Column:
    """Number of rings, holes included, in parsed polygons (null stays null)."""
    return F.when(_c(polygons).isNotNull(),
                  F.size(F.flatten(_c(polygons))).cast("int"))
