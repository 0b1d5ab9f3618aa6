"""Connected components by alternating large-star and small-star steps, and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

#: Steps after which a graph must have settled; each halves the longest path at least.
MOST_STEPS = 60


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back: later steps neither repeat nor lose the work."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``edges`` has u > v."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
            .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link: node, component.

    ``links`` has u and v, in any order and repeated at will. No group of neighbours is ever
    collected: both steps are a minimum per node, joined back to the links.
    """
    edges = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    before = None
    for _ in range(MOST_STEPS):
        edges = stored(small_star(large_star(edges)), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = now
    raise RuntimeError(f"components have not settled after {MOST_STEPS} steps")
