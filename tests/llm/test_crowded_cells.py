"""Cells of the vector index that many vectors visit."""

from __future__ import annotations

from pyspark.sql import functions as F

from taxilake.llm import similar_vectors


def test_visitors_of_a_small_cell_are_dealt_out(spark):
    placed = spark.range(20_000).select(
        F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"), F.lit(1).cast("long").alias("n"),
        F.when(F.col("id") < 10, F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1))).alias("cells"))
    for rows in similar_vectors.meetings(placed):
        sizes = rows.groupBy("cell", "own_tile", "visiting_tile").count()
        assert sizes.agg(F.max("count")).first()[0] < 1.2 * similar_vectors.TILE_VECTORS
