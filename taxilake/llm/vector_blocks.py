"""Vectors as packed blocks, so that tasks multiply matrices instead of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One vector per vec_id (the smallest, if an id repeats) of those that are finite and whole."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite & (F.size(x) > 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(values: pa.Array, dtype=np.float64) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(values), -1)


def packed_blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one dimension: dimension, ids, data (64-bit values, row by row)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dimension: int) -> pa.RecordBatch:
            ids, data = zip(*waiting.pop(dimension), strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([dimension], pa.int32()), pa.array([np.concatenate(ids).tobytes()], pa.binary()),
                 pa.array([np.concatenate(data).tobytes()], pa.binary())], ["dimension", "ids", "data"])

        for batch in batches:
            sizes = np.array([len(x) for x in batch["embedding"]])
            for dimension in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == dimension)
                for start in range(0, len(own), rows):
                    taken = batch.take(pa.array(own[start:start + rows]))
                    held = waiting.setdefault(dimension, [])
                    if held and sum(len(ids) for ids, _ in held) + taken.num_rows > rows:
                        yield block(dimension)
                        held = waiting.setdefault(dimension, [])
                    held.append((taken["vec_id"].to_numpy().astype(np.int64), matrix(taken["embedding"])))
        for dimension in list(waiting):
            yield block(dimension)

    return vectors.select("vec_id", "embedding").mapInArrow(pack, "dimension int, ids binary, data binary")
