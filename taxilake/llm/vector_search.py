"""Exact top-k search: matrix products of query tiles and shards, merged per query.

Every shard of the vectors meets every tile of queries. A task keeps only the best
rows of each query, and the lists of all tasks are merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .vector_blocks import packed_blocks, usable_vectors

#: Vectors per shard. Every shard gets a copy of the queries.
SHARD_VECTORS = 1 << 16
#: Lists of one query that are merged at once.
MERGED_LISTS = 64


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k largest scores with their ids, ties to smaller ids; columns come in order of id."""
    if scores.shape[1] > 4 * k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        # All that reach the k-th score stay, so that ties can be settled by id.
        width = int((scores >= least[:, None]).sum(1).max())
        kept = np.argsort(scores < least[:, None], axis=1, kind="stable")[:, :width]
        scores, ids = np.take_along_axis(scores, kept, 1), ids[kept]
    else:
        ids = np.broadcast_to(ids, scores.shape)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers, exact while they fit 64 bits."""
    bound = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if bound < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k vectors of largest inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding, whose components are whole numbers; a vector
    never answers a query of its own id. Ties go to smaller ids. Queries with fewer than
    k others get them all. Vectors are compared with those of their own length only.
    """
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    tiles = packed_blocks(queries, 1024).select(
        F.col("dimension"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    blocks = packed_blocks(vectors).withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch["dimension"][row].as_py()
                wanted = np.frombuffer(batch["query_ids"][row].as_buffer(), np.int64)
                ids = np.frombuffer(batch["ids"][row].as_buffer(), np.int64)
                scores = inner_products(np.frombuffer(batch["query_data"][row].as_buffer()).reshape(-1, size),
                                        np.frombuffer(batch["data"][row].as_buffer()).reshape(-1, size))
                scores[wanted[:, None] == ids] = np.iinfo(np.int64).min
                best, found = _best(scores, ids, k)
                taken = best > np.iinfo(np.int64).min
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(wanted, taken.sum(1))), pa.array(found[taken]), pa.array(best[taken])],
                    ["query_id", "vec_id", "score"])

    found = blocks.join(tiles, ["shard", "dimension"]).select(
        "dimension", "ids", "data", "query_ids", "query_data").mapInArrow(
        search, "query_id long, vec_id long, score long")
    lists = max(shards, -(-shards * SHARD_VECTORS // 4096))
    while lists > MERGED_LISTS:
        lists = -(-lists // MERGED_LISTS)
        part = F.pmod(F.xxhash64("vec_id"), F.lit(lists))
        found = _ranked(found.withColumn("part", part), k, "query_id", "part").drop("part", "rank")
    return _ranked(found, k, "query_id").select("query_id", "rank", "vec_id", "score")


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches, by inner product of components in 256ths, of every fiftieth vector."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    whole = vectors.withColumn("embedding", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    return top_k_search(whole, whole.where(F.col("vec_id") % 50 == 0), 5)
