"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has its own codebook; the pairs of codes form a grid of cells.
Every vector lies in one cell and looks for its like in the cells nearest to it, which
the multi-sequence algorithm visits in order of distance. Whatever is found is
verified by its cosine in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, stored
from .vector_blocks import matrix, usable_vectors

SIMILARITY = 0.95
#: Vectors sampled to fit the codebooks, and vectors aimed at per cell.
SAMPLE_VECTORS = 8192
CELL_VECTORS = 1024
#: Share of the pairs at the least similarity that the visited cells must reach.
TARGET_RECALL = 0.99
#: Vectors of a cell that meet in one task; fuller cells are dealt out.
TILE_VECTORS = 2048
#: Distances to cells that the driver holds while it fits an index.
_DISTANCES_AT_ONCE = 1 << 22


def nearest_cells(first: np.ndarray, second: np.ndarray, count: int) -> list[int]:
    """The ``count`` cells of least summed distance, in order: the multi-sequence algorithm.

    ``first`` and ``second`` are a vector's distances to the codes of each half. From a cell, only
    its next neighbours in either half can follow, so few cells are looked at.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    queue, seen, out = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, []
    while queue and len(out) < count:
        _, i, j = heapq.heappop(queue)
        out.append(int(rows[i]) * len(second) + int(columns[j]))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(queue, (first[rows[a]] + second[columns[b]], a, b))
    return out


def _codebook(x: np.ndarray, codes: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means centres."""
    centres = x[rng.choice(len(x), codes, replace=len(x) < codes)]
    for _ in range(rounds):
        own = _distances(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        counts = np.bincount(own, minlength=codes)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(1)


@dataclass
class MultiIndex:
    """Codebooks of the two halves, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, vectors: int, similarity: float, recall: float = TARGET_RECALL) -> MultiIndex:
        """Fit on unit vectors, for an index of ``vectors`` rows.

        The visits are as many as it takes to reach the cells of that share of neighbours, drawn at
        just ``similarity`` around the sample.
        """
        rng = np.random.default_rng(5)
        half = sample.shape[1] // 2
        codes = max(2, int(np.ceil(np.sqrt(vectors / CELL_VECTORS))))
        index = cls(_codebook(sample[:, :half], codes, rng), _codebook(sample[:, half:], codes, rng))
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        home = index.homes(similarity * sample + np.sqrt(1 - similarity ** 2) * aside)
        place = np.empty(len(sample), np.int64)
        step = max(1, _DISTANCES_AT_ONCE // codes ** 2)
        for start in range(0, len(sample), step):
            part = slice(start, start + step)
            first, second = index.distances(sample[part])
            reached = (first[:, :, None] + second[:, None, :]).reshape(len(first), -1)
            place[part] = (reached < reached[np.arange(len(first)), home[part]][:, None]).sum(1) + 1
        index.visits = int(np.quantile(place, recall, method="higher"))
        return index

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = x.shape[1] // 2
        return _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)

    def homes(self, x: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = self.distances(x)
        return first.argmin(1) * len(self.second) + second.argmin(1)


def _spanning_links(hits: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> pd.DataFrame:
    """Each vector with a hit, and the smallest id that the hits of this tile connect it with."""
    a, b = np.nonzero(hits)
    ids, places = np.unique(np.concatenate([rows[a], columns[b]]), return_inverse=True)
    a, b = places[:len(a)], places[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        now = root.copy()
        np.minimum.at(now, a, low)
        np.minimum.at(now, b, low)
        now = now[now]
        if (now == root).all():
            return pd.DataFrame({"vec_id": ids, "other": ids[root]})
        root = now


def meetings(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors at home in each cell and visitors of it, dealt out so that every tile of one meets every tile of the other.

    ``placed`` has vec_id, embedding, n and cells, the first of which is the vector's home.
    """
    own = placed.select("vec_id", "embedding", "n", F.col("cells")[0].alias("cell"))
    visitors = placed.select(F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding"),
                             F.col("n").alias("n"), F.explode("cells").alias("cell"))

    def tiles(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias(name))

    # A row per cell that has vectors, of which there are few: CELL_VECTORS are aimed at for each.
    both = stored(tiles(own, "own_tiles").join(tiles(visitors, "visiting_tiles"), "cell"), "tiles")

    def dealt(rows: DataFrame, mine: str, others: str) -> DataFrame:
        return (rows.join(F.broadcast(both), "cell")
                .withColumn(f"{mine}_tile", F.pmod(F.xxhash64("vec_id"), f"{mine}_tiles").cast("int"))
                .withColumn(f"{others}_tile", F.explode(F.sequence(F.lit(0), F.col(f"{others}_tiles") - 1)))
                .select("cell", "own_tile", "visiting_tile", "vec_id", "embedding", "n"))

    return dealt(own, "own", "visiting"), dealt(visitors, "visiting", "own")


def _fitted(usable: DataFrame, similarity: float) -> dict[int, tuple[MultiIndex | None, int]]:
    """For each length of vectors its index, and the number of its first cell.

    Lengths with too few vectors for more than one cell, and vectors of one component, have no index but one cell.
    """
    fitted, cells = {}, 0
    for length, total in sorted(usable.groupBy(F.size("embedding")).count().collect()):
        index = None
        if length > 1 and total > CELL_VECTORS:
            place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
            own = usable.where((F.size("embedding") == length) & (place < SAMPLE_VECTORS / total))
            sample = own.orderBy("vec_id").toPandas()["embedding"]
            sample = np.stack(sample).astype(float) if len(sample) else np.eye(length)
            index = MultiIndex.fit(sample / np.linalg.norm(sample, axis=1, keepdims=True), total, similarity)
        fitted[length] = (index, cells)
        cells += index.cells if index else 1
    return fitted


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Vectors of cosine ``similarity`` or more: vec_id, n_links, component_id, kept.

    n_links counts the other vectors linked directly; component_id is the smallest
    vec_id reachable by links, and kept marks that vector. Vectors that are null, zero or
    hold null or non-finite components link with nothing; others link with vectors of their own
    length. Rows that share a vec_id are one vector, the smallest; other columns
    are ignored.
    """
    usable = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    everyone = vectors.select("vec_id").distinct()
    indexes = _fitted(usable, similarity)

    # Equal vectors go on as one, the smallest; n counts them.
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n")), "distinct")
    copies = stored(usable.select(F.col("vec_id").alias("copy"), "embedding").join(classes.where("n > 1"), "embedding")
                    .select(F.col("copy").alias("vec_id"), F.col("vec_id").alias("first"), "n"), "copies")

    def place_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths):
                own, (index, start) = batch.filter(pa.array(lengths == length)), indexes[length]
                cells = [[start]] * own.num_rows
                if index:
                    x = matrix(own["embedding"])
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    cells = [[start + cell for cell in nearest_cells(a, b, index.visits)]
                             for a, b in zip(*index.distances(x), strict=True)]
                yield pa.RecordBatch.from_arrays([own["vec_id"], own["embedding"], own["n"], pa.array(cells, pa.list_(pa.int32()))],
                                                 ["vec_id", "embedding", "n", "cells"])

    placed = stored(classes.mapInArrow(
        place_in_cells, f"vec_id long, embedding {_kind(vectors)}, n long, cells array<int>"), "cells")
    here, visiting = (rows.groupBy("cell", "own_tile", "visiting_tile") for rows in meetings(placed))

    def verify(here: pa.Table, visiting: pa.Table) -> pa.Table:
        empty = pd.DataFrame({"vec_id": np.zeros(0, np.int64), "other": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
        found = [empty]
        if here.num_rows and visiting.num_rows:
            own_ids, x = here["vec_id"].to_numpy(), matrix(here["embedding"].combine_chunks())
            ids, y = visiting["vec_id"].to_numpy(), matrix(visiting["embedding"].combine_chunks())
            x, y = (z / np.linalg.norm(z, axis=1, keepdims=True) for z in (x, y))
            for start in range(0, len(ids), TILE_VECTORS):
                part = ids[start:start + TILE_VECTORS]
                hits = (y[start:start + TILE_VECTORS] @ x.T >= similarity) & (part[:, None] != own_ids)
                if hits.any():
                    links = hits @ here["n"].to_numpy()
                    found += [_spanning_links(hits, part, own_ids).assign(n=0),
                              pd.DataFrame({"vec_id": part, "other": part, "n": links})[links > 0]]
        return pa.Table.from_pandas(pd.concat(found).astype(np.int64), preserve_index=False)

    found = stored(here.cogroup(visiting).applyInArrow(verify, "vec_id long, other long, n long"), "found")
    groups = connected_components(found.select(F.col("vec_id").alias("u"), F.col("other").alias("v")).unionByName(
        copies.select(F.col("vec_id").alias("u"), F.col("first").alias("v"))))
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n").alias("links"))
    everyone = (everyone.join(copies, "vec_id", "left").withColumn("first", F.coalesce("first", "vec_id"))
                .join(counts, "first", "left")
                .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("n", F.lit(1)) - 1).alias("n_links")))
    return (everyone.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", "n_links",
                    F.coalesce("component", "vec_id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept")))


def _kind(vectors: DataFrame) -> str:
    return vectors.schema["embedding"].dataType.simpleString()


def linked_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings, one row per vector."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
