"""Vectors of several lengths, and recall where an index has many cells."""

from __future__ import annotations

import numpy as np

from taxilake.llm import similar_vectors


def test_vectors_link_within_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [0.0, 1.0]), (6, [3.0]), (7, [0.5]),
            (8, [-1.0]), (9, []), (10, None), (10, [0.0, 1.0]), (11, [1.0] * 5)]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, n int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.linked_vectors(vectors).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 6), 7: (1, 6), 8: (0, 8), 9: (0, 9), 10: (1, 5), 11: (0, 11)}
    assert similar_vectors.linked_vectors(vectors.where("false")).count() == 0


def test_close_pairs_are_found_among_many_cells(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(10_000, 32))
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) / (base ** 2).sum(1, keepdims=True) * base
    aside *= np.linalg.norm(base, axis=1, keepdims=True) / np.linalg.norm(aside, axis=1, keepdims=True)
    near = 0.955 * base + np.sqrt(1 - 0.955 ** 2) * aside
    rows = [(2 * i + k, row.tolist()) for i, pair in enumerate(zip(base, near, strict=True)) for k, row in enumerate(pair)]
    found = similar_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("component_id = vec_id - vec_id % 2 AND n_links = 1").count() >= 0.97 * len(rows)
