"""Estimates of similarity from sketches."""

from __future__ import annotations

import numpy as np

from taxilake.llm import near_duplicates


def test_pairs_at_the_threshold_pass_the_estimate():
    rng = np.random.default_rng(4)
    low = 1.0
    for _ in range(4000):
        union = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
        sets = np.concatenate([union[:175], union[25:]])  # 150 of 200 are shared
        least = near_duplicates.min_hashes(sets, np.array([0, 175, 350])).astype(np.uint64)
        bits = (near_duplicates._mixed(least) & np.uint64(15)).reshape(2, -1, 16)
        sketch = (bits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64)
        low = min(low, near_duplicates.estimated_similarity(sketch[:1], sketch[1:])[0, 0])
    assert 0.5 < near_duplicates.LEAST_ESTIMATE <= low < 0.67
