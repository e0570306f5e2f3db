"""Verify that selecting candidate pairs in single precision does not change the results."""

from math import inf

import numpy as np
import pytest

from pixeltwin.functions import vectors
from tests.brute_force import vector_distances


def brute_force_neighbours(
    probes: np.ndarray, stored: np.ndarray, k: int
) -> list[tuple]:
    return [
        (i, j, distances[j], rank)
        for i, distances in enumerate(
            vector_distances(probe, stored) for probe in probes
        )
        for rank, j in enumerate(np.argsort(distances, kind="stable")[:k], 1)
    ]


def test_typical_vectors_use_only_float32_matmul(monkeypatch):
    stored = vectors.l2_normalize(np.random.default_rng(3).normal(size=(500, 64)))
    stored, dtypes, original_rough_distances = (
        np.vstack([stored, stored[:5], np.zeros((2, 64))]),
        set(),
        vectors.rough_distances,
    )

    def rough_distances_spy(*args):
        for rows, approx_distances in original_rough_distances(*args):
            dtypes.add(approx_distances.dtype.name)
            yield rows, approx_distances

    monkeypatch.setattr(vectors, "rough_distances", rough_distances_spy)
    i, j, _ = vectors.find_close_pairs(stored, stored, np.full(len(stored), inf), k=10)
    assert list(zip(i, j)) == [
        pair[:2] for pair in brute_force_neighbours(stored, stored, 10)
    ]
    assert dtypes == {"float32"}


@pytest.mark.parametrize("scale", [1e-25, 1, 1e3, 1e16, 1e25])
def test_neighbours_indistinguishable_in_float32_are_ranked_exactly(scale):
    rng = np.random.default_rng(4)
    probes = rng.normal(size=(50, 64))
    stored = np.repeat(probes, 8, axis=0) + vectors.l2_normalize(
        rng.normal(size=(400, 64))
    )
    probes, stored = (
        probes * scale,
        (stored + rng.normal(size=(400, 64)) * 1e-6) * scale,
    )
    i, j, _ = vectors.find_close_pairs(probes, stored, np.full(len(probes), inf), k=4)
    assert list(zip(i, j)) == [
        pair[:2] for pair in brute_force_neighbours(probes, stored, 4)
    ]


def test_dense_near_duplicate_cluster_avoids_all_pairs_exact_distances(monkeypatch):
    rng = np.random.default_rng(5)
    pair_counts = []
    original_exact_distances = vectors.exact_distances
    stored = np.vstack(
        [rng.normal(size=(1_000, 64)), 100 + rng.normal(size=(2_000, 64)) / 100]
    )
    probes = stored[700:1_300]
    monkeypatch.setattr(
        vectors,
        "exact_distances",
        lambda *args: pair_counts.append(len(args[1]))
        or original_exact_distances(*args),
    )
    i, j, _ = vectors.find_close_pairs(probes, stored, np.full(len(probes), inf), k=5)
    assert list(zip(i, j)) == [
        pair[:2] for pair in brute_force_neighbours(probes, stored, 5)
    ]
    assert sum(pair_counts) < 2 * len(i)
