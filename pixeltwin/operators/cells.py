"""Centroids that partition vectors into search cells. They only distribute the work, so an approximate fit suffices."""

from functools import partial

import numpy as np

from pixeltwin.functions.vectors import nearest_centroid
from pixeltwin.operators.points import Points

# Caps the number of centroids, which every task holds in memory, and the size of the sample they are drawn from.
MAX_CELLS = 65_536

EMPTY_CELL_CENTROIDS = np.zeros((0, 0))

_SAMPLES_PER_CELL = 24
_PASSES_OVER_SAMPLE, _PASSES_OVER_ROWS = 8, 2


def cell_totals(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the sum of the points in each cell, with the point count as the last column."""
    cell_ids = nearest_centroid(points, centres)
    return np.column_stack(
        [np.bincount(cell_ids, column, len(centres)) for column in (*points.T, None)]
    )


def compute_cell_means(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Convert the output of ``cell_totals`` to means. Empty cells keep their current centroid."""
    sums, counts = np.hsplit(totals.reshape(len(centres), centres.shape[1] + 1), [-1])
    return np.where(counts > 0, sums / np.maximum(counts, 1), centres)


def fit_cell_centroids(points: Points, n_cells: int, seed: int) -> np.ndarray:
    """Fit up to ``n_cells`` distinct centroids on a sample, or in two full passes if the sample is too small."""
    if not points.n_rows:
        return EMPTY_CELL_CENTROIDS
    n_cells = min(n_cells, MAX_CELLS)
    sample = np.unique(
        points.sample(min(MAX_CELLS, max(1_000, _SAMPLES_PER_CELL * n_cells)), seed),
        axis=0,
    )
    centroids = np.random.default_rng(seed).permutation(sample)[:n_cells]
    use_sample = _SAMPLES_PER_CELL * n_cells <= MAX_CELLS
    for _ in range(_PASSES_OVER_SAMPLE if use_sample else _PASSES_OVER_ROWS):
        compute_totals = partial(cell_totals, centres=centroids)
        centroids = compute_cell_means(
            compute_totals(sample) if use_sample else points.total(compute_totals),
            centroids,
        )
    return np.unique(centroids, axis=0)
