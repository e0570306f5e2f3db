"""Batched vector arithmetic. Distances are squared Euclidean, rounded half up to six decimal places."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DISTANCE_STEP = 1e-6

# Matrix products only select candidate pairs. This tolerance far exceeds their relative error, so no match is missed.
PRODUCT_ERROR = 1e-11

# Number of entries per matrix product, sized so that the result fits in cache.
_BLOCK_ENTRIES = 1 << 18

# Single-precision products cannot overflow below this squared norm. They cost half as much, which is worthwhile
# as long as they select no more than this fraction of the pairs as candidates.
_SINGLE_RANGE = 1e36
_SINGLE_SHARE = 1 / 64


def is_finite_vector(column: str, length: int) -> str:
    """Return a SQL predicate that checks for an array of exactly ``length`` non-null, finite numbers.

    ``array_contains`` returns null when the array contains a null, so its negation rules out both null and NaN.
    """
    return (
        f"(size({column}) = {length} AND NOT array_contains({column}, float('NaN')) "
        f"AND array_max({column}) < float('inf') AND array_min({column}) > float('-inf'))"
    )


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(column), -1 if len(column) else 0)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows are left unchanged."""
    norms = np.sqrt(squared_norms(matrix))[:, None]
    return matrix / np.where(norms > 0, norms, 1)


def rowwise_matmul(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply row by row, so that equal rows give bit-identical results regardless of their position in a batch."""
    return (matrix[:, None, :] @ weights)[:, 0, :]


def rough_distances(
    left: np.ndarray, right: np.ndarray, dtype: type = np.float64
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of left rows with their approximate, unrounded squared distances to all right rows."""
    right_augmented = np.vstack(
        [-2 * right.T, squared_norms(right), np.ones(len(right))], dtype=dtype
    )
    left_augmented = np.hstack(
        [left, np.ones((len(left), 1)), squared_norms(left)[:, None]], dtype=dtype
    )
    batch_size = max(16, _BLOCK_ENTRIES // len(right)) * 8 // right_augmented.itemsize
    for start in range(0, len(left), batch_size):
        rows = slice(start, min(start + batch_size, len(left)))
        yield rows, left_augmented[rows] @ right_augmented


def nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batch_size = max(16, _BLOCK_ENTRIES // len(centres))
    half_norms = squared_norms(centres) / 2
    batches = (
        points[start : start + batch_size]
        for start in range(0, max(len(points), 1), batch_size)
    )
    return np.concatenate(
        [np.argmax(batch @ centres.T - half_norms, axis=1) for batch in batches]
    )


def exact_distances(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the distance between ``left[i]`` and ``right[j]`` for each pair of indices."""
    squared = np.empty(len(i))
    batch_size = max(1, _BLOCK_ENTRIES // left.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        squared[batch] = squared_norms(left[i[batch]] - right[j[batch]])
    return np.where(
        squared < 2**52 * DISTANCE_STEP, np.floor(squared * 1e6 + 0.5) / 1e6, squared
    )


def _positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def first_k_duplicate_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the first k occurrences of each distinct row."""
    row_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_positions_within_runs(group_ids[order]) < k])


def _kth_smallest_upper_bound(distances: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each row's k-th smallest value. Using group minima avoids ranking every entry."""
    n_groups = min(16 * k, distances.shape[1])
    grouped = distances[:, : distances.shape[1] // n_groups * n_groups].reshape(
        len(distances), -1, n_groups
    )
    return np.partition(np.fmin.reduce(grouped, axis=1), k - 1, axis=1)[:, k - 1]


def find_close_pairs(
    left: np.ndarray,
    right: np.ndarray,
    max_distances: np.ndarray,
    k: int | None = None,
    single: bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left indices, right indices and distances of all pairs within each left row's maximum distance.

    If k is set, keep only the k nearest neighbours of each left row, breaking ties by the lower right index. With
    ``single``, candidates are selected in single precision until that yields too many, as with dense clusters of
    near-duplicates. Final distances are always computed in double precision.
    """
    results, norms = [], squared_norms(left)
    single = (
        single
        and (norms < _SINGLE_RANGE).all()
        and (squared_norms(right) < _SINGLE_RANGE).all()
    )
    dtype = np.float32 if single else np.float64
    # Approximate distances, and bounds derived from them, are off by at most 3 * (dim + 5) * eps * (norm + distance).
    tolerance = max(PRODUCT_ERROR, 8 * (left.shape[1] + 5) * float(np.finfo(dtype).eps))
    for rows, approx_distances in rough_distances(left, right, dtype):
        bound = max_distances[rows]
        if k is not None and k < len(right) and not np.isfinite(bound).all():
            bound = np.fmin(bound, _kth_smallest_upper_bound(approx_distances, k))
        bound = bound + tolerance * (np.abs(bound) + norms[rows]) + 2 * DISTANCE_STEP
        bound = np.minimum(bound, np.finfo(dtype).max).astype(dtype)
        i, j = np.divmod(np.flatnonzero(approx_distances <= bound[:, None]), len(right))
        if single and len(i) > approx_distances.size * _SINGLE_SHARE + 2 * (
            k or 0
        ) * len(approx_distances):
            i, j, distances = find_close_pairs(
                left[rows.start :], right, max_distances[rows.start :], k, single=False
            )
            results.append((i + rows.start, j, distances))
            break
        i += rows.start
        distances = exact_distances(left, i, right, j)
        matches = np.flatnonzero(distances <= max_distances[i])
        if k is not None:
            matches = matches[np.lexsort((distances[matches], i[matches]))]
            matches = matches[_positions_within_runs(i[matches]) < k]
        results.append((i[matches], j[matches], distances[matches]))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def merge_top_k_distances(
    top_k: np.ndarray, i: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Merge a ``find_close_pairs`` result into a matrix of each left row's k smallest distances, sorted ascending."""
    new_distances = np.full_like(top_k, np.inf)
    new_distances[i, _positions_within_runs(i)] = distances
    return np.sort(np.hstack([top_k, new_distances]), axis=1)[:, : top_k.shape[1]]


def iter_cell_boundary_distances(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(row slice, nearest centroids, approximate centroid distances, cell boundary distances)`` per batch.

    A boundary distance is a lower bound on the Euclidean (not squared) distance from a point to the hyperplane
    that bisects its nearest centroid and the other cell's centroid.
    """
    assignments = nearest_centroid(points, centres)
    centre_norms = squared_norms(centres)
    for rows, approx_distances in rough_distances(points, centres):
        nearest = assignments[rows]
        error = (
            PRODUCT_ERROR
            * (
                (squared_norms(points[rows]) + centre_norms[nearest])[:, None]
                + centre_norms
            )
            + 1e-300
        )
        margin = (
            approx_distances
            - approx_distances[np.arange(len(nearest)), nearest][:, None]
            - error
        )
        centre_distances = (
            centre_norms[nearest][:, None]
            + centre_norms
            - 2 * centres[nearest] @ centres.T
        )
        yield rows, nearest, approx_distances, np.maximum(margin, 0) / (
            2 * np.sqrt(np.maximum(centre_distances, 0) + error)
        )
