"""Bit masks that turn a search for Hamming distance at most r into a Spark equi-join.

A family of masks *covers* a radius if any two hashes within that radius agree on all bits of at least one mask.
Splitting the bits into r+1 bands is the simplest such family. When the bands become too narrow to be
selective, as with radius 10 on 64 bits, deeper families use more masks in exchange for far fewer random
collisions (Pagh, "Locality-sensitive hashing without false negatives", SODA 2016).

Masks are Python integers. Bits are assigned to partitions round-robin, in a random order each round, so the
informative (non-blank) regions of an image are spread evenly across the masks.
"""

from collections.abc import Sequence
from math import ceil, log

import numpy as np

MAX_MASKS = 4096
_SEED = 20250101
_LABEL_DRAWS = 16


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (i < total % n_parts) for i in range(n_parts)]


def _partition_bits(n_bits: int, radius: int, depth: int) -> list[tuple[int, int]]:
    """Return the (bit count, dimension) of each partition, where the dimensions sum to radius + 1.

    By the pigeonhole principle, some partition then contains fewer differing bits than its dimension.
    """
    n_parts = ceil((radius + 1) / depth)
    return list(zip(_split_evenly(n_bits, n_parts), _split_evenly(radius + 1, n_parts)))


def estimate_covering_size(n_bits: int, radius: int, depth: int) -> tuple[int, float]:
    """Return the number of masks in a covering family and the expected number of collisions for two random hashes."""
    if depth == 0:
        return 1, 1.0
    n_masks, expected_collisions = 0, 0.0
    for part_bits, dimension in _partition_bits(n_bits, radius, depth):
        n_part_masks = 2**dimension - 1
        mean_width = part_bits * 2 ** (dimension - 1) / n_part_masks
        variance = part_bits / 4 * max(0.0, 1 - part_bits / n_part_masks)
        n_masks += n_part_masks
        expected_collisions += n_part_masks * 2 ** (variance * log(2) / 2 - mean_width)
    return n_masks, expected_collisions


def _build_part_masks(
    n_bits: int, dimension: int, rng: np.random.Generator
) -> np.ndarray:
    """Label each bit with a non-zero vector over GF(2); mask v selects the bits whose label has dot product 1 with v.

    Fewer than ``dimension`` labels cannot span the space, so some mask excludes all the differing bits.
    No labelling produces false negatives, so sample several and keep the one with the fewest narrow masks.
    """
    vectors = np.arange(1, 2**dimension)
    candidates = []
    for _ in range(1 if dimension <= 2 else _LABEL_DRAWS):
        labels = np.resize(rng.permutation(vectors), n_bits)
        candidates.append(np.bitwise_count(vectors[:, None] & labels) % 2 == 1)
    return min(
        candidates, key=lambda membership: np.exp2(-membership.sum(axis=1)).sum()
    )


def _positions_to_mask(positions: np.ndarray) -> int:
    return sum(1 << position for position in positions.tolist())


def build_covering_masks(
    positions: Sequence[int], radius: int, depth: int
) -> list[int]:
    """Build a family of masks over the given bit positions that covers the radius.

    Depth 1 gives plain bands. Depth 0 gives a single empty mask, for radii too large for masking to prune candidates.
    """
    if depth == 0:
        return [0]
    rng = np.random.default_rng(_SEED)
    layout = _partition_bits(len(positions), radius, depth)
    round_sizes = [
        min(len(layout), len(positions) - start)
        for start in range(0, len(positions), len(layout))
    ]
    bit_to_part = np.concatenate(
        [rng.permutation(round_size) for round_size in round_sizes]
    )
    masks = []
    for part_index, (part_bits, dimension) in enumerate(layout):
        part = np.asarray(positions)[bit_to_part == part_index]
        masks += [
            _positions_to_mask(part[selected])
            for selected in _build_part_masks(part_bits, dimension, rng)
        ]
    return masks


def build_sampling_masks(
    n_bits: int, radius: int, width: int, recall: float
) -> list[int]:
    """Build enough random bit-sampling masks of the given width to reach the target recall for pairs at the radius.

    Closer pairs collide with higher probability (Indyk and Motwani, STOC 1998).
    """
    collision_prob = float(
        np.prod([(n_bits - radius - i) / (n_bits - i) for i in range(width)])
    )
    n_masks = (
        1 if collision_prob >= 1 else ceil(log(1 - recall) / log(1 - collision_prob))
    )
    rng = np.random.default_rng(_SEED)
    return [
        _positions_to_mask(rng.choice(n_bits, width, replace=False))
        for _ in range(n_masks)
    ]


def hamming_distance_cdf(n_bits: int) -> np.ndarray:
    """Return the probability that two random hashes are within each radius from 0 to ``n_bits``."""
    k = np.arange(1, n_bits + 1)
    log_binomials = np.concatenate([[0.0], np.cumsum(np.log2((n_bits - k + 1) / k))])
    return np.cumsum(np.exp2(log_binomials - n_bits))
