import random
from itertools import combinations
from math import comb

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import MinHashLSH
from pyspark.ml.linalg import Vectors

from pixeltwin.functions import pixels
from pixeltwin.functions.hashes import (
    hamming_distance,
    hex_hamming_distance,
    hex_length,
    round_hex_to_float_precision,
    hex_to_words,
)
from pixeltwin.functions.masks import (
    hamming_distance_cdf,
    build_covering_masks,
    estimate_covering_size,
    build_sampling_masks,
)
from pixeltwin.functions.vectors import (
    iter_cell_boundary_distances,
    find_close_pairs,
    first_k_duplicate_indices,
    nearest_centroid,
)
from pixeltwin.operators.shards import with_digit_vector, with_minhash_signature
from tests import brute_force
from tests.datasets import flip_random_bits
from tests.support import create_df

fast_settings = settings(deadline=None, max_examples=60, database=None)


def test_converts_pure_colours_to_expected_grey_levels():
    colours = np.uint8([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]]])
    assert pixels.to_grey(colours).tolist() == [[29, 150, 76, 255]]


def test_resize_interpolates_adjacent_pixels():
    assert pixels.resize(np.uint8([[0, 100]]), 1, 4).tolist() == [[0, 25, 75, 100]]
    assert pixels.resize(np.uint8([[0, 100, 200, 40]]), 1, 2).tolist() == [[50, 120]]


def test_downsampling_weights_pixels_by_area():
    image = np.random.default_rng(1).integers(0, 256, (13, 5), dtype=np.uint8)
    means = np.kron(image, np.ones((8, 9))).reshape(8, 13, 9, 5).mean(axis=(1, 3))
    np.testing.assert_array_equal(
        pixels.downsample_by_area(image, 8, 9), np.floor(means + 0.5)
    )


def test_hash_bit_order_is_lsb_first_from_top_left():
    assert pixels.difference_hash(np.uint8([[10, 20, 20], [30, 10, 40]]), 2) == "9"
    assert pixels.difference_hash(np.full((5, 5), 9, np.uint8), 8) == "0" * 16


@fast_settings
@given(st.integers(1, 150), st.integers(1, 150), st.sampled_from([2, 5, 8, 32]))
def test_hash_matches_exact_arithmetic_and_is_brightness_invariant(height, width, size):
    image = np.random.default_rng([height, width]).integers(
        0, 236, (height, width, 3), dtype=np.uint8
    )
    expected = f"{brute_force.picture_hash(brute_force.grey(image), size):0{hex_length(size)}x}"
    assert (
        pixels.difference_hash(image, size)
        == pixels.difference_hash(image + 20, size)
        == expected
    )


@pytest.mark.parametrize("depth", range(6))
def test_covering_masks_have_no_false_negatives(depth):
    masks = build_covering_masks(range(16), 4, depth)
    assert len(masks) == estimate_covering_size(16, 4, depth)[0]
    for bits in combinations(range(16), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@fast_settings
@given(
    st.sampled_from([54, 64, 1024]), st.integers(0, 50), st.integers(1, 7), st.randoms()
)
def test_covering_masks_cover_wide_hashes(n_bits, radius, depth, rng):
    difference = flip_random_bits(0, radius, n_bits, rng)
    assert any(
        not mask & difference
        for mask in build_covering_masks(range(n_bits), radius, depth)
    )


def test_contiguous_bit_range_is_distributed_across_all_bands():
    three_row_mask = (2**96 - 1) << 480
    assert (
        min(
            (mask & three_row_mask).bit_count()
            for mask in build_covering_masks(range(1024), 10, 1)
        )
        >= 7
    )


def test_sampling_masks_meet_target_recall_at_max_radius():
    rng = random.Random(1)
    masks = build_sampling_masks(1024, 100, 24, 0.99)
    differences = [flip_random_bits(0, 100, 1024, rng) for _ in range(3000)]
    assert (
        np.mean(
            [any(not mask & difference for mask in masks) for difference in differences]
        )
        > 0.98
    )


def test_hamming_distance_cdf_matches_binomial_cdf():
    assert hamming_distance_cdf(64)[10] == pytest.approx(
        sum(comb(64, k) for k in range(11)) / 2**64
    )


def test_sql_rounding_matches_float_rounding(spark):
    rng = random.Random(2)
    mantissas = [2**52, 2**53 - 1, 2**53 - 2, rng.getrandbits(53)]
    tie_cases = [
        ((2 * m + 1) << shift) + delta
        for m in mantissas
        for shift in [*range(12), 500, *range(965, 971)]
        for delta in (-1, 0, 1)
    ]
    values = [
        0,
        1,
        2**1024 - 1,
        *tie_cases,
        *(rng.getrandbits(n) for n in range(1, 1025, 3)),
    ]
    hex_hashes = [f"{value:0256X}" for value in values] + [
        f"{value:016x}" for value in values if value < 2**64
    ]
    for hash_hex, actual in (
        create_df(spark, text=hex_hashes)
        .selectExpr("text", round_hex_to_float_precision("text"))
        .collect()
    ):
        expected = brute_force.rounded(int(hash_hex, 16))
        assert actual == (None if expected is None else f"{expected:0256x}")


@pytest.mark.parametrize("size", [5, 8, 12, 32])
def test_hamming_distance_matches_brute_force_across_hash_sizes(spark, size):
    rng = random.Random(size)
    max_hash = 2 ** (size * size) - 1
    left, right = (
        [
            f"{value:0{hex_length(size)}x}"
            for value in (
                boundary_value,
                *(rng.randint(0, max_hash) for _ in range(20)),
            )
        ]
        for boundary_value in (0, max_hash)
    )
    words_df = create_df(spark, a=left, b=right).selectExpr(
        "*", f"{hex_to_words('a', size)} AS x", f"{hex_to_words('b', size)} AS y"
    )
    for a, b, *distances in words_df.selectExpr(
        "a", "b", hamming_distance("x", "y", size), hex_hamming_distance("a", "b", size)
    ).collect():
        assert distances == [brute_force.apart(int(a, 16), int(b, 16))] * 2


def test_minhash_signatures_match_mllib(spark):
    decimal_hashes = [
        "10203",
        "7",
        "1" + "0" * 308,
        *(str(random.Random(n).getrandbits(n)) for n in range(9, 1024, 60)),
    ]
    rows = with_minhash_signature(
        with_digit_vector(create_df(spark, dhash=decimal_hashes))
    ).collect()
    vectors_df = spark.createDataFrame(
        [(r.bucket, Vectors.sparse(309, r.positions, r.digits)) for r in rows],
        ["bucket", "digits"],
    )
    model = MinHashLSH(
        inputCol="digits", outputCol="hashes", numHashTables=4, seed=69
    ).fit(vectors_df)
    for row in model.transform(vectors_df).collect():
        assert row.bucket == "-".join(str(int(value[0])) for value in row.hashes)


@pytest.mark.parametrize("scale, offset", [(1, 0), (1e-4, 0), (1e30, 0), (1e-2, 1e5)])
def test_nearest_neighbours_are_exact_at_any_magnitude(scale, offset):
    rng = np.random.default_rng(3)
    corpus = rng.integers(-2, 3, (400, 6)) * scale + offset
    probes = np.vstack([corpus[:20], rng.normal(size=(20, 6)) * scale + offset])
    candidate_indices = first_k_duplicate_indices(np.float64(corpus), 5)
    i, j, distances = find_close_pairs(
        probes, np.float64(corpus[candidate_indices]), np.full(len(probes), np.inf), k=5
    )
    for probe_index, probe in enumerate(probes):
        exact_distances = brute_force.vector_distances(probe, corpus)
        assert distances[i == probe_index] == pytest.approx(
            np.sort(exact_distances)[:5], rel=1e-12
        )
        assert (
            scale > 1
            or candidate_indices[j[i == probe_index]].tolist()
            == np.argsort(exact_distances, kind="stable")[:5].tolist()
        )


def test_cell_boundary_distance_is_lower_bound_on_point_distance():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 3))
    centroids = rng.normal(size=(12, 3))
    boundary_distances = np.vstack(
        [batch for *_, batch in iter_cell_boundary_distances(points, centroids)]
    )
    exact_distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert (
        boundary_distances[:, nearest_centroid(points, centroids)] <= exact_distances
    ).all() and (boundary_distances > 0).mean() > 0.9
