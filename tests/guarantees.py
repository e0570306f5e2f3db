"""Correctness checks for approximate and ML queries. Each public function validates the query of the same name."""

import re
from collections import Counter, defaultdict
from math import ceil, floor

import numpy as np
import pytest

from pixeltwin.operators.hash_keys import HashFormat, choose_index_tier
from tests.brute_force import Dataset, parse_hash, vector_distances


def _assert_pair_recall(actual: list[tuple], expected: set[tuple]) -> None:
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) - len(actual) <= ceil(0.05 * len(expected))


def _squared_distances_to_centroids(
    points: np.ndarray, clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    cluster_ids, clusters = np.unique(clusters, return_inverse=True)
    distances = np.column_stack(
        [
            ((points - points[clusters == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(len(cluster_ids))
        ]
    )
    return distances[np.arange(len(points)), clusters], distances.min(axis=1)


def _nearest_centroid_fraction(points, clusters) -> float:
    assigned, nearest = _squared_distances_to_centroids(
        np.float64(points), np.array(clusters)
    )
    return np.mean(assigned <= nearest + 1e-9)


def _to_digit_vector(text: str) -> list[int]:
    return [int(digit) for digit in text.ljust(309, "0")]


def index_scan(rows, data: Dataset):
    masks = choose_index_tier(HashFormat(), 10, len(data.archived)).masks
    bucket_sizes = Counter(
        (mask, value & mask) for mask in masks for value in data.archived
    )
    assert len(masks) == 11 and dict(rows) == Counter(bucket_sizes.values())


def ranking_network_embed(rows, data: Dataset):
    network = data.supplied_network
    expected = sorted(
        {
            (file.url, *item)
            for file in data.listed
            for item in enumerate(network.embed(file.image))
        }
    )
    assert sorted(rows) == [
        (url, dim, pytest.approx(x, abs=1e-5), network.model_id)
        for url, dim, x in expected
    ]


def ranking_network_search(rows, data: Dataset):
    network = data.supplied_network
    valid_uploads = [upload for upload in data.uploads if upload.image is not None]
    corpus = {file.url: network.embed(file.image) for file in data.listed}
    assert len(rows) == len(valid_uploads) * min(10, len(corpus)) and {
        row[4] for row in rows
    } <= {network.model_id}
    for upload in valid_uploads:
        exact_distances = dict(
            zip(
                corpus,
                vector_distances(
                    network.embed(upload.image), np.array([*corpus.values()])
                ),
            )
        )
        distances, urls, ranks = zip(
            *sorted(
                (d, url, rank) for i, rank, url, d, _ in rows if i == upload.upload_id
            )
        )
        assert ranks == tuple(range(1, len(set(urls)) + 1))
        assert distances == pytest.approx(
            [exact_distances[url] for url in urls], abs=1e-4
        )
        assert distances == pytest.approx(
            sorted(exact_distances.values())[:10], abs=1e-4
        )


def wide_radius_pairs(rows, data: Dataset):
    distances = (
        (a, b, (a ^ b).bit_count())
        for i, b in enumerate(data.archived)
        for a in data.archived[:i]
    )
    _assert_pair_recall(
        rows, {(f"{a:0256x}", f"{b:0256x}", d) for a, b, d in distances if d <= 100}
    )


def folder_distinct_hashes(rows, data: Dataset):
    hashes_by_folder = defaultdict(list)
    for row in data.table("archive_hashes"):
        if parse_hash(row) is not None:
            hashes_by_folder[row.url.split("/")[0] if "/" in row.url else ""].append(
                row.hash_hex.lower()
            )
    assert {folder: n_rows for folder, n_rows, _ in rows} == {
        folder: len(hashes) for folder, hashes in hashes_by_folder.items()
    }
    for folder, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(hashes_by_folder[folder])), rel=0.05, abs=2
        )


def search_latency_quantiles(rows, data: Dataset):
    latencies = defaultdict(list)
    pattern = r"\[INFO\] search took ([0-9.]+(?:e[-+]?[0-9]+)?) seconds to search ([0-9]{1,18}) images"
    for text in {
        (row.run_id, row.line_no): row.line_text or ""
        for row in data.table("search_log")
    }.values():
        if timing := re.fullmatch(pattern, text):
            latencies[int(timing[2])].append(float(timing[1]))
    assert {row[0]: row[1:3] for row in rows} == {
        size: (len(seconds), max(seconds)) for size, seconds in latencies.items()
    }
    for size, count, _, *estimates in rows:
        for percentile, estimate in zip((50, 95, 99), estimates):
            low, high = (
                sorted(latencies[size])[-(-p * count // 100) - 1]
                for p in (percentile - 1, percentile + 1)
            )
            assert low <= estimate <= high


def vector_search_approx(rows, data: Dataset):
    corpus = {
        row.vector_id: row.embedding for row in data.vectors if row.origin == "corpus"
    }
    corpus_matrix = np.array(list(corpus.values()))
    n_recalled = 0
    n_exact = 0
    for query in (row for row in data.vectors if row.origin == "upload" and corpus):
        exact_distances = dict(
            zip(corpus, vector_distances(np.array(query.embedding), corpus_matrix))
        )
        actual = sorted(
            (rank, distance, match)
            for query_id, rank, match, distance in rows
            if query_id == query.vector_id
        )
        assert actual == [
            (rank, *hit)
            for rank, hit in enumerate(
                sorted({(exact_distances[m], m) for *_, m in actual})[:10], 1
            )
        ]
        exact_top_k = sorted(exact_distances.values())[:10]
        n_recalled = n_recalled + sum(
            distance <= exact_top_k[-1] for _, distance, _ in actual
        )
        n_exact = n_exact + len(exact_top_k)
    assert 0.9 * n_exact <= n_recalled and len(rows) <= n_exact


def vector_near_pairs(rows, data: Dataset):
    distinct_vectors = sorted(
        (i, vector)
        for vector, i in {
            tuple(r.embedding): r.vector_id for r in reversed(data.vectors)
        }.items()
    )
    matrix = np.array([vector for _, vector in distinct_vectors])
    expected = set()
    for b in range(1, len(distinct_vectors)):
        distances = vector_distances(matrix[b], matrix[:b])
        expected |= {
            (distinct_vectors[a][0], distinct_vectors[b][0], distances[a])
            for a in np.flatnonzero(distances <= 0.1)
        }
    _assert_pair_recall(rows, expected)


def projection_buckets(rows, data: Dataset):
    assert sorted(row[:2] for row in rows) == [
        (row.seq, table) for row, _ in data.decimals for table in range(5)
    ]
    assert all(bucket == floor(projection / 20) for *_, projection, bucket in rows)
    if rows:
        digits = np.float64([_to_digit_vector(row.dhash) for row, _ in data.decimals])
        projections = np.reshape([row[2] for row in sorted(rows)], (-1, 5))
        directions = np.linalg.lstsq(digits, projections)[0]
        assert (
            np.allclose(digits @ directions, projections)
            and (np.linalg.norm(directions, axis=0) < 1 + 1e-6).all()
        )
        assert len(np.unique(projections, axis=0)) == len(np.unique(digits, axis=0))


def kmeans_buckets(rows, data: Dataset):
    assert sorted(row[:2] for row in rows) == [
        (row.seq, row.dhash) for row, _ in data.decimals
    ]
    if rows:
        clusters = [cluster for *_, cluster in rows]
        n_distinct = len({row[1] for row in rows})
        assert set(clusters) <= set(range(12)) and (
            n_distinct < 100 or len(set(clusters)) >= 10
        )
        assert len({row[1:] for row in rows}) == n_distinct
        assert (
            _nearest_centroid_fraction(
                [_to_digit_vector(dhash) for _, dhash, _ in rows], clusters
            )
            >= 0.95
        )


def bisecting_buckets(rows, data: Dataset):
    assert sorted(int(hash_hex, 16) for hash_hex, _ in rows) == data.archived
    leaves = {branch for _, branch in rows}
    splits = {branch[:depth] for branch in leaves for depth in range(len(branch))}
    assert len(leaves) == min(12, len(rows)) and not leaves & splits
    for split in splits:
        members = [
            (hash_hex, branch[len(split)])
            for hash_hex, branch in rows
            if branch.startswith(split)
        ]
        bits = [
            np.unpackbits(np.frombuffer(bytes.fromhex(hash_hex), np.uint8))
            for hash_hex, _ in members
        ]
        assert {side for _, side in members} == {"0", "1"}
        assert _nearest_centroid_fraction(bits, [side for _, side in members]) >= 0.9


def _reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:12]
    for _ in range(60):
        clusters = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
            axis=1
        )
        centroids = np.array(
            [
                points[clusters == cluster].mean(axis=0)
                for cluster in np.unique(clusters)
            ]
        )
    return _squared_distances_to_centroids(points, clusters)[0].sum()


def vector_clusters(rows, data: Dataset):
    assert [row[0] for row in sorted(rows)] == [row.vector_id for row in data.vectors]
    if rows:
        points = np.array([row.embedding for row in data.vectors])
        _, clusters, distances, is_exemplar = map(np.array, zip(*sorted(rows)))
        assert (
            np.allclose(distances, _squared_distances_to_centroids(points, clusters)[0])
            and _nearest_centroid_fraction(points, clusters) >= 0.95
        )
        assert Counter(clusters[is_exemplar]) == Counter(set(clusters)) and set(
            clusters
        ) <= set(range(12))
        assert all(
            d == distances[clusters == c].min()
            for c, d in zip(clusters[is_exemplar], distances[is_exemplar])
        )
        assert distances.sum() <= 1.1 * min(
            _reference_kmeans_cost(points, seed) for seed in range(10)
        )


def copy_probability(rows, data: Dataset):
    hash_by_url = {
        row.url: (row.hash_size, value)
        for row, value in data.hashed("archive_hashes", "seq", (8, 32))
    }
    comparisons = [
        (request, (value ^ hash_by_url[request.compare_url][1]).bit_count())
        for request, value in data.hashed("search_requests", "request_id", (8, 32))
        if hash_by_url.get(request.compare_url, [None])[0] == request.hash_size
    ]
    assert [row[:3] for row in sorted(rows)] == [
        (r.request_id, distance, r.is_copy is not None) for r, distance in comparisons
    ]
    labelled = [
        (d / r.hash_size**2, r.is_copy, row[3])
        for (r, d), row in zip(comparisons, sorted(rows))
        if r.is_copy is not None
    ]
    if labelled:
        x, y, probability = np.float64(labelled).T
        logit_grid = (
            a + b * x
            for a in np.linspace(-10, 10, 101)
            for b in np.sinh(np.linspace(-8, 8, 201))
        )
        min_log_loss = min(
            np.mean(np.logaddexp(0, logits) - y * logits) for logits in logit_grid
        )
        assert (
            -np.mean(np.log(np.where(y, probability, 1 - probability)))
            <= min_log_loss + 0.001
        )


def _reference_triplet_accuracy(points: np.ndarray, labels: np.ndarray) -> float:
    accuracies = []
    for anchor, point in enumerate(points):
        distances = ((points - point) ** 2).sum(axis=1)
        same_label = labels == labels[anchor]
        pos_distances = distances[same_label & (np.arange(len(points)) != anchor)]
        neg_distances = distances[~same_label]
        if len(pos_distances) and len(neg_distances):
            accuracies.append(
                np.searchsorted(np.sort(pos_distances), neg_distances).mean()
                / len(pos_distances)
            )
    return np.mean(accuracies)


def ranking_projection(rows, data: Dataset):
    assert sorted(row[:2] for row in rows) == [
        (row.vector_id, dim) for row in data.vectors for dim in range(16)
    ]
    if rows:
        points = np.array([row.embedding for row in data.vectors])
        projected = np.reshape([row[2] for row in sorted(rows)], (-1, 16))
        assert np.allclose(points @ np.linalg.lstsq(points, projected)[0], projected)
        is_labelled = np.array([row.category is not None for row in data.vectors])
        labels = np.array(
            [row.category for row in data.vectors if row.category is not None]
        )
        assert _reference_triplet_accuracy(
            projected[is_labelled], labels
        ) >= _reference_triplet_accuracy(points[is_labelled], labels)


def ranking_network_train(rows, data: Dataset):
    assert bool(rows) == bool(data.planes)
    losses = defaultdict(float)
    for stage, held_out, _, _, _, mean_loss in rows:
        losses[stage, held_out] += mean_loss
    assert not rows or losses["trained", False] < losses["untrained", False]
