import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from pixeltwin.functions.networks import RankingNetwork
from pixeltwin.functions.pixels import EDITS
from pixeltwin.operators import neighbours
from pixeltwin.operators.archive import filter_valid_hashes
from pixeltwin.operators.points import Points
from pixeltwin.operators.shards import filter_valid_decimals
from pixeltwin.plans import buckets
from pixeltwin.plans.learning import copy_probability, ranking_projection
from pixeltwin.plans.training import compute_loss_and_gradient, train_ranking_network
from pixeltwin.plans.vectors import (
    build_vector_index,
    embed_pictures,
    search_vector_index,
)
from pixeltwin.sources.models import load_network
from pixeltwin.sources.snapshots import Snapshot
from pixeltwin.sources.tables import read_table
from tests.brute_force import thumbnail, vector_distances
from tests.encoders import make_onnx_model
from tests.support import assert_same_rows, create_df, to_sorted_tuples


def create_image_df(spark, images: list[np.ndarray]):
    height, width, channels = zip(*(np.atleast_3d(image).shape for image in images))
    urls = [f"{i:04}" for i in range(len(images))]
    pixels = [np.uint8(image).tobytes() for image in images]
    return create_df(
        spark, url=urls, height=height, width=width, channels=channels, pixels=pixels
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda weights: weights.limit(0),
        lambda weights: weights.filter("unit_id != 0"),
        lambda weights: weights.selectExpr(
            "* EXCEPT (weights)", "slice(weights, 2, 999) AS weights"
        ),
        lambda weights: weights.selectExpr(
            "* EXCEPT (bias)", "if(unit_id = 7, NULL, bias) AS bias"
        ),
    ],
)
def test_load_network_rejects_malformed_weights(spark, odd_data, damage):
    with pytest.raises(ValueError):
        load_network(spark, damage(read_table(spark, odd_data, "model_weights")))


@pytest.mark.parametrize(
    "job",
    [buckets.projection_buckets, buckets.kmeans_buckets, buckets.bisecting_buckets],
)
def test_saved_bucketing_model_reproduces_job_assignments(
    spark, odd_data, tmp_path, job
):
    if job is buckets.bisecting_buckets:
        df = (
            filter_valid_hashes(read_table(spark, odd_data, "archive_hashes"), [32])
            .select("hash_hex")
            .distinct()
        )
    else:
        df = filter_valid_decimals(read_table(spark, odd_data, "hashed_images"))
    assert_same_rows(job(df, tmp_path), buckets.assign_probe_buckets(tmp_path, df))


def test_kmeans_clusters_do_not_collapse_on_dominant_hash(spark, tmp_path):
    hashes_df = spark.range(300_000).selectExpr(
        "id AS seq", "repeat(string(abs(xxhash64(least(id, 150)))), 9) AS dhash"
    )
    assert (
        buckets.kmeans_buckets(hashes_df, tmp_path)
        .select("cluster_id")
        .distinct()
        .count()
        >= 10
    )


def test_outlier_vectors_get_separate_clusters(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(100_000, 2))
    points[:5] = 1_000 * np.array([[1, 0], [0, 1], [-1, 0], [0, -1], [2, 2]])
    vectors = create_df(spark, vector_id=range(len(points)), embedding=points.tolist())
    assignments = buckets.vector_clusters(vectors, tmp_path, k=6)
    assert (
        assignments.selectExpr("sum(distance)").first()[0]
        < 1.1 * (points[5:] ** 2).sum()
    )


def test_projection_reports_ranking_accuracy_against_original_embeddings(
    spark, tmp_path, caplog
):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 60, 1500)
    points = rng.normal(size=(60, 64))[labels] + rng.normal(size=(1500, 64))
    ranking_projection(
        create_df(
            spark, vector_id=range(1500), category=labels, embedding=points.tolist()
        ),
        tmp_path,
        64,
        2,
    )
    properties = Snapshot.load(spark, tmp_path).properties
    assert (
        0.5 < properties["accuracy_after"] < properties["accuracy_before"]
        and "no map to 2 numbers" in caplog.text
    )


@pytest.mark.parametrize("count", [1, 2, 5])
def test_bisecting_stops_when_each_cluster_has_one_hash(spark, tmp_path, count):
    assignments = buckets.bisecting_buckets(
        create_df(spark, hash_hex=[f"{2**i:0256x}" for i in range(count)]), tmp_path
    )
    assert len({branch for _, branch in to_sorted_tuples(assignments)}) == count


@pytest.mark.parametrize("labels", [[True, True, False, False], [True] * 4, [None] * 4])
def test_copy_probability_handles_separable_and_missing_labels(spark, tmp_path, labels):
    rows = [
        (i, 32, distance, label, "scored")
        for i, (distance, label) in enumerate(zip([0, 10, 11, 1024], labels))
    ]
    claims = spark.createDataFrame(
        rows,
        "request_id long, hash_size int, distance int, is_copy boolean, status string",
    )
    predictions = to_sorted_tuples(
        copy_probability(claims, tmp_path).select("request_id", "probability")
    )
    assert [p for _, p in predictions] == [
        None if label is None else pytest.approx(float(label), abs=0.005)
        for label in labels
    ]
    assert Snapshot.load(spark, tmp_path, model="copy_probability")


def test_cell_pruning_preserves_recall_on_clustered_vectors(spark, as_if_huge):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 3))[rng.integers(0, 40, 700)] * 3
        + rng.normal(size=(700, 3)) / 4
    )
    df = create_df(spark, id=range(len(points)), embedding=points.tolist())
    distances = vector_distances(points[:, None], points)
    exact_pairs = {
        (a, b, distances[a, b])
        for a, b in np.argwhere(distances <= 0.1).tolist()
        if a < b
    }
    assert_same_rows(neighbours.near_pairs(df, 0.1), exact_pairs)
    approx_pairs = set(to_sorted_tuples(neighbours.near_pairs(df, 0.1, recall=0.97)))
    assert approx_pairs <= exact_pairs and 0.95 * len(exact_pairs) <= len(
        approx_pairs
    ) < len(exact_pairs)
    expected_neighbours = [
        (a, b, distances[a, b], rank)
        for a in range(700)
        for rank, b in enumerate(np.argsort(distances[a], kind="stable")[:25], 1)
    ]
    assert_same_rows(
        neighbours.find_exact_neighbours(Points.of(df), Points.of(df), k=25),
        expected_neighbours,
    )


def test_single_probe_pushes_cell_filter_down_to_stored_index(
    spark, tmp_path, as_if_huge, checkpointed_plans
):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(30, 8)) * 9, 30, axis=0) + rng.normal(
        size=(900, 8)
    )
    df = create_df(spark, id=range(len(points)), embedding=points.tolist())
    assert build_vector_index(Points.of(df), tmp_path).properties["visits"] < 10
    hits = search_vector_index(tmp_path, Points.of(df.filter("id = 0")), visits=10)
    assert "EqualTo(cell," in checkpointed_plans[-1]
    nearest_ids = np.argsort(vector_distances(points[0], points))[:10]
    assert_same_rows(hits.select("rank", "match_id"), enumerate(nearest_ids, 1))


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = np.float64(RankingNetwork.untrained(1).weights)
    views = rng.integers(0, 256, (4, 5, 32, 32))
    _, gradient = compute_loss_and_gradient(RankingNetwork(weights), views)
    for weight_slice in (slice(0, 80), slice(80, 240), slice(240, None)):
        step = np.zeros_like(weights)
        step[weight_slice] = 1e-7 * rng.normal(size=len(step[weight_slice]))
        loss_plus, loss_minus = (
            compute_loss_and_gradient(RankingNetwork(weights + delta), views)[0]
            for delta in (step, -step)
        )
        assert gradient @ step == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-3, abs=0
        )


@pytest.mark.parametrize("n_partitions", [1, 64])
def test_trained_network_ranks_copies_of_held_out_images_first(
    spark, tmp_path, n_partitions
):
    rng = np.random.default_rng(3)
    images = [
        np.uint8(thumbnail(rng.integers(0, 236, (7, 7)), 40, 40)) for _ in range(460)
    ]
    train_images = images[:400]
    test_images = images[400:]
    train_df = create_image_df(spark, train_images).repartition(n_partitions)
    evaluation = train_ranking_network(train_df, tmp_path).read("evaluation")
    assert evaluation.filter(
        "held_out AND stage = 'trained' AND accuracy > 0.9"
    ).count() == len(EDITS)

    def compute_accuracy(network) -> float:
        embeddings = network(test_images)
        negative_distances = np.sort(
            vector_distances(embeddings[:, None], embeddings), axis=1
        )[:, 1:]
        positive_distances = (
            vector_distances(
                embeddings, network([edit(image) for image in test_images])
            )
            for edit in EDITS.values()
        )
        return min(
            np.mean(distances[:, None] < negative_distances)
            for distances in positive_distances
        )

    assert (
        compute_accuracy(RankingNetwork.untrained(0)) < 0.8
        and compute_accuracy(load_network(spark, tmp_path)) > 0.9
    )


def test_embeds_images_with_custom_onnx_model(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    rng = np.random.default_rng(4)
    filters = np.float32(rng.normal(size=(6, 3, 3, 3)))
    images = [rng.integers(0, 256, (9 + i, 20, 3)) for i in range(40)]
    (tmp_path / "model.onnx").write_bytes(make_onnx_model(filters, 12))
    snapshot = embed_pictures(
        create_image_df(spark, images),
        str(tmp_path / "model.onnx"),
        tmp_path / "vectors",
    )
    assert snapshot.properties["length"] == 6
    for image, (_, vector) in zip(
        images, to_sorted_tuples(snapshot.read("vectors")), strict=True
    ):
        bgr = (
            np.array([thumbnail(image[..., channel], 12, 12) for channel in range(3)])
            / 255
        )
        feature_maps = np.einsum(
            "cyxij,fcij->fyx", sliding_window_view(bgr, (3, 3), (1, 2)), filters
        )
        pooled = np.maximum(feature_maps, 0).mean(axis=(1, 2))
        assert vector == pytest.approx(pooled / np.linalg.norm(pooled), abs=1e-5)
