"""Train the ranking network with a triplet loss, so that edited copies embed closer to their original than other images.

Training is data-parallel. Images are sharded by content hash, so the result does not depend on how the input
is partitioned. In each epoch every shard trains from the shared weights, and Spark averages the results.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from pixeltwin.functions.networks import RankingNetwork
from pixeltwin.functions.pixels import EDITS, resize, to_grey
from pixeltwin.operators.pictures import map_image_batches
from pixeltwin.operators.relational import aggregate, union_all
from pixeltwin.runtime import materialize, repartition_small_input, estimate_task_count
from pixeltwin.sources.models import matrix_to_df
from pixeltwin.sources.snapshots import Snapshot, publish

EPOCHS = 4
MARGIN = 0.5
LEARNING_RATE = 0.01

# Mini-batch size. Each image is an in-batch negative for all the others.
BATCH_PICTURES = 16

# Number of local passes over each shard between weight-averaging steps.
PASSES_PER_EPOCH = 3

# Shards hold at most about SHARD_PICTURES images. Small tables use up to FEW_SHARDS of at least SMALL_SHARD_PICTURES each.
SHARD_PICTURES = 4_096
SMALL_SHARD_PICTURES = 128
FEW_SHARDS = 8

# One in this many distinct images is held out of training to measure generalisation.
HOLDOUT_MODULUS = 5

_INPUT_SIZE = RankingNetwork.SIDE
_N_VIEWS = 1 + len(EDITS)


def build_training_examples(images_df: DataFrame) -> DataFrame:
    """Return ``views``, the thumbnails of each image and its edited copies, and a ``held_out`` flag.

    Identical images are deduplicated, so that none is its own negative or leaks across the train/holdout split.
    """

    def encode_views(image: np.ndarray) -> bytes:
        grey = to_grey(image)
        augmented = [edit(grey) for edit in EDITS.values()]
        return b"".join(
            resize(view, _INPUT_SIZE, _INPUT_SIZE).tobytes()
            for view in (grey, *augmented)
        )

    examples_df = map_image_batches(
        repartition_small_input(images_df),
        [],
        {"views": pa.binary()},
        lambda images: [list(map(encode_views, images))],
    )
    examples_df = examples_df.filter("readable").select("views").distinct()
    return examples_df.selectExpr(
        "views", f"pmod(xxhash64(views), {HOLDOUT_MODULUS}) = 0 AS held_out"
    )


def _group_by_shard(examples_df: DataFrame) -> GroupedData:
    n_examples = examples_df.count()
    n_shards = max(
        1,
        ceil(n_examples / SHARD_PICTURES),
        min(FEW_SHARDS, n_examples // SMALL_SHARD_PICTURES),
    )
    sharded_df = examples_df.selectExpr(
        "views", f"pmod(hash(views), {n_shards}) AS shard"
    )
    return sharded_df.repartition(
        estimate_task_count(examples_df.sparkSession, n_shards, 0.5), "shard"
    ).groupBy("shard")


def _make_mini_batches(shard: pa.Table, rng: np.random.Generator) -> list[np.ndarray]:
    """Shuffle all of a shard's images into mini-batches. A single image forms no triplet, so it yields no batch."""
    views = np.frombuffer(
        b"".join(sorted(shard["views"].to_pylist())), np.uint8
    ).reshape(-1, _N_VIEWS, _INPUT_SIZE, _INPUT_SIZE)
    return (
        np.array_split(rng.permutation(views), ceil(len(views) / BATCH_PICTURES))
        if len(views) > 1
        else []
    )


def _compute_triplet_gaps(vectors: np.ndarray) -> np.ndarray:
    """Return the anchor-positive minus the anchor-negative squared distance, indexed by [anchor, edit, negative]."""
    anchors, positives = vectors[:, 0], vectors[:, 1:]
    gaps = 2 * (
        (anchors @ anchors.T)[:, None, :]
        - np.einsum("pd,ped->pe", anchors, positives)[:, :, None]
    )
    gaps[np.arange(len(gaps)), :, np.arange(len(gaps))] = np.nan
    return gaps


def compute_loss_and_gradient(
    network: RankingNetwork, views: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean hinge loss over all triplets in a mini-batch, and its gradient with respect to the weights."""
    vectors, backward = network.forward(views.reshape(-1, _INPUT_SIZE, _INPUT_SIZE))
    vectors = vectors.reshape(len(views), _N_VIEWS, -1)
    margin_violations = _compute_triplet_gaps(vectors) + MARGIN
    triplet_coeffs = (
        (margin_violations > 0) * 2 / np.count_nonzero(~np.isnan(margin_violations))
    ).astype(vectors.dtype)
    positive_coeffs = triplet_coeffs.sum(axis=2)[:, :, None]
    negative_coeffs = triplet_coeffs.sum(axis=1)
    grad_vectors = np.empty_like(vectors)
    grad_vectors[:, 0] = (negative_coeffs + negative_coeffs.T) @ vectors[:, 0] - (
        positive_coeffs * vectors[:, 1:]
    ).sum(axis=1)
    grad_vectors[:, 1:] = -positive_coeffs * vectors[:, :1]
    return float(np.nanmean(np.maximum(margin_violations, 0))), backward(
        grad_vectors.reshape(-1, grad_vectors.shape[2])
    )


class _Adam:
    """The Adam optimiser (Kingma and Ba, ICLR 2015)."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.n_steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.n_steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        step_size = (
            self.rate * (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        self.weights = self.weights - step_size * self._mean / (
            np.sqrt(self._square) + 1e-6
        )


def evaluate(examples_df: DataFrame, networks: dict[str, RankingNetwork]) -> DataFrame:
    """Return the triplet accuracy and mean loss of each named network, per edit, on the training and holdout splits."""
    fields = {
        "stage": pa.string(),
        "edit": pa.string(),
        "n": pa.int64(),
        "n_right": pa.int64(),
        "loss": pa.float64(),
    }

    def evaluate_shard(shard: pa.Table) -> pa.Table:
        rows = []
        for views in _make_mini_batches(shard, np.random.default_rng(0)):
            for stage, network in networks.items():
                gaps = _compute_triplet_gaps(
                    network.embed(views.reshape(-1, _INPUT_SIZE, _INPUT_SIZE)).reshape(
                        len(views), _N_VIEWS, -1
                    )
                )
                metrics = (
                    ~np.isnan(gaps),
                    gaps < 0,
                    np.maximum(gaps + MARGIN, 0).astype(np.float64),
                )
                sums = (np.nansum(values, axis=(0, 2)).tolist() for values in metrics)
                rows += [(stage, *row) for row in zip(EDITS, *sums)]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))

    def evaluate_split(held_out: str) -> DataFrame:
        shards = _group_by_shard(examples_df.filter(f"held_out = {held_out}"))
        metrics_df = shards.applyInArrow(
            evaluate_shard,
            "stage string, edit string, n bigint, n_right bigint, loss double",
        )
        return metrics_df.selectExpr("*", f"{held_out} AS held_out")

    return aggregate(
        union_all(map(evaluate_split, ("false", "true"))),
        ["stage", "held_out", "edit"],
        "sum(n) AS n_triplets",
        "sum(n_right) / sum(n) AS accuracy",
        "sum(loss) / sum(n) AS mean_loss",
    )


def _train_epoch(shards: GroupedData, weights: np.ndarray, epoch: int) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        optimiser = _Adam(weights, LEARNING_RATE / (1 + epoch) ** 0.5)
        rng = np.random.default_rng(epoch)
        for views in (
            views
            for _ in range(PASSES_PER_EPOCH)
            for views in _make_mini_batches(shard, rng)
        ):
            optimiser.step(
                compute_loss_and_gradient(RankingNetwork(optimiser.weights), views)[1]
            )
        positions = np.arange(len(weights))
        return pa.table(
            {
                "position": positions,
                "value": optimiser.weights,
                "n": np.full_like(positions, len(shard)),
            }
        )

    shard_weights_df = shards.applyInArrow(
        train_shard, "position bigint, value float, n bigint"
    )
    mean_weights = aggregate(
        shard_weights_df,
        ["position"],
        "float(sum(double(value) * n) / sum(n)) AS value",
    ).toArrow()
    return (
        mean_weights.sort_by("position")["value"].to_numpy()
        if len(mean_weights)
        else weights
    )


def fit_network(
    examples_df: DataFrame, network: RankingNetwork, epochs: int = EPOCHS
) -> RankingNetwork:
    """Train a network on all examples that are not held out."""
    shards = _group_by_shard(examples_df.filter("NOT held_out"))
    for epoch in range(epochs):
        network = RankingNetwork(_train_epoch(shards, network.weights, epoch))
    return network


def train_ranking_network(
    images_df: DataFrame, output: str, epochs: int = EPOCHS, seed: int = 0
) -> Snapshot:
    """Write the trained ``weights``, and an ``evaluation`` of the network before and after training."""
    examples_df = materialize(build_training_examples(images_df)).rows
    untrained_network = RankingNetwork.untrained(seed)
    network = fit_network(examples_df, untrained_network, epochs)
    tables = {
        "weights": matrix_to_df(images_df.sparkSession, network.weights[None], "part"),
        "evaluation": evaluate(
            examples_df, {"untrained": untrained_network, "trained": network}
        ),
    }
    return publish(output, tables, model="ranking_network", epochs=epochs)
