"""Supervised training jobs: a copy classifier and a low-dimensional projection of the embeddings."""

import logging
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixeltwin.functions.vectors import (
    matrix_to_list_array,
    as_matrix,
    rough_distances,
    rowwise_matmul,
    squared_norms,
)
from pixeltwin.operators.points import Points, map_point_batches, sum_over_tasks
from pixeltwin.operators.relational import aggregate
from pixeltwin.runtime import run_in_parallel, materialize
from pixeltwin.sources.models import matrix_to_df
from pixeltwin.sources.snapshots import Draft, publish

log = logging.getLogger(__name__)

PROJECTED_LENGTH = 16
LABEL_SAMPLE_SIZE = 8_000

_NORMALIZED_DISTANCE_SQL = "distance / (hash_size * hash_size)"
_ROWS_PER_ANCHOR = 16
_TRIPLET_STEPS, _TRIPLETS_PER_STEP = 300, 1_024


def _fit_logistic(
    x: np.ndarray, n_pairs: np.ndarray, n_copies: np.ndarray
) -> np.ndarray:
    """Minimize the mean log loss using Newton's method with step halving. Returns the intercept and slope."""
    design = np.column_stack([np.ones(len(x)), x])
    n_total = n_pairs.sum()

    def log_loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (n_pairs * np.logaddexp(0, logits) - n_copies * logits).sum() / n_total

    weights = np.zeros(2)
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (n_pairs * probs - n_copies) / n_total
        step = (
            np.linalg.pinv(
                design.T * (n_pairs * probs * (1 - probs)) @ design / n_total, 1e-13
            )
            @ gradient
        )
        # Perfectly separable labels have no finite optimum, so stop once the expected improvement is negligible.
        if step @ gradient < 1e-5:
            break
        while log_loss(weights - step) > log_loss(weights):
            step /= 2
        weights -= step
    return weights


def with_probability(
    claims: DataFrame, intercept: float | None, slope: float | None
) -> DataFrame:
    """Add the ``probability`` of a true copy to rows with ``distance`` and ``hash_size``. Null without a model."""
    if intercept is None:
        return claims.selectExpr("*", "double(NULL) AS probability")
    logit_expr = f"{intercept!r}D + {slope!r}D * ({_NORMALIZED_DISTANCE_SQL})"
    return claims.selectExpr("*", f"1 / (1 + exp(-({logit_expr}))) AS probability")


def copy_probability(claims: DataFrame, output: str) -> DataFrame:
    """Fit a logistic regression on the labelled rows from ``score_claims``, and predict for all scored claims.

    The only feature is the normalized Hamming distance. It has at most 1,025 distinct values, so Spark aggregates
    the labels into a histogram and the model is fitted on the driver.
    """
    scored = claims.filter("status = 'scored'").select(
        "request_id", "hash_size", "distance", "is_copy"
    )
    scored = materialize(scored).rows
    labelled = scored.filter("is_copy IS NOT NULL").selectExpr(
        f"{_NORMALIZED_DISTANCE_SQL} AS x", "is_copy"
    )
    histogram = sorted(
        aggregate(labelled, ["x"], "count(*)", "count_if(is_copy)").collect()
    )
    intercept, slope = (
        _fit_logistic(*np.array(histogram).T).tolist() if histogram else (None, None)
    )
    Draft.fresh(claims.sparkSession, output).commit(
        model="copy_probability", intercept=intercept, slope=slope
    )
    return with_probability(scored, intercept, slope)


def triplet_accuracy(
    vectors: np.ndarray, labels: np.ndarray, anchors: np.ndarray
) -> float:
    """Return the fraction of triplets whose positive is strictly closer than the negative, averaged over anchors."""
    accuracies = []
    distances = np.vstack(
        [block for _, block in rough_distances(vectors[anchors], vectors)]
    )
    for anchor, row in zip(anchors, distances):
        is_positive = labels == labels[anchor]
        neg_dists, is_positive[anchor] = np.sort(row[~is_positive]), False
        if len(neg_dists) and is_positive.any():
            accuracies.append(
                1
                - np.searchsorted(neg_dists, row[is_positive], side="right").mean()
                / len(neg_dists)
            )
    return float(np.mean(accuracies)) if accuracies else 0.0


def _compute_second_moments(df: DataFrame) -> np.ndarray:
    """Return the sum of ``weight * outer(v, v)`` over all rows, where ``v`` is ``embedding`` with a 1 appended."""

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [as_matrix(batch["embedding"]), np.ones(len(batch))]
        )
        return augmented.T * batch["weight"].to_numpy() @ augmented

    flat_moments = sum_over_tasks(
        df, lambda batches: sum(map(compute_batch_moments, batches))
    )
    return flat_moments.reshape(round(len(flat_moments) ** 0.5), -1)


def _fit_lda_projections(
    within_cov: np.ndarray, between_cov: np.ndarray, n_out: int
) -> list[np.ndarray]:
    """Return linear discriminant analysis (LDA) projection matrices for several regularization strengths."""
    variances, axes = np.linalg.eigh(within_cov)
    variances = np.maximum(variances, 0)
    projections = []
    scale = max(variances.mean(), 1e-9 * np.trace(between_cov), 1e-300)
    for shrinkage, damping in product((0.01, 0.3, 10.0), (0.0, 0.5)):
        whitening = axes / np.sqrt(variances + shrinkage * scale)
        eigvals, eigvecs = np.linalg.eigh(whitening.T @ between_cov @ whitening)
        eigvals = np.maximum(eigvals[::-1][:n_out], 0)
        eigvecs = eigvecs[:, ::-1][:, :n_out]
        projections.append(whitening @ eigvecs * (eigvals / (1 + eigvals)) ** damping)
    return projections


def _minimize_triplet_loss(
    matrix: np.ndarray, vectors: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fine-tune a projection matrix by SGD with momentum on a smoothed count of misranked random triplets."""
    order = np.argsort(labels)
    rng = np.random.default_rng(1)
    vectors = vectors[order]
    labels = labels[order]
    momentum = np.zeros_like(matrix)
    class_starts = np.searchsorted(labels, labels)
    class_ends = np.searchsorted(labels, labels, side="right")
    for learning_rate in np.linspace(0.02, 0, _TRIPLET_STEPS if len(labels) else 0):
        anchors, negatives = rng.integers(len(labels), size=(2, _TRIPLETS_PER_STEP))
        positives = rng.integers(class_starts[anchors], class_ends[anchors])
        pos_diff = vectors[anchors] - vectors[positives]
        neg_diff = vectors[anchors] - vectors[negatives]
        pos_sq_dist = squared_norms(pos_diff @ matrix) + 1e-300
        neg_sq_dist = squared_norms(neg_diff @ matrix) + 1e-300
        loss = (1 + np.tanh(3 * (np.log(pos_sq_dist) - np.log(neg_sq_dist)))) / 2
        weights = (
            loss
            * (1 - loss)
            * (positives != anchors)
            * (labels[negatives] != labels[anchors])
        )
        gradient = pos_diff.T * (weights / pos_sq_dist) @ (
            pos_diff @ matrix
        ) - neg_diff.T * (weights / neg_sq_dist) @ (neg_diff @ matrix)
        momentum = 0.9 * momentum + gradient
        matrix = matrix - learning_rate * np.linalg.norm(matrix) * momentum / (
            np.linalg.norm(momentum) or 1
        )
    return matrix


def _sample_labelled_vectors(
    labelled: Points, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = labelled.sample_rows(sample_size, seed, "category")
    return (
        as_matrix(sample["embedding"]),
        sample["category"].combine_chunks().dictionary_encode().indices.to_numpy(),
    )


def fit_projection(
    labelled: Points, length: int, n_out: int, sample_rows: int
) -> tuple[np.ndarray, dict[str, float]]:
    """Return a linear projection that clusters rows by ``category``, and the triplet accuracy before and after.

    LDA and PCA over all rows produce several candidates. The best is fine-tuned on triplets from a training sample
    of about ``sample_rows`` rows, and all candidates are evaluated on a validation sample of similar size.
    """
    if not labelled.n_rows:
        return np.eye(length, n_out), {}
    mean_expr = f"array({', '.join(f'avg(embedding[{i}])' for i in range(length))}) AS embedding"
    row_moments, class_moments, train_sample, (val_vectors, val_labels) = (
        run_in_parallel(
            labelled.rows.sparkSession,
            lambda: _compute_second_moments(
                labelled.rows.selectExpr("embedding", "1L AS weight")
            ),
            lambda: _compute_second_moments(
                aggregate(labelled.rows, ["category"], mean_expr, "count(*) AS weight")
            ),
            lambda: _sample_labelled_vectors(labelled, sample_rows, seed=1),
            lambda: _sample_labelled_vectors(labelled, sample_rows, seed=1 << 32),
        )
    )
    global_mean = row_moments[-1, :-1] / labelled.n_rows
    within_cov = (row_moments - class_moments)[:-1, :-1] / labelled.n_rows
    between_cov = class_moments[:-1, :-1] / labelled.n_rows - np.outer(
        global_mean, global_mean
    )
    pca_projection = np.linalg.eigh(within_cov + between_cov)[1][:, ::-1][:, :n_out]

    anchors = np.random.default_rng(1).permutation(len(val_vectors))[
        : max(1, sample_rows // _ROWS_PER_ANCHOR)
    ]
    candidates = [*_fit_lda_projections(within_cov, between_cov, n_out), pca_projection]
    scores = [
        triplet_accuracy(val_vectors @ candidate, val_labels, anchors)
        for candidate in candidates
    ]
    candidates.append(
        _minimize_triplet_loss(candidates[int(np.argmax(scores))], *train_sample)
    )
    scores.append(triplet_accuracy(val_vectors @ candidates[-1], val_labels, anchors))
    metrics = {
        "accuracy_before": triplet_accuracy(val_vectors, val_labels, anchors),
        "accuracy_after": max(scores),
    }
    return candidates[int(np.argmax(scores))], metrics


def project(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Apply a projection matrix with one row per input dimension, returning ``(vector_id, projected)``."""
    output_types = {"projected": pa.list_(pa.float64())}
    return map_point_batches(
        vectors,
        ["vector_id"],
        output_types,
        lambda batch: [matrix_to_list_array(rowwise_matmul(batch, matrix))],
    )


def ranking_projection(
    vectors: DataFrame,
    output: str,
    length: int,
    n_out: int = PROJECTED_LENGTH,
    sample_rows: int = LABEL_SAMPLE_SIZE,
) -> DataFrame:
    """Fit a low-dimensional projection on the rows with a ``category``, save it as ``map`` and apply it to every row.

    ``sample_rows`` limits the labelled rows collected to the driver (see ``fit_projection``). With many categories,
    ``n_out`` dimensions may be too few to preserve accuracy; the saved metrics show any drop and a warning is logged.
    """
    labelled = Points.of(
        vectors.filter("category IS NOT NULL").select("category", "embedding")
    )
    matrix, metrics = fit_projection(labelled, length, n_out, sample_rows)
    if metrics and metrics["accuracy_after"] < metrics["accuracy_before"]:
        log.warning(
            "no map to %d numbers was found that ranks as well as the embeddings: %s",
            n_out,
            metrics,
        )
    matrix_df = matrix_to_df(vectors.sparkSession, matrix, "input_no")
    publish(output, {"map": matrix_df}, model="ranking_projection", **metrics)
    return project(vectors, matrix)
