"""A generative label model that combines noisy labelling function (LF) votes into probabilistic binary labels.

Given the latent label, the votes form a Chow-Liu tree: each LF depends on the one it is most correlated with, so
redundant LFs are not double-counted. The tree and probabilities are fitted jointly by expectation-maximisation.
"""

from typing import NamedTuple

import numpy as np

# Prior firing rates of an LF on its own class and on the other class, and the prior's pseudo-count in documents.
_PRIOR_RIGHT = 0.5
_PRIOR_WRONG = 0.02
_PRIOR_DOCUMENTS = 2.0


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, or -1 for the root."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``counts[a, b, i, j]``: the total weight of the rows where LF i outputs a and LF j outputs b."""
    indicators = 1 - votes, votes
    return np.array(
        [
            [(first.T * weights) @ second for second in indicators]
            for first in indicators
        ]
    )


def _weighted_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the mutual information of each pair of LFs, scaled by the total row weight."""
    joint = joint + 1e-9
    expected = (
        joint.sum(axis=0, keepdims=True)
        * joint.sum(axis=1, keepdims=True)
        / joint.sum(axis=(0, 1))
    )
    return (joint * np.log(joint / expected)).sum(axis=(0, 1))


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    ``firing[label, parent_vote, lf]`` is the conditional probability that an LF fires. ``accuracies`` holds each
    LF's accuracy when it fires, and ``correlations`` the pairwise correlations between LFs given the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes, where 1 means an LF fired and 0 it abstained."""
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents]).astype(int)
        firing = self.firing[:, parent_votes, np.arange(votes.shape[1])]
        log_lik_0, log_lik_1 = np.log(np.where(votes > 0, firing, 1 - firing)).sum(
            axis=2
        )
        return (
            1
            + np.tanh(
                (np.log(self.prior / (1 - self.prior)) + log_lik_1 - log_lik_0) / 2
            )
        ) / 2


def _m_step(
    votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray, classes: np.ndarray
) -> LabelModel:
    row_weights = (counts * (1 - posterior), counts * posterior)
    lf_indices = np.arange(len(classes))
    joints = np.array([_joint_counts(votes, weights) for weights in row_weights])
    parents = _maximum_spanning_tree(
        _weighted_mutual_information(joints[0])
        + _weighted_mutual_information(joints[1])
    )

    edge_counts = joints[..., parents, lf_indices]
    edge_counts[:, 0, :, 0], edge_counts[:, 1, :, 0] = (
        edge_counts[..., 0].sum(axis=1),
        0,
    )
    prior_rates = np.where(classes == [[0], [1]], _PRIOR_RIGHT, _PRIOR_WRONG)[:, None]
    firing = (edge_counts[:, :, 1] + _PRIOR_DOCUMENTS * prior_rates) / (
        edge_counts.sum(axis=2) + _PRIOR_DOCUMENTS
    )

    fire_counts = joints[:, 1, 1, lf_indices, lf_indices]
    class_sizes = np.sum(row_weights, axis=1)
    covariance = sum(
        joints[y, 1, 1]
        - np.outer(fire_counts[y], fire_counts[y]) / max(class_sizes[y], 1e-9)
        for y in (0, 1)
    )
    std_devs = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    accuracies = (fire_counts[classes, lf_indices] + 0.5) / (
        fire_counts.sum(axis=0) + 1
    )
    prior = (class_sizes[1] + 1) / (class_sizes.sum() + 2)
    return LabelModel(
        prior, parents, firing, accuracies, covariance / np.outer(std_devs, std_devs)
    )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    gold_labels: np.ndarray,
    classes: np.ndarray,
    max_iterations: int = 100,
) -> LabelModel:
    """Fit the model to the distinct rows of ``votes``, weighted by their frequencies in ``counts``.

    ``classes`` is the label that each LF votes for. ``gold_labels`` is each row's true label, or NaN if unlabelled.
    Gold labels stay fixed during fitting. Unlabelled rows are initialised from their smoothed share of positive votes.
    """
    votes = votes.astype(np.float64)
    is_unlabelled = np.isnan(gold_labels)
    posterior = np.where(
        is_unlabelled, (votes @ classes + 0.05) / (votes.sum(axis=1) + 0.5), gold_labels
    )
    for _ in range(max_iterations):
        model = _m_step(votes, counts, posterior, classes)
        prev_posterior = posterior
        posterior = np.where(is_unlabelled, model.posterior(votes), gold_labels)
        if np.abs(posterior - prev_posterior).max(initial=0) < 1e-4:
            break
    return model
