"""Standard and bisecting k-means, fitted on all rows with MLlib. Both yield plain centroids that are easy to save."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from pixeltwin.functions.vectors import squared_norms
from pixeltwin.runtime import run_in_parallel, new_scratch_path

MAX_ITERATIONS = 100

EMPTY_CENTROIDS = np.zeros((0, 0))


def fit_kmeans(
    df: DataFrame,
    vector_col: Column,
    k: int,
    seed: int,
    n_init: int = 1,
    weight: str | None = None,
) -> np.ndarray:
    """Return the k centroids of the lowest-cost of ``n_init`` runs, or one per distinct vector if there are fewer."""
    if df.isEmpty():
        return EMPTY_CENTROIDS
    features = df.select(
        array_to_vector(vector_col).alias("features"), *filter(None, [weight])
    )
    params = {
        "k": k,
        "maxIter": MAX_ITERATIONS,
        **({"weightCol": weight} if weight else {}),
    }
    fit_jobs = (
        partial(KMeans(seed=seed + run, **params).fit, features)
        for run in range(n_init)
    )
    models = run_in_parallel(df.sparkSession, *fit_jobs)
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


@dataclass(frozen=True)
class BisectingTree:
    """A tree that routes points to the nearer child centroid. ``branches`` holds node paths, one '0' or '1' per split."""

    branches: list[str]
    centres: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        scores = dict(
            zip(
                self.branches,
                (points @ self.centres.T - squared_norms(self.centres) / 2).T,
            )
        )
        paths = np.full(len(points), "", object)
        for parent in sorted(
            branch for branch in self.branches if branch + "0" in scores
        ):
            at_parent = paths == parent
            paths[at_parent] = np.where(
                scores[parent + "1"] > scores[parent + "0"], parent + "1", parent + "0"
            )[at_parent]
        return paths


def fit_bisecting_kmeans(
    df: DataFrame, vector_col: Column, k: int, seed: int
) -> BisectingTree:
    """Bisect clusters level by level until there are k clusters or none is divisible."""
    if df.isEmpty():
        return BisectingTree([], EMPTY_CENTROIDS)
    model = BisectingKMeans(k=k, seed=seed).fit(
        df.select(array_to_vector(vector_col).alias("features"))
    )
    # The fitted model exposes only its leaves, so read the internal nodes from the saved model.
    model.save(model_path := new_scratch_path(df.sparkSession, "bisecting-model"))
    nodes = {
        row["index"]: row
        for row in df.sparkSession.read.parquet(f"{model_path}/data/data").collect()
    }
    (root,) = nodes.keys() - {
        child for node in nodes.values() for child in node.children
    }
    bfs_nodes = [("", nodes[root])]
    for path, node in bfs_nodes:
        bfs_nodes += [
            (f"{path}{side}", nodes[child]) for side, child in enumerate(node.children)
        ]
    return BisectingTree(
        [path for path, _ in bfs_nodes],
        np.array([node.center.toArray() for _, node in bfs_nodes]),
    )
