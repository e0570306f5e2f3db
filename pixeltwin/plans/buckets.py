"""Bucketing and clustering jobs for hashes and vectors. Each saves its model, so new probes can be assigned later."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.functions.decimals import MAX_DIGITS
from pixeltwin.functions.vectors import (
    matrix_to_list_array,
    nearest_centroid,
    rowwise_matmul,
    squared_norms,
    l2_normalize,
)
from pixeltwin.operators.cells import compute_cell_means, cell_totals
from pixeltwin.operators.clustering import (
    BisectingTree,
    fit_bisecting_kmeans,
    fit_kmeans,
)
from pixeltwin.operators.points import Points, map_point_batches
from pixeltwin.operators.relational import aggregate
from pixeltwin.runtime import materialize, estimate_task_count
from pixeltwin.sources.models import matrix_to_df, read_matrix
from pixeltwin.sources.snapshots import Snapshot, publish

# Defaults for the alternative bucketing methods: seed, cluster count, projection count and projection bucket width.
SEED = 69
N_CLUSTERS = 12
N_PROJECTIONS = 5
BUCKET_LENGTH = 20.0

# Number of k-means restarts when clustering embeddings. The best fit is kept.
THEME_RESTARTS = 5

# A full-size hash takes 8 KB as a dense vector.
HASHES_PER_TASK = 20_000


def digit_matrix(decimals: pa.Array) -> np.ndarray:
    """Convert decimal hashes to a matrix of digits, left-aligned and right-padded with zeros."""
    ascii_digits = "".join(
        pc.ascii_rpad(decimals, MAX_DIGITS, "0").to_pylist()
    ).encode()
    return np.frombuffer(ascii_digits, np.uint8).reshape(-1, MAX_DIGITS) - np.float64(
        ord("0")
    )


def bit_matrix(hashes: pa.Array) -> np.ndarray:
    """Convert equal-length hex hashes to a matrix of bits."""
    packed = np.frombuffer(bytes.fromhex("".join(hashes.to_pylist())), np.uint8)
    return np.unpackbits(packed).reshape(len(hashes), -1).astype(np.float64)


def _project(
    hashed: DataFrame, directions: np.ndarray, bucket_length: float
) -> DataFrame:
    def project_batch(digits: np.ndarray) -> list:
        return [matrix_to_list_array(rowwise_matmul(digits, directions.T))]

    projected = map_point_batches(
        hashed,
        ["seq"],
        {"projections": pa.list_(pa.float64())},
        project_batch,
        "dhash",
        digit_matrix,
    )
    exploded = projected.selectExpr(
        "seq", "posexplode(projections) AS (table_no, projection)"
    )
    return exploded.selectExpr("*", f"floor(projection / {bucket_length}D) AS bucket")


def _assign_clusters(hashed: DataFrame, centres: np.ndarray) -> DataFrame:
    def assign_batch(digits: np.ndarray) -> list:
        return [nearest_centroid(digits, centres)]

    return map_point_batches(
        hashed,
        ["seq", "dhash"],
        {"cluster_id": pa.int32()},
        assign_batch,
        "dhash",
        digit_matrix,
    )


def _assign_branches(hashes: DataFrame, tree: BisectingTree) -> DataFrame:
    def assign_batch(bits: np.ndarray) -> list:
        return [tree.leaves_of(bits)]

    return map_point_batches(
        hashes,
        ["hash_hex"],
        {"branch": pa.string()},
        assign_batch,
        "hash_hex",
        bit_matrix,
    )


def projection_buckets(
    hashed: DataFrame,
    output: str,
    n_tables: int = N_PROJECTIONS,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Bucket rows of ``(seq, dhash)`` by projecting their digits onto random directions (Euclidean LSH)."""
    directions = l2_normalize(
        np.random.default_rng(seed).normal(size=(n_tables, MAX_DIGITS))
    )
    directions_df = matrix_to_df(hashed.sparkSession, directions, "table_no")
    publish(
        output,
        {"directions": directions_df},
        model="projection_buckets",
        bucket_length=bucket_length,
    )
    return _project(hashed, directions, bucket_length)


def kmeans_buckets(
    hashed: DataFrame, output: str, k: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Bucket rows of ``(seq, dhash)`` by k-means over their digits."""
    hash_counts = materialize(aggregate(hashed, ["dhash"], "count(*) AS n_rows")).rows
    digits = F.expr(f"cast(split(rpad(dhash, {MAX_DIGITS}, '0'), '') AS array<double>)")
    centres = fit_kmeans(hash_counts, digits, k, seed, weight="n_rows")
    publish(
        output,
        {"centres": matrix_to_df(hashed.sparkSession, centres, "cluster_id")},
        model="kmeans_buckets",
    )
    return _assign_clusters(hashed, centres)


def bisecting_buckets(
    fingerprints: DataFrame, output: str, k: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Assign each distinct hash one of k ``branch`` labels by bisecting k-means over bits. Hash sizes must match."""
    distinct_hashes, n_hashes = materialize(fingerprints.select("hash_hex").distinct())
    digits_sql = "transform(split(hash_hex, ''), digit -> int(conv(digit, 16, 10)))"
    bits_sql = f"flatten(transform({digits_sql}, d -> array(getbit(d, 3), getbit(d, 2), getbit(d, 1), getbit(d, 0))))"
    repartitioned = distinct_hashes.repartition(
        estimate_task_count(distinct_hashes.sparkSession, n_hashes, HASHES_PER_TASK),
        "hash_hex",
    )
    tree = fit_bisecting_kmeans(
        repartitioned, F.expr(bits_sql).cast("array<double>"), k, seed
    )
    centres_df = matrix_to_df(
        fingerprints.sparkSession, tree.centres, "branch", tree.branches
    )
    publish(output, {"centres": centres_df}, model="bisecting_buckets")
    return _assign_branches(distinct_hashes, tree)


def assign_probe_buckets(model_path: str, probes: DataFrame) -> DataFrame:
    """Assign new hashes to buckets using a model saved by one of the three bucketing jobs."""
    snapshot = Snapshot.load(probes.sparkSession, model_path)
    load_matrix = partial(read_matrix, snapshot)
    match snapshot.properties.get("model"):
        case "projection_buckets":
            return _project(
                probes,
                load_matrix("directions")[1],
                snapshot.properties["bucket_length"],
            )
        case "kmeans_buckets":
            return _assign_clusters(probes, load_matrix("centres")[1])
        case "bisecting_buckets":
            return _assign_branches(probes, BisectingTree(*load_matrix("centres")))
    raise ValueError(f"{model_path} holds no bucketing model")


def vector_clusters(
    vectors: DataFrame, output: str, k: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster rows of ``(vector_id, embedding)`` with k-means, and flag the row nearest to each cluster's mean."""
    points = Points.of(vectors.select("vector_id", "embedding"))
    centres = fit_kmeans(points.rows, F.col("embedding"), k, seed, THEME_RESTARTS)
    means = compute_cell_means(
        points.total(partial(cell_totals, centres=centres)), centres
    )
    publish(
        output,
        {"centres": matrix_to_df(vectors.sparkSession, centres, "cluster_id")},
        model="vector_clusters",
    )

    def assign_batch(batch: np.ndarray) -> list:
        cluster_ids = nearest_centroid(batch, centres)
        return [cluster_ids, squared_norms(batch - means[cluster_ids])]

    output_types = {"cluster_id": pa.int32(), "distance": pa.float64()}
    assignments = materialize(
        map_point_batches(points.rows, ["vector_id"], output_types, assign_batch)
    ).rows
    representatives = aggregate(
        assignments,
        ["cluster_id"],
        "min_by(vector_id, struct(distance, vector_id)) AS typical_id",
    )
    return assignments.join(F.broadcast(representatives), "cluster_id").selectExpr(
        "vector_id", "cluster_id", "distance", "vector_id = typical_id AS typical"
    )
