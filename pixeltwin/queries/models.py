"""Queries that train and apply models on the dataset."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import FULL_SIZE
from pixeltwin.operators.archive import filter_valid_hashes
from pixeltwin.operators.search import score_claims
from pixeltwin.operators.shards import filter_valid_decimals
from pixeltwin.plans import buckets, learning
from pixeltwin.plans.training import train_ranking_network
from pixeltwin.plans.vectors import VECTOR_LENGTH, filter_valid_vectors
from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.tables import read_table, read_tables


def projection_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket decimal hashes by five random projections, as an alternative to MinHash signatures."""
    hashed_df = filter_valid_decimals(read_table(spark, data_dir, "hashed_images"))
    return buckets.projection_buckets(hashed_df, new_scratch_path(spark, "projections"))


def kmeans_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket decimal hashes into twelve k-means clusters, as an alternative to MinHash signatures."""
    hashed_df = filter_valid_decimals(read_table(spark, data_dir, "hashed_images"))
    return buckets.kmeans_buckets(hashed_df, new_scratch_path(spark, "kmeans"))


def bisecting_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the archive's fingerprints into twelve clusters of similar bit patterns with bisecting k-means."""
    hashes_df = filter_valid_hashes(
        read_table(spark, data_dir, "archive_hashes"), [FULL_SIZE]
    )
    return buckets.bisecting_buckets(hashes_df, new_scratch_path(spark, "bisecting"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group images into twelve clusters by embedding, each with a representative image."""
    vectors_df = filter_valid_vectors(read_table(spark, data_dir, "image_vectors"))
    return buckets.vector_clusters(vectors_df, new_scratch_path(spark, "themes"))


def copy_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled claims, and predict the probability that each claimed pair is a true copy."""
    claims_df = score_claims(
        *read_tables(spark, data_dir, "search_requests", "archive_hashes")
    )
    scored_df = learning.copy_probability(
        claims_df, new_scratch_path(spark, "copy-model")
    )
    return scored_df.selectExpr(
        "request_id", "distance", "is_copy IS NOT NULL AS labelled", "probability"
    )


def ranking_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a low-dimensional projection that ranks images of the same category closer than others."""
    vectors_df = filter_valid_vectors(read_table(spark, data_dir, "image_vectors"))
    projected_df = learning.ranking_projection(
        vectors_df, new_scratch_path(spark, "projection"), VECTOR_LENGTH
    )
    return projected_df.selectExpr(
        "vector_id", "posexplode(projected) AS (dim, component)"
    )


def ranking_network_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the convolutional ranking network, and return its triplet accuracy per edit, before and after training."""
    images_df = read_table(spark, data_dir, "pictures")
    return train_ranking_network(
        images_df, new_scratch_path(spark, "ranking-network")
    ).read("evaluation")
