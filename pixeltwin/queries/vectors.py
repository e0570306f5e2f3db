"""Queries for image embeddings and vector search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixeltwin.operators import neighbours
from pixeltwin.operators.points import Points
from pixeltwin.plans import vectors
from pixeltwin.queries.collection import index_collection
from pixeltwin.queries.sql import VECTOR_CTES
from pixeltwin.runtime import run_in_parallel, new_scratch_path
from pixeltwin.sources.models import Network, load_network, load_latest_network
from pixeltwin.sources.snapshots import Snapshot
from pixeltwin.sources.tables import read_table, read_tables

PAIR_RECALL = 0.99

VECTOR_STORE_SQL = f"""WITH {VECTOR_CTES}
SELECT url, vector_id, origin, category, embedding FROM vectors
QUALIFY row_number() OVER (PARTITION BY url ORDER BY saved_at DESC, vector_id DESC) = 1"""

VECTOR_SEARCH_SQL = (
    f"WITH {VECTOR_CTES} SELECT probe_id, rank, match_id, url, distance FROM neighbours"
)

VECTOR_PRECISION_AT_K_SQL = f"""WITH {VECTOR_CTES}
SELECT category, count(DISTINCT probe_id) AS n_probes, count(match_category) AS n_judged,
       count(*) FILTER (match_category = category) AS n_same, n_same / nullif(n_judged, 0) AS share_same
FROM neighbours WHERE category IS NOT NULL GROUP BY category"""


def _load_dataset_network(spark: SparkSession, data_dir: str) -> Network:
    return load_network(spark, read_table(spark, data_dir, "model_weights"))


def _build_dataset_vector_table(
    spark: SparkSession, data_dir: str, network: Network
) -> Snapshot:
    sources = read_tables(spark, data_dir, "manifest_lines", "image_files")
    return vectors.build_vector_table(
        spark, *sources, network, new_scratch_path(spark, "vectors")
    )


def explode_vectors(snapshot: Snapshot) -> DataFrame:
    """Explode a stored vector table into one row per URL and embedding dimension."""
    return snapshot.read("vectors").selectExpr(
        "url", "posexplode(embedding) AS (dim, component)"
    )


def _read_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.filter_valid_vectors(
        read_table(spark, data_dir, "image_vectors")
    ).withColumnRenamed("vector_id", "id")


def _load_probes_and_corpus(
    spark: SparkSession, data_dir: str, probe_filter: str = "true"
) -> list[Points]:
    vectors_df = _read_valid_vectors(spark, data_dir)
    probes_df = vectors_df.filter(f"origin = 'upload' AND {probe_filter}")
    corpus_df = vectors_df.filter("origin = 'corpus'")
    return run_in_parallel(
        spark, lambda: Points.of(probes_df), lambda: Points.of(corpus_df)
    )


def image_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored embedding network to each decoded image."""
    images_df, weights_df = read_tables(spark, data_dir, "pictures", "model_weights")
    return explode_vectors(
        vectors.embed_pictures(
            images_df, weights_df, new_scratch_path(spark, "vectors")
        )
    )


def build_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each image in the manifest with the stored network and write the vector table."""
    return explode_vectors(
        _build_dataset_vector_table(
            spark, data_dir, _load_dataset_network(spark, data_dir)
        )
    )


def upload_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the uploads, save their vectors and return the ten nearest stored images for each."""
    network = _load_dataset_network(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "uploads")
    vector_table = _build_dataset_vector_table(spark, data_dir, network)
    snapshot = vectors.search_uploads(
        uploads_df,
        network,
        vector_table.location,
        new_scratch_path(spark, "neighbours"),
    )
    return snapshot.read("neighbours")


def ranking_network_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each image in the manifest as a unit vector using the latest supplied convolutional network."""
    model_id, network = load_latest_network(
        read_table(spark, data_dir, "ranking_networks")
    )
    return explode_vectors(
        _build_dataset_vector_table(spark, data_dir, network)
    ).withColumn("model_id", F.lit(model_id).cast("bigint"))


def ranking_network_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save collection and upload embeddings from the latest network, then find each upload's ten nearest neighbours."""
    model_id, network = load_latest_network(
        read_table(spark, data_dir, "ranking_networks")
    )
    sources = read_tables(spark, data_dir, "manifest_lines", "image_files", "uploads")
    snapshot = vectors.embed_and_search(
        *sources, network, new_scratch_path(spark, "vector-store")
    )
    return snapshot.read("neighbours").withColumn(
        "model_id", F.lit(model_id).cast("bigint")
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each upload by fingerprint, falling back to vector search when there is no match."""
    network = _load_dataset_network(spark, data_dir)
    index, vector_table = run_in_parallel(
        spark,
        lambda: index_collection(spark, data_dir),
        lambda: _build_dataset_vector_table(spark, data_dir, network),
    )
    return vectors.hybrid_search(
        read_table(spark, data_dir, "uploads"),
        index.location,
        network,
        vector_table.location,
    )


def vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the model's vectors into a table keyed by URL and read it back."""
    vectors_df = vectors.upsert_vectors(
        read_table(spark, data_dir, "image_vectors"),
        new_scratch_path(spark, "vector-store"),
    )
    return vectors_df.select("url", "vector_id", "origin", "category", "embedding")


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest corpus images for each upload using exact k-NN search on the embeddings."""
    probes, corpus = _load_probes_and_corpus(spark, data_dir)
    neighbours_df = neighbours.find_exact_neighbours(probes, corpus, vectors.DEFAULT_K)
    enriched_df = neighbours.with_match_columns(neighbours_df, probes, corpus, "url")
    return enriched_df.select("probe_id", "rank", "match_id", "url", "distance")


def vector_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours per uploaded vector, using a stored index to avoid a full scan."""
    probes, corpus = _load_probes_and_corpus(spark, data_dir)
    index = vectors.build_vector_index(
        corpus, new_scratch_path(spark, "vector-index"), typical_probes=probes
    )
    return vectors.search_vector_index(index.location, probes).select(
        "probe_id", "rank", "match_id", "distance"
    )


def vector_near_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate image pairs with an approximate similarity self-join on the vector table."""
    return neighbours.near_pairs(
        _read_valid_vectors(spark, data_dir),
        vectors.NEAR_DUPLICATE_DISTANCE,
        PAIR_RECALL,
    )


def vector_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 per category: the fraction of each probe's nearest neighbours that share its category."""
    probes, corpus = _load_probes_and_corpus(spark, data_dir, "category IS NOT NULL")
    return neighbours.precision_at_k_by_category(probes, corpus, vectors.DEFAULT_K)
