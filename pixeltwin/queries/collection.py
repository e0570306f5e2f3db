"""Queries that build the lossless index of the manifest's images and search it with the uploads."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import FULL_SIZE
from pixeltwin.plans import full_index
from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.snapshots import Snapshot
from pixeltwin.sources.tables import read_table, read_tables


def index_collection(spark: SparkSession, data_dir: str) -> Snapshot:
    """Build the lossless index of the dataset's manifest in a new scratch location."""
    sources = read_tables(spark, data_dir, "manifest_lines", "image_files")
    return full_index.build_full_index(
        spark, *sources, new_scratch_path(spark, "full-index")
    )


def build_full_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index that keeps all 1,024 bits and every url, and return its catalog."""
    catalog_df = index_collection(spark, data_dir).read(f"catalog_{FULL_SIZE}")
    return catalog_df.select("hash_hex", "n_urls", "first_url", "last_url")


def search_upload_hits(index: str, uploads: DataFrame) -> DataFrame:
    hits_df = full_index.search_full_index(
        index, uploads, new_scratch_path(uploads.sparkSession, "hits")
    ).read("hits")
    return hits_df.select(
        "upload_id", "rank", "distance", "hash_hex", "n_urls", "last_url"
    )


def search_full_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every indexed image within Hamming distance 10 of each upload's 1,024-bit hash, nearest first."""
    return search_upload_hits(
        index_collection(spark, data_dir).location,
        read_table(spark, data_dir, "uploads"),
    )


def match_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the best-matching stored image for every upload, fetching each file once."""
    index = index_collection(spark, data_dir)
    uploads, files_df = read_tables(spark, data_dir, "uploads", "image_files")
    snapshot = full_index.export_matches(
        index.location, uploads, files_df, new_scratch_path(spark, "exported")
    )
    return snapshot.read("matches").join(
        snapshot.read("files").select("url", "n_bytes", "sha256"), "url"
    )


def mirrored_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find horizontally flipped copies, which a plain fingerprint search misses."""
    index = index_collection(spark, data_dir)
    uploads = read_table(spark, data_dir, "uploads")
    return full_index.search_mirrored(index.location, uploads)
