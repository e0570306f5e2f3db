"""Queries for incremental fingerprint updates. A cutoff timestamp splits the dataset into two successive runs."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.plans import maintenance
from pixeltwin.plans.index_updates import append_pictures
from pixeltwin.queries.collection import index_collection, search_upload_hits
from pixeltwin.queries.sql import HASH_CTES
from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.tables import read_table, read_tables

CUTOFF = "2025-03-01 00:00:00+00:00"
UPLOAD_CUTOFF = "2025-03-16 00:00:00+00:00"

INDEX_APPEND_SQL = f"""WITH {HASH_CTES}
SELECT url, seq, hash_size, hash_hex,
       CASE WHEN indexed_at < TIMESTAMPTZ '{CUTOFF}' THEN 'kept'
            WHEN url IN (SELECT url FROM archive WHERE indexed_at < TIMESTAMPTZ '{CUTOFF}') THEN 'updated'
            ELSE 'inserted' END AS action
FROM current"""


def index_append(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Store the fingerprints indexed before the cutoff, then upsert the rest, keeping the latest hash per URL."""
    archive_df = read_table(spark, data_dir, "archive_hashes")
    output_path = new_scratch_path(spark, "fingerprints")
    maintenance.merge_fingerprints(
        output_path, archive_df.filter(f"indexed_at < TIMESTAMP '{cutoff}'")
    )
    snapshot = maintenance.merge_fingerprints(
        output_path, archive_df.filter(f"indexed_at >= TIMESTAMP '{cutoff}'")
    )
    return maintenance.read_merged_fingerprints(snapshot)


def index_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Hash the files modified before the cutoff, then incrementally hash only those modified since."""
    manifest_df, files_df = read_tables(
        spark, data_dir, "manifest_lines", "image_files"
    )
    output_path = new_scratch_path(spark, "refreshed")
    maintenance.refresh_fingerprints(
        spark,
        manifest_df,
        files_df.filter(f"modified_at < TIMESTAMP '{cutoff}'"),
        output_path,
    )
    return maintenance.read_refreshed_fingerprints(
        maintenance.refresh_fingerprints(spark, manifest_df, files_df, output_path)
    )


def full_index_append(
    spark: SparkSession, data_dir: str, cutoff: str = UPLOAD_CUTOFF
) -> DataFrame:
    """Append the uploads to the lossless index in two batches without a rebuild, then search it for every upload."""
    index_path = index_collection(spark, data_dir).location
    uploads_df = read_table(spark, data_dir, "uploads")
    append_pictures(
        index_path, uploads_df.filter(f"uploaded_at < TIMESTAMP '{cutoff}'")
    )
    append_pictures(
        index_path, uploads_df.filter(f"uploaded_at >= TIMESTAMP '{cutoff}'")
    )
    return search_upload_hits(index_path, uploads_df)
