"""Ingestion queries over the object store and the uploads, upstream of fingerprinting."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.operators.relational import union_all
from pixeltwin.operators.skew import lookup
from pixeltwin.plans import ingest
from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.snapshots import QUARANTINE
from pixeltwin.sources.tables import read_table, read_tables

MANIFEST_AUDIT_SQL = """
SELECT url, count(line_no) AS n_lines, min(line_no) AS first_line,
       CASE WHEN n_lines = 0 THEN 'unlisted' WHEN count(modified_at) = 0 THEN 'missing'
            WHEN max(octet_length(file_bytes)) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM manifest_lines FULL JOIN image_files USING (url) GROUP BY url"""

IMAGE_FETCH_SQL = """
SELECT line_no, url, file_bytes IS NOT NULL AS fetched,
       octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256
FROM manifest_lines LEFT JOIN image_files USING (url)"""

EXTENSION_FILTER_SQL = """
SELECT DISTINCT upload_id,
       CASE WHEN contains(file_name, '.') THEN translate(
           split_part(file_name, '.', -1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS extension,
       coalesce(extension IN ('txt', 'pdf', 'png', 'jpg', 'jpeg', 'gif'), false) AS allowed
FROM uploads"""


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the object store, reporting missing, empty, unlisted and duplicate keys."""
    return ingest.audit_manifest(
        *read_tables(spark, data_dir, "manifest_lines", "image_files")
    )


def image_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the object referenced by each manifest line, and report its size and checksum."""
    manifest, files_df = read_tables(spark, data_dir, "manifest_lines", "image_files")
    staged_df = ingest.stage_objects(
        spark, manifest, files_df, new_scratch_path(spark, "staged")
    ).read("files")
    lines_df = lookup(
        manifest, staged_df.select("url", "n_bytes", "sha256"), ["url"], "left"
    )
    return lines_df.selectExpr(
        "line_no", "url", "n_bytes IS NOT NULL AS fetched", "n_bytes", "sha256"
    )


def image_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored file into pixels, and quarantine unreadable ones."""
    snapshot = ingest.decode_objects(
        spark,
        read_table(spark, data_dir, "image_files"),
        new_scratch_path(spark, "decoded"),
    )
    files_df = union_all([snapshot.read("pictures"), snapshot.read(QUARANTINE)])
    return files_df.selectExpr(
        "url", "reason IS NULL AS readable", "height", "width", "pixels_sha256"
    )


def extension_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate upload file names against the extension allowlist, storing allowed and rejected uploads separately."""
    snapshot = ingest.filter_by_extension(
        read_table(spark, data_dir, "uploads"), new_scratch_path(spark, "screened")
    )
    return union_all([snapshot.read("allowed"), snapshot.read(QUARANTINE)]).selectExpr(
        "upload_id", "extension", "reason IS NULL AS allowed"
    )
