"""Ingestion jobs: audit a manifest, stage and decode its objects, and validate uploads."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import HASH_SIZES
from pixeltwin.functions.urls import ALLOWED_EXTENSIONS, extract_extension
from pixeltwin.operators.pictures import decoded, compute_multi_size_fingerprints
from pixeltwin.operators.pruning import deduplicate_by
from pixeltwin.operators.relational import aggregate
from pixeltwin.sources.objects import ObjectSource, open_object_store, read_manifest
from pixeltwin.sources.snapshots import Draft, Snapshot


def audit_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile a manifest with a table of files, labelling each URL 'unlisted', 'missing', 'empty' or 'ok'."""
    manifest_urls = aggregate(
        manifest, ["url"], "count(*) AS n_lines", "min(line_no) AS first_line"
    )
    stored_files = files.selectExpr(
        "url", "if(length(file_bytes) > 0, 'ok', 'empty') AS content"
    )
    return manifest_urls.join(stored_files, "url", "full").selectExpr(
        "url",
        "coalesce(n_lines, 0) AS n_lines",
        "first_line",
        "if(n_lines IS NULL, 'unlisted', coalesce(content, 'missing')) AS status",
    )


def stage_objects(
    spark: SparkSession, manifest: DataFrame | str, objects: ObjectSource, output: str
) -> Snapshot:
    """Copy each manifest object once into ``files``, and record keys that could not be fetched in ``unfetched``."""
    keys = read_manifest(spark, manifest).select("url")
    fetched = (
        open_object_store(spark, objects).fetch(keys).filter("file_bytes IS NOT NULL")
    )
    draft = Draft.fresh(spark, output)
    files = draft.add("files", with_checksum(fetched))
    draft.write(
        unfetched=keys.distinct()
        .join(files, "url", "left")
        .filter("n_bytes IS NULL")
        .select("url")
    )
    return draft.commit()


def with_checksum(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*", "bigint(length(file_bytes)) AS n_bytes", "sha2(file_bytes, 256) AS sha256"
    )


def decode_objects(spark: SparkSession, objects: ObjectSource, output: str) -> Snapshot:
    """Decode every file in an object store into the ``pictures`` table, and quarantine unreadable files."""
    pictures = decoded(open_object_store(spark, objects).all_pictures(spark))
    pictures = pictures.selectExpr(
        "* EXCEPT (readable)",
        "sha2(pixels, 256) AS pixels_sha256",
        "if(readable, NULL, 'unreadable') AS reason",
    )
    draft = Draft.fresh(spark, output)
    draft.screen("pictures", pictures, ["url"])
    return draft.commit()


def hash_pictures(
    pictures: DataFrame,
    output: str,
    sizes: tuple[int, ...] = HASH_SIZES,
    averaged: bool = False,
) -> Snapshot:
    """Write ``fingerprints``, one row per URL and hash size, and quarantine malformed pictures."""
    hashed = compute_multi_size_fingerprints(
        pictures, sizes, averaged=averaged
    ).distinct()
    hashed = hashed.selectExpr(
        "url",
        f"explode_outer(map_from_arrays(array({', '.join(map(str, sizes))}), hashes)) AS (hash_size, hash_hex)",
        "if(readable, NULL, 'malformed') AS reason",
    )
    draft = Draft.fresh(pictures.sparkSession, output)
    draft.screen("fingerprints", hashed, ["url"])
    return draft.commit(rounded=False, averaged=averaged)


def filter_by_extension(uploads: DataFrame, output: str) -> Snapshot:
    """Write uploads with an allowed file extension to ``allowed``, and quarantine the rest."""
    deduped = deduplicate_by(uploads, "upload_id").selectExpr(
        "*", f"{extract_extension('file_name')} AS extension"
    )
    reason_expr = f"if(extension IN {ALLOWED_EXTENSIONS}, NULL, 'extension_not_allowed') AS reason"
    draft = Draft.fresh(uploads.sparkSession, output)
    draft.screen("allowed", deduped.selectExpr("*", reason_expr), deduped.columns)
    return draft.commit()
