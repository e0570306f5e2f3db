"""Queries that run the streaming jobs over a dataset's tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import HASH_SIZES
from pixeltwin.plans.full_index import index_archive
from pixeltwin.plans.photos import index_photos
from pixeltwin.queries.sharded import index_collection
from pixeltwin.queries.sql import HASH_CTES, OWNER_CTES
from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.tables import read_table, read_tables, table_path
from pixeltwin.streaming import maintenance, requests, uploads
from pixeltwin.streaming.runner import await_snapshot, read_landing

STREAM_REQUEST_VERDICTS_SQL = (
    f"WITH {HASH_CTES} SELECT request_id, status, url, distance FROM verdicts"
)

STREAM_INDEX_UPSERT_SQL = (
    f"WITH {HASH_CTES} SELECT url, seq, hash_size, hash_hex, indexed_at FROM current"
)

STREAM_MATCH_RATE_SQL = f"""WITH {HASH_CTES}
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status = 'invalid') AS n_invalid, count(*) FILTER (status = 'found') AS n_found,
       n_found / nullif(n_requests - n_invalid, 0) AS match_rate
FROM verdicts GROUP BY hour_start"""

STREAM_SEEN_BEFORE_SQL = f"""WITH {HASH_CTES}
SELECT r.request_id, e.request_id AS earlier_id, bit_count(xor(r.bits, e.bits))::INT AS distance
FROM requests r LEFT JOIN requests e
ON e.hash_size = 32 AND (e.requested_at, e.request_id) < (r.requested_at, r.request_id)
AND bit_count(xor(r.bits, e.bits)) <= 10
WHERE r.hash_size = 32
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY distance, e.requested_at, e.request_id) = 1"""

STREAM_OWNER_ALERTS_SQL = f"""WITH {OWNER_CTES}
SELECT request_id, hash_hex, distance, image_uid, owner_id FROM full_hits JOIN first_claims USING (hash_hex)"""

STREAM_DELETES_SQL = (
    f"WITH {OWNER_CTES} SELECT * FROM image_owners ANTI JOIN gone USING (image_uid)"
)


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_landing(spark, table_path(data_dir, table), table)


def _build_archive_index(spark: SparkSession, data_dir: str) -> str:
    archive_df = read_table(spark, data_dir, "archive_hashes")
    return index_archive(
        archive_df, new_scratch_path(spark, "archive-index"), HASH_SIZES
    ).location


def upload_stream_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the sharded index for each incoming upload, emit one result and retrieve the matched file."""
    index = index_collection(spark, data_dir)
    output_path = new_scratch_path(spark, "upload-answers")
    files_df = read_table(spark, data_dir, "image_files")
    query = uploads.start_upload_matching(
        _read_table_stream(spark, data_dir, "uploads"),
        index.location,
        files_df,
        output_path,
    )
    return uploads.read_upload_answers(await_snapshot(spark, query, output_path))


def photo_landing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming photo against a stored index, detecting recompressed copies, and retrieve the match."""
    photos_df = read_table(spark, data_dir, "photo_files")
    output_path = new_scratch_path(spark, "photo-answers")
    index = index_photos(spark, photos_df, new_scratch_path(spark, "photo-index"))
    query = uploads.start_photo_matching(
        _read_table_stream(spark, data_dir, "photo_uploads"),
        index.location,
        photos_df,
        output_path,
    )
    return uploads.read_photo_answers(await_snapshot(spark, query, output_path)).drop(
        "file_name"
    )


def stream_repeat_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track repeatedly uploaded images and the first uploader of each."""
    output_path = new_scratch_path(spark, "repeats")
    query = uploads.start_repeat_tracking(
        _read_table_stream(spark, data_dir, "uploads"), output_path
    )
    return uploads.read_repeats(await_snapshot(spark, query, output_path))


def stream_request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a stream of hashed search requests against a stored archive index."""
    index_path = _build_archive_index(spark, data_dir)
    output_path = new_scratch_path(spark, "verdicts")
    query = requests.start_verdicts(
        _read_table_stream(spark, data_dir, "search_requests"), index_path, output_path
    )
    return requests.read_verdicts(await_snapshot(spark, query, output_path))


def stream_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request counts and match rates from the search request stream."""
    index_path = _build_archive_index(spark, data_dir)
    output_path = new_scratch_path(spark, "match-rate")
    query = requests.start_match_rate(
        _read_table_stream(spark, data_dir, "search_requests"), index_path, output_path
    )
    return requests.read_match_rate(await_snapshot(spark, query, output_path))


def stream_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming request against all earlier requests, then store it for later searches."""
    output_path = new_scratch_path(spark, "seen-before")
    query = requests.start_seen_before(
        _read_table_stream(spark, data_dir, "search_requests"), output_path
    )
    return requests.read_seen_before(await_snapshot(spark, query, output_path))


def stream_owner_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an owner alert whenever an incoming request matches a registered image."""
    archive_df, owners_df = read_tables(
        spark, data_dir, "archive_hashes", "image_owners"
    )
    output_path = new_scratch_path(spark, "alerts")
    query = requests.start_owner_alerts(
        _read_table_stream(spark, data_dir, "search_requests"),
        archive_df,
        owners_df,
        output_path,
    )
    return requests.read_owner_alerts(await_snapshot(spark, query, output_path))


def stream_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new image hashes into the table of current fingerprints."""
    output_path = new_scratch_path(spark, "fingerprints")
    query = maintenance.start_fingerprint_upserts(
        _read_table_stream(spark, data_dir, "archive_hashes"), output_path
    )
    return maintenance.read_fingerprints(await_snapshot(spark, query, output_path))


def stream_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of image and account delete requests to the ownership table."""
    owners_df = read_table(spark, data_dir, "image_owners")
    output_path = new_scratch_path(spark, "owners")
    query = maintenance.start_deletions(
        _read_table_stream(spark, data_dir, "delete_requests"), owners_df, output_path
    )
    return maintenance.read_remaining_owners(await_snapshot(spark, query, output_path))
