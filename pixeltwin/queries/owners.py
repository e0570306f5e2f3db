"""Queries for image ownership and delete requests."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.operators import ownership
from pixeltwin.plans import maintenance
from pixeltwin.queries.sql import OWNER_CTES
from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.tables import read_table, read_tables

OWNER_IMAGES_SQL = """
SELECT image_uid, owner_id,
       row_number() OVER (PARTITION BY owner_id ORDER BY uploaded_at NULLS LAST, image_uid) AS list_no,
       count(*) OVER (PARTITION BY owner_id) AS n_owned, image_name, uploaded_at
FROM image_owners WHERE owner_id IS NOT NULL"""

POOL_FILE_LOOKUP_SQL = f"""WITH {OWNER_CTES}
SELECT image_uid, coalesce(n_files, 0) AS n_files, url FROM image_owners LEFT JOIN first_files USING (image_uid)"""

DELETE_IMAGES_SQL = f"""WITH {OWNER_CTES},
asked AS (
    SELECT DISTINCT d.*, coalesce(requester = owner_id, false) AS entitled
    FROM delete_requests d LEFT JOIN image_owners ON target_id = image_uid WHERE target_kind = 'image'),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY target_id, entitled ORDER BY requested_at, delete_id) AS place FROM asked)
SELECT delete_id, target_id AS image_uid,
       CASE WHEN NOT entitled THEN 'refused' WHEN place = 1 THEN 'deleted' ELSE 'already_deleted' END AS outcome,
       if(outcome = 'deleted', url, NULL) AS removed_url
FROM placed LEFT JOIN first_files f ON target_id = f.image_uid"""

DELETE_OWNER_IMAGES_SQL = f"""WITH {OWNER_CTES}
SELECT image_uid, owner_id, first(delete_id ORDER BY requested_at, delete_id) AS delete_id, url AS removed_url
FROM image_owners JOIN delete_requests ON target_id = owner_id LEFT JOIN first_files USING (image_uid)
WHERE target_kind = 'owner' AND requester = 'ADMIN' AND target_id != 'ADMIN' GROUP BY image_uid, owner_id, url"""

INDEX_AFTER_DELETES_SQL = f"""WITH {OWNER_CTES}
SELECT hash_hex, count(*) FILTER (removed) AS n_removed, count(*) FILTER (NOT removed) AS n_left,
       arg_max(url, seq) FILTER (NOT removed) AS last_url
FROM (SELECT *, url IN (SELECT url FROM pool JOIN gone USING (image_uid)) AS removed FROM current) GROUP BY hash_hex"""

OWNERSHIP_CONFLICTS_SQL = f"""WITH {OWNER_CTES}
SELECT hash_hex, count(DISTINCT c.owner_id) AS n_owners, count(DISTINCT c.image_uid) AS n_images,
       f.image_uid AS first_uid, f.owner_id AS first_owner
FROM claims c JOIN first_claims f USING (hash_hex) GROUP BY ALL HAVING n_owners > 1"""

OWNER_COPY_REPORT_SQL = f"""WITH {OWNER_CTES},
closest AS (
    SELECT owner_id, u.url, bool_or(o.url = u.url) AS own,
           min(bit_count(xor(unhex(o.hash_hex)::BIT, unhex(u.hash_hex)::BIT))) AS distance
    FROM claims o, current_full u GROUP BY owner_id, u.url)
SELECT owner_id, count(*) FILTER (own) AS n_owned, count(*) FILTER (NOT own AND distance <= 10) AS n_copies,
       count(*) FILTER (NOT own AND distance = 0) AS n_identical
FROM closest GROUP BY owner_id"""


def owner_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each owner's images, one row per owned image."""
    return ownership.list_owner_images(read_table(spark, data_dir, "image_owners"))


def pool_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored pool file for each registered image."""
    return ownership.count_pool_files(
        *read_tables(spark, data_dir, "image_owners", "archive_hashes")
    )


def delete_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete an image's record and pool file at its owner's request, rejecting requests from anyone else."""
    tables = read_tables(
        spark, data_dir, "delete_requests", "image_owners", "archive_hashes"
    )
    return maintenance.delete_images(
        *tables, new_scratch_path(spark, "image-deletions")
    ).read("outcomes")


def delete_owner_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all records and pool files belonging to accounts deleted by the administrator."""
    tables = read_tables(
        spark, data_dir, "delete_requests", "image_owners", "archive_hashes"
    )
    return maintenance.delete_accounts(
        *tables, new_scratch_path(spark, "account-deletions")
    ).read("removed")


def index_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate image and account deletions to the index so deleted images no longer appear in searches."""
    tables = read_tables(
        spark, data_dir, "archive_hashes", "image_owners", "delete_requests"
    )
    return maintenance.purge_deleted(*tables, new_scratch_path(spark, "purged")).read(
        "changes"
    )


def ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes registered by multiple owners, along with the first owner to register each."""
    return ownership.find_ownership_conflicts(
        *read_tables(spark, data_dir, "archive_hashes", "image_owners")
    )


def owner_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per owner, the archived near-duplicates of their images that they do not own."""
    return ownership.build_copy_report(
        *read_tables(spark, data_dir, "archive_hashes", "image_owners")
    )
