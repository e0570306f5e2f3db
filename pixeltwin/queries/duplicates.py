"""Queries that detect duplicates and near-duplicates within the archive."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import SHORT_SIZE
from pixeltwin.operators import duplicates, families
from pixeltwin.operators.archive import (
    detect_hash_changes,
    searchable_catalog,
    searchable_hashes,
)
from pixeltwin.queries.sql import HASH_CTES
from pixeltwin.sources.tables import read_table

WIDE_RADIUS = 100

# Target recall for pairs exactly WIDE_RADIUS apart. Recall is higher for closer pairs.
WIDE_RECALL = 0.99

NEAR_DUPLICATE_PAIRS_SQL = f"WITH {HASH_CTES} SELECT * EXCLUDE (hash_size) FROM near_pairs WHERE hash_size = 32"

NEAR_DUPLICATE_PAIRS_SHORT_SQL = f"""WITH {HASH_CTES}
SELECT hash_a, hash_b, distance FROM near_pairs WHERE hash_size = 8"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""WITH RECURSIVE {HASH_CTES},
links AS MATERIALIZED (SELECT unnest([hash_a, hash_b]) AS one, unnest([hash_b, hash_a]) AS other FROM near_pairs),
reachable AS (
    SELECT hash_hex, hash_hex AS member FROM catalog WHERE hash_size = 32
    UNION SELECT hash_hex, other FROM reachable JOIN links ON member = one)
SELECT hash_hex, min(member) AS cluster_hash, count(*) AS n_hashes FROM reachable GROUP BY hash_hex"""

CHANGED_PICTURES_SQL = f"""WITH {HASH_CTES}
SELECT *, if(distance <= 10, 'edited', 'replaced') AS verdict FROM (
    SELECT seq, url, lag(seq) OVER w AS previous_seq,
           bit_count(xor(unhex(hash_hex)::BIT, unhex(lag(hash_hex) OVER w)::BIT))::INT AS distance
    FROM archive WHERE hash_size = 32 WINDOW w AS (PARTITION BY url ORDER BY seq)) WHERE distance > 0"""

FOLDER_OVERLAP_SQL = f"""WITH {HASH_CTES},
held AS (
    SELECT *, count(*) OVER (PARTITION BY folder) AS n FROM (
        SELECT DISTINCT hash_hex, if(contains(url, '/'), split_part(url, '/', 1), '') AS folder
        FROM archive WHERE hash_size = 32))
SELECT a.folder AS folder_a, b.folder AS folder_b, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS jaccard
FROM held a JOIN held b USING (hash_hex) WHERE a.folder < b.folder GROUP BY a.folder, b.folder, a.n, b.n"""


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_hashes")


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all near-duplicate pairs among the archive's 1,024-bit hashes."""
    return duplicates.near_pairs(searchable_catalog(_read_archive(spark, data_dir)))


def near_duplicate_pairs_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all near-duplicate pairs among the 64-bit hashes, for which radius 10 is a loose threshold."""
    return duplicates.near_pairs(
        searchable_hashes(_read_archive(spark, data_dir), SHORT_SIZE)
    )


def wide_radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavily edited copies by approximate search: pairs of 1,024-bit hashes within Hamming distance 100."""
    return duplicates.near_pairs(
        searchable_hashes(_read_archive(spark, data_dir)), WIDE_RADIUS, WIDE_RECALL
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's hashes into connected components of the near-duplicate graph."""
    return families.cluster_hashes(searchable_hashes(_read_archive(spark, data_dir)))


def trace_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every archived image back to the earliest member of its cluster, and count the edits between them."""
    return families.trace_original_urls(_read_archive(spark, data_dir))


def changed_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find urls whose image was edited or replaced between two index runs."""
    return detect_hash_changes(_read_archive(spark, data_dir))


def folder_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared hash count and Jaccard similarity of each pair of overlapping archive folders."""
    return duplicates.folder_overlap(_read_archive(spark, data_dir))


def folder_distinct_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hashes in each archive folder."""
    return duplicates.estimate_distinct_hashes_per_folder(
        _read_archive(spark, data_dir)
    )
