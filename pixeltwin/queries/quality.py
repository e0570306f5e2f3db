"""Queries for evaluating fingerprint quality and tuning search parameters."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.operators import quality
from pixeltwin.operators.search import score_claims
from pixeltwin.queries.sql import HASH_CTES
from pixeltwin.sources.tables import read_table, read_tables

RADIUS_SWEEP_SQL = f"""WITH {HASH_CTES}
SELECT r::INT AS radius, count(request_id) AS n_hits, count(DISTINCT request_id) AS n_found,
       n_found / nullif((SELECT count(*) FROM requests WHERE hash_size = 32), 0) AS found_share
FROM range(33) t(r) LEFT JOIN (FROM compared WHERE hash_size = 32 AND distance <= 32) ON distance <= r GROUP BY r"""

RADIUS_PRECISION_RECALL_SQL = f"""WITH {HASH_CTES}
SELECT hash_size, r::INT AS radius, count(*) FILTER (distance <= r AND is_copy) AS true_hits,
       count(*) FILTER (distance <= r AND NOT is_copy) AS false_hits,
       count(*) FILTER (distance > r AND is_copy) AS missed,
       true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
       true_hits / nullif(true_hits + missed, 0) AS hit_recall
FROM scored, range(65) t(r) WHERE status = 'scored' AND is_copy IS NOT NULL GROUP BY hash_size, r"""

HASH_BIT_BALANCE_SQL = f"""WITH {HASH_CTES}
SELECT hash_size, b::INT AS bit_no, sum(get_bit(bits, 1023 - b::INT))::BIGINT AS n_set, n_set / count(*) AS share
FROM catalog, range(1024) t(b) WHERE b < hash_size * hash_size GROUP BY hash_size, b"""


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched requests and total hits at each search radius."""
    return quality.radius_sweep(
        *read_tables(spark, data_dir, "search_requests", "archive_hashes")
    )


def radius_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on labelled claims at each radius, to help choose a threshold."""
    return quality.compute_precision_recall(
        score_claims(*read_tables(spark, data_dir, "search_requests", "archive_hashes"))
    )


def rounding_false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false positives and false negatives per request caused by rounding hashes to 53 bits."""
    return quality.count_rounding_errors(
        *read_tables(spark, data_dir, "search_requests", "archive_hashes")
    )


def bucket_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often true near-duplicates share a bucket, to assess whether a single-shard search is sufficient."""
    return quality.bucket_recall(read_table(spark, data_dir, "archive_hashes"))


def hash_bit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each fingerprint bit is set, to detect blank image margins and biased bits."""
    return quality.compute_bit_balance(read_table(spark, data_dir, "archive_hashes"))
