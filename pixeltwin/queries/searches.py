"""Queries that search the archive using precomputed request hashes."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import FULL_SIZE
from pixeltwin.operators import search
from pixeltwin.operators.archive import searchable_catalog
from pixeltwin.plans import full_index
from pixeltwin.plans.maintenance import write_catalog
from pixeltwin.queries.sql import HASH_CTES
from pixeltwin.runtime import new_scratch_path
from pixeltwin.sources.tables import read_table, read_tables

HAMMING_PAIRS_SQL = (
    f"WITH {HASH_CTES} SELECT request_id, compare_url, status, distance FROM scored"
)

RANGE_SEARCH_SQL = f"WITH {HASH_CTES} SELECT request_id, hash_hex, distance FROM compared WHERE distance <= radius"

INDEXED_RANGE_SEARCH_SQL = f"""WITH {HASH_CTES}
SELECT request_id, rank, distance, hash_hex, n_urls, last_url FROM full_hits"""

INDEX_WRITE_SQL = f"""WITH {HASH_CTES}
SELECT hash_hex, n_urls, first_url, last_url FROM catalog WHERE hash_size = 32"""

HASH_CATALOG_SQL = f"WITH {HASH_CTES} SELECT hash_hex, hash_size, n_urls, first_url, last_url FROM catalog"

RESOLVE_URLS_SQL = f"""WITH {HASH_CTES}
SELECT request_id, coalesce(n_urls, 0) AS n_urls, last_url AS url FROM requests LEFT JOIN catalog USING (hash_hex)"""

TOP_K_MATCHES_SQL = f"""WITH {HASH_CTES}
SELECT * FROM (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, url)::INT AS rank, url, distance
    FROM full_hits JOIN current_full USING (hash_hex)) WHERE rank <= 10"""

RANKED_MATCHES_SQL = f"""WITH {HASH_CTES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, hash_hex) AS rank, distance, hash_hex,
       last_url AS url
FROM compared WHERE distance <= radius"""

MATCH_VERDICT_SQL = (
    f"WITH {HASH_CTES} SELECT request_id, status, url, distance FROM verdicts"
)

SEARCH_STATS_SQL = f"""WITH {HASH_CTES}
SELECT s.hash_size, (SELECT count(*) FROM catalog WHERE hash_size = s.hash_size) AS n_hashes,
       (SELECT count(*) FROM requests WHERE hash_size = s.hash_size) AS n_requests,
       count(DISTINCT request_id) AS n_found, count(request_id) AS n_hits, avg(n_urls) AS urls_per_hit
FROM (VALUES (8), (32)) s(hash_size) LEFT JOIN (FROM compared WHERE distance <= radius) USING (hash_size)
GROUP BY s.hash_size"""

MATCH_REPORT_SQL = f"""WITH {HASH_CTES}
SELECT request_id, 2 * rank - 1 AS line_no,
       printf('[INFO] %d total images(s) with d: %d, h:%s', n_urls, distance, hash_hex) AS line_text FROM full_hits
UNION ALL SELECT request_id, 2 * rank, last_url FROM full_hits
UNION ALL SELECT request_id, (2 * count(rank) + 1)::INT, coalesce(arg_min(last_url, rank), 'similar_image_not_found')
FROM requests r LEFT JOIN full_hits USING (request_id) WHERE r.hash_size = 32 GROUP BY request_id"""

MOST_MATCHED_IMAGES_SQL = f"""WITH {HASH_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, hash_hex)::INT AS rank, hash_hex, last_url, count(*) AS n_requests,
       count(*) FILTER (distance = 0) AS n_identical
FROM full_hits GROUP BY hash_hex, last_url ORDER BY 1 LIMIT 100"""


def _read_requests_and_archive(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "search_requests", "archive_hashes")


def hamming_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hamming distance between each request and the archived image it is claimed to be a copy of."""
    claims_df = search.score_claims(*_read_requests_and_archive(spark, data_dir))
    return claims_df.select("request_id", "compare_url", "status", "distance")


def range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all archived hashes within each request's radius, at either hash size."""
    return search.find_range_hits(*_read_requests_and_archive(spark, data_dir))


def ranked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hits within each request's radius by distance, including the latest URL for each hash."""
    return search.find_ranked_range_hits(*_read_requests_and_archive(spark, data_dir))


def index_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's full-size hashes to a search index and return its catalog."""
    archive_df = read_table(spark, data_dir, "archive_hashes")
    index = full_index.index_archive(
        archive_df, new_scratch_path(spark, "archive-index")
    )
    return index.read(f"catalog_{FULL_SIZE}").select(
        "hash_hex", "n_urls", "first_url", "last_url"
    )


def index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index and return its key collision histogram, which shows how many candidates a search must compare."""
    archive_df = read_table(spark, data_dir, "archive_hashes")
    index = full_index.index_archive(
        archive_df, new_scratch_path(spark, "archive-index")
    )
    return full_index.compute_key_collision_histogram(spark, index.location)


def indexed_range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reusable archive index and run an exact range search for all requests, ranking hits by distance."""
    requests_df, archive_df = _read_requests_and_archive(spark, data_dir)
    index = full_index.index_archive(
        archive_df, new_scratch_path(spark, "archive-index")
    )
    return full_index.write_request_hits(
        index.location, requests_df, new_scratch_path(spark, "hits")
    ).read("hits")


def hash_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive by fingerprint, keeping every URL."""
    return write_catalog(
        read_table(spark, data_dir, "archive_hashes"),
        new_scratch_path(spark, "catalog"),
    ).read("catalog")


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up archived images whose fingerprint exactly matches each request's hash."""
    return search.find_exact_matches(*_read_requests_and_archive(spark, data_dir))


def top_k_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest archived URLs per request, counting identical copies separately."""
    return search.find_nearest_urls(*_read_requests_and_archive(spark, data_dir))


def match_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per request, with its status and the nearest matching archived image, if any."""
    return search.find_best_matches(*_read_requests_and_archive(spark, data_dir))


def search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the search batch: hashes searched, requests matched and images per hit."""
    requests_df, archive_df = _read_requests_and_archive(spark, data_dir)
    return full_index.write_search_summary(
        requests_df, archive_df, new_scratch_path(spark, "summary")
    ).read("summary")


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report per request, listing each hit's distance, hash and URL, followed by the verdict."""
    requests_df, archive_df = _read_requests_and_archive(spark, data_dir)
    return full_index.write_report(
        requests_df, searchable_catalog(archive_df), new_scratch_path(spark, "report")
    ).read("lines")


def most_matched_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most frequently matched archived images."""
    return search.rank_most_matched(*_read_requests_and_archive(spark, data_dir))
