"""Queries for rounded decimal hashes, their MinHash signatures and buckets, and the sharded index."""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.decimals import HASH_LIMIT
from pixeltwin.functions.hashes import hex_bit_count
from pixeltwin.operators import shards
from pixeltwin.operators.archive import searchable_catalog, filter_valid_hashes
from pixeltwin.operators.relational import union_all
from pixeltwin.operators.skew import lookup
from pixeltwin.plans import sharded_index
from pixeltwin.plans.full_index import find_request_hits
from pixeltwin.runtime import run_in_parallel, new_scratch_path
from pixeltwin.sources.snapshots import QUARANTINE, Snapshot
from pixeltwin.sources.tables import read_table, read_tables

_SIGNATURE_CTES = f"""
decimals AS (
    SELECT *, list_filter(range(length(dhash)), lambda i: dhash[i + 1] != '0') AS positions FROM hashed_images
    WHERE regexp_full_match(dhash, '0|[1-9][0-9]*') AND (length(dhash), dhash) < (309, '{HASH_LIMIT}')),
signed AS (
    SELECT *,
           list_min(list_transform(positions, lambda i: ((1 + i) * 1556467523 + 847534506) % 2038074743)) AS h1,
           list_min(list_transform(positions, lambda i: ((1 + i) * 2016701386 + 1893804260) % 2038074743)) AS h2,
           list_min(list_transform(positions, lambda i: ((1 + i) * 1041106097 + 1133355271) % 2038074743)) AS h3,
           list_min(list_transform(positions, lambda i: ((1 + i) * 1085317104 + 305110797) % 2038074743)) AS h4,
           if(dhash = '0', 'empty', concat_ws('-', h1, h2, h3, h4)) AS bucket
    FROM decimals)"""

DIGIT_VECTOR_SQL = f"""WITH {_SIGNATURE_CTES}
SELECT seq, length(dhash)::INT AS n_digits, positions::INT[] AS positions,
       list_transform(positions, lambda i: dhash[i + 1]::INT) AS digits FROM decimals"""

MINHASH_SIGNATURE_SQL = (
    f"WITH {_SIGNATURE_CTES} SELECT seq, h1, h2, h3, h4, bucket FROM signed"
)

BUCKET_KEY_SQL = f"WITH {_SIGNATURE_CTES} SELECT DISTINCT dhash, bucket FROM signed"

BUCKET_COUNT_SQL = f"""WITH {_SIGNATURE_CTES}
SELECT count(*) AS n_rows, count(DISTINCT bucket) AS n_buckets, count(*) FILTER (n = 1) AS n_singletons,
       count(DISTINCT if(n = 1, '0', bucket)) AS n_shards
FROM (SELECT bucket, count(*) OVER (PARTITION BY bucket) AS n FROM signed)"""

BUCKET_MEMBERS_SQL = f"""WITH {_SIGNATURE_CTES}
SELECT bucket, count(*) AS n_rows, count(DISTINCT dhash) AS n_hashes, count(*) / (SELECT count(*) FROM signed) AS share
FROM signed GROUP BY bucket"""

SINGLETON_POOL_SQL = f"""WITH {_SIGNATURE_CTES}
SELECT seq, dhash, if(count(*) OVER (PARTITION BY bucket) > 1, bucket, '0') AS shard FROM signed"""

CATALOG_STORE_SQL = f"""WITH {_SIGNATURE_CTES}
SELECT dhash, arg_max(url, seq) AS url, count(*) AS n_rows FROM decimals GROUP BY dhash"""


def _read_valid_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    return shards.filter_valid_decimals(read_table(spark, data_dir, "hashed_images"))


def index_collection(spark: SparkSession, data_dir: str) -> Snapshot:
    """Build the sharded index from the dataset's manifest in a new scratch location."""
    sources = read_tables(spark, data_dir, "manifest_lines", "image_files")
    return sharded_index.build_index(
        spark, *sources, new_scratch_path(spark, "sharded-index")
    )


def hash_round53(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the archive's hashes to 53 significant bits so they are comparable with decimal hash indexes."""
    hashes_df = (
        filter_valid_hashes(read_table(spark, data_dir, "archive_hashes"))
        .select("seq", "hash_hex")
        .distinct()
    )
    return shards.with_rounded_decimal(hashes_df).selectExpr(
        "seq", "dhash", "dhash IS NULL AS overflow"
    )


def digit_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each decimal hash to a sparse vector of its non-zero digits."""
    return shards.with_digit_vector(_read_valid_decimals(spark, data_dir)).drop(
        "url", "dhash"
    )


def minhash_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four MinHash values and the resulting bucket key for each decimal hash."""
    return shards.with_minhash_signature(_read_valid_decimals(spark, data_dir)).drop(
        "url", "dhash"
    )


def bucket_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct decimal hash to its bucket key."""
    return shards.with_bucket(
        _read_valid_decimals(spark, data_dir).select("dhash").distinct()
    )


def bucket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collection's distinct MinHash signatures and the shards they require."""
    return shards.compute_bucket_totals(_read_valid_decimals(spark, data_dir))


def bucket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each signature bucket to show the expected shard skew."""
    return shards.compute_bucket_sizes(_read_valid_decimals(spark, data_dir))


def singleton_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write precomputed hashes to shards, merging singleton buckets into one shard, and read them back."""
    index_path = new_scratch_path(spark, "sharded-index")
    sharded_index.index_hashes(read_table(spark, data_dir, "hashed_images"), index_path)
    return (
        Snapshot.load(spark, index_path, rounded=True)
        .read("shards")
        .select("seq", "dhash", "shard")
    )


def catalog_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the dictionary that maps each decimal hash to its latest URL."""
    hashes_df = read_table(spark, data_dir, "hashed_images")
    return sharded_index.save_dictionary(
        hashes_df, new_scratch_path(spark, "dictionary")
    ).read("dictionary")


def dictionary_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored decimal hashes and convert them to fixed-width fingerprints."""
    hashes_df = read_table(spark, data_dir, "hashed_images")
    snapshot = sharded_index.import_decimal_hashes(
        hashes_df, new_scratch_path(spark, "imported")
    )
    return union_all(
        [snapshot.read("fingerprints"), snapshot.read(QUARANTINE)]
    ).selectExpr(
        "seq",
        "url",
        "reason IS NULL AS valid",
        "hash_hex",
        f"{hex_bit_count('hash_hex')} AS n_set_bits",
    )


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sharded index and return the indexing status of each manifest line."""
    index = index_collection(spark, data_dir)
    urls_df = index.read("dictionary").selectExpr("dhash", "url AS dictionary_url")
    indexed_df = lookup(
        index.read("shards"), urls_df, ["dhash"], largest=index.n_rows("shards")
    )
    return union_all(
        [indexed_df.withColumnRenamed("seq", "line_no"), index.read(QUARANTINE)]
    ).selectExpr(
        "line_no",
        "url",
        "coalesce(reason, 'indexed') AS status",
        "dhash",
        "bucket",
        "shard",
        "dictionary_url",
    )


def search_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the sharded index for each upload, keeping two hits per shard."""
    index = index_collection(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "uploads")
    return sharded_index.search_images(
        index.location, uploads_df, new_scratch_path(spark, "hits")
    ).read("hits")


def upload_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploads to the sharded index and return all hashes in the updated index."""
    base_index = index_collection(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "uploads")
    updated_index = sharded_index.append_uploads(base_index.location, uploads_df)
    hashes_df = updated_index.read("shard_hashes").join(
        updated_index.read("dictionary"), "dhash"
    )
    return hashes_df.selectExpr("dhash", "n_entries", "url AS dictionary_url", "shard")


def shard_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the legacy sharded collection for each request, keeping the two nearest hits per shard."""
    return sharded_index.find_request_shard_hits(
        *read_tables(spark, data_dir, "search_requests", "hashed_images")
    )


def merge_shard_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full-precision archive and the rounded legacy collection, then union the hits."""
    requests_df, archive_df, legacy_df = read_tables(
        spark, data_dir, "search_requests", "archive_hashes", "hashed_images"
    )
    full_hits_df, rounded_hits_df = run_in_parallel(
        spark,
        lambda: find_request_hits(requests_df, searchable_catalog(archive_df)),
        lambda: sharded_index.find_request_shard_hits(requests_df, legacy_df),
    )
    return full_hits_df.selectExpr(
        "request_id", "'full' AS index_name", "last_url AS url", "distance"
    ).union(rounded_hits_df.selectExpr("request_id", "'rounded'", "url", "distance"))
