"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "manifest_lines": "line_no bigint, url string",
    "image_files": "url string, modified_at timestamp, file_bytes binary",
    "uploads": "upload_id bigint, uploaded_at timestamp, owner_id string, file_name string, file_bytes binary",
    "pictures": "url string, height int, width int, channels int, pixels array<int>",
    "model_weights": "unit_id bigint, layer_no int, bias float, weights array<float>",
    "archive_hashes": "seq bigint, url string, hash_size int, hash_hex string, indexed_at timestamp",
    "hashed_images": "seq bigint, url string, dhash string",
    "search_requests": (
        "request_id bigint, requested_at timestamp, hash_size int, hash_hex string, radius int, "
        "compare_url string, is_copy boolean"
    ),
    "search_log": "run_id bigint, line_no bigint, line_text string",
    "image_vectors": (
        "vector_id bigint, url string, origin string, category string, saved_at timestamp, embedding array<float>"
    ),
    "image_owners": "image_uid string, owner_id string, image_name string, uploaded_at timestamp",
    "delete_requests": (
        "delete_id bigint, requested_at timestamp, requester string, target_kind string, target_id string"
    ),
    "photo_files": "url string, modified_at timestamp, file_bytes binary",
    "photo_uploads": "upload_id bigint, uploaded_at timestamp, owner_id string, file_name string, file_bytes binary",
    "ranking_networks": "model_id bigint, input_height int, input_width int, model_bytes binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from any path with the declared schema of the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a dataset directory."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
