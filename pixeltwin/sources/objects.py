"""Read manifests of object keys and fetch the objects from table-backed or directory-backed stores."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pixeltwin.operators.ordering import with_row_number
from pixeltwin.operators.pruning import pruned
from pixeltwin.operators.relational import union_all
from pixeltwin.runtime import (
    CountedRows,
    materialize,
    repartition_small_input,
    estimate_task_count,
)
from pixeltwin.sources.files import Folder
from pixeltwin.sources.tables import SCHEMAS, read_with_schema

# Broadcast up to this many distinct keys to avoid shuffling file contents.
BROADCAST_KEYS = 500_000

FILES_PER_TASK = 20_000
FILES_PER_BATCH = 64
PARALLEL_READS = 16


def read_manifest(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return ``(line_no, url)`` from a DataFrame, a ``.parquet`` table, or text with one key per line.

    Text lines are numbered from 1 in file order. They are neither trimmed nor deduplicated.
    """
    if isinstance(source, DataFrame):
        return source
    if str(source).rstrip("/").endswith(".parquet"):
        return read_with_schema(spark, str(source), "manifest_lines")
    lines_df = spark.read.text(str(source)).selectExpr(
        "value AS url",
        "true AS whole",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    return with_row_number(
        lines_df, ["whole"], ["file", "block", "place"], "line_no"
    ).select("line_no", "url")


class ObjectTable:
    """An object store backed by a ``(url, modified_at, file_bytes)`` table with one row per URL.

    ``keys`` is a DataFrame with a ``url`` column and may contain duplicates. ``n_keys`` is an optional upper
    bound on its row count.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def stat(self, keys: DataFrame) -> DataFrame:
        """Return ``(url, modified_at)`` for the keys that exist, without reading file contents."""
        return self.rows.select("url", "modified_at").join(
            keys.select("url").distinct(), "url", "left_semi"
        )

    def fetch(self, keys: DataFrame, n_keys: int | None = None) -> DataFrame:
        """Return one ``(url, modified_at, file_bytes)`` row for each key that exists.

        File contents are not shuffled if either the requested keys or their complement can be broadcast.
        """
        requested_df = keys.select("url").distinct()
        if n_keys is None or n_keys > BROADCAST_KEYS:
            requested_df, n_keys = materialize(requested_df)
        if n_keys <= BROADCAST_KEYS:
            return self.rows.join(requested_df.hint("broadcast"), "url", "left_semi")
        excluded_df, n_excluded = materialize(
            self.rows.select("url").join(requested_df, "url", "left_anti")
        )
        if n_excluded <= BROADCAST_KEYS:
            return self.rows.join(excluded_df.hint("broadcast"), "url", "left_anti")
        pruned_df = pruned(
            CountedRows(self.rows, n_keys + n_excluded),
            CountedRows(requested_df, n_keys),
            "url",
        )
        return pruned_df.join(requested_df, "url", "left_semi")

    def pictures(self, keys: DataFrame, n_keys: int | None = None) -> DataFrame:
        """Return the same rows as ``fetch``, repartitioning small inputs for parallel decoding."""
        return ObjectTable(repartition_small_input(self.rows)).fetch(keys, n_keys)

    def all_pictures(self, spark: SparkSession) -> DataFrame:
        return repartition_small_input(self.rows)

    def written_between(self, start_micros: int, end_micros: int) -> "ObjectTable":
        """Filter to an inclusive ``modified_at`` range, so Parquet predicate pushdown can skip other objects."""
        predicate = f"modified_at BETWEEN timestamp_micros({start_micros}) AND timestamp_micros({end_micros})"
        return ObjectTable(self.rows.filter(predicate))


def _read_object(
    store: fs.FileSystem, root: str, with_bytes: bool, key: str
) -> dict | None:
    """Read one object, or return None if it is missing. Path traversal and non-canonical keys count as missing."""
    segments = key.split("/")
    is_too_long = isinstance(store, fs.LocalFileSystem) and any(
        len(segment.encode()) > 255 for segment in segments
    )
    if is_too_long or "\0" in key or {"", ".", ".."} & set(segments):
        return None
    info = store.get_file_info(f"{root}/{key}")
    if not info.is_file:
        return None
    record = {"url": key, "modified_at": info.mtime_ns // 1000}
    if with_bytes:
        with store.open_input_stream(info.path, compression=None) as stream:
            record["file_bytes"] = stream.readall()
    return record


def _read_objects(
    uri: str, with_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "url": pa.string(),
            "modified_at": pa.timestamp("us", "UTC"),
            "file_bytes": pa.binary(),
        }
    )
    read_object = partial(_read_object, *fs.FileSystem.from_uri(uri), with_bytes)
    with ThreadPoolExecutor(PARALLEL_READS) as pool:
        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                records = pool.map(
                    read_object,
                    batch["url"][start : start + FILES_PER_BATCH].to_pylist(),
                )
                yield pa.RecordBatch.from_pylist(
                    [record for record in records if record], schema
                )


def _iter_folder_entries(
    store: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None, bool]]:
    """Yield ``(name, mtime_micros, is_folder)`` for each entry. Local and mounted directories are listed lazily."""
    if isinstance(store, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in (
                entry for entry in entries if entry.is_file() or entry.is_dir()
            ):
                yield entry.name, entry.stat().st_mtime_ns // 1000, entry.is_dir()
    else:
        for entry in store.get_file_info(fs.FileSelector(folder)):
            yield entry.base_name, entry.mtime_ns and entry.mtime_ns // 1000, entry.type == fs.FileType.Directory


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entry_type = pa.struct(
        {
            "url": pa.string(),
            "modified_at": pa.timestamp("us", "UTC"),
            "is_folder": pa.bool_(),
        }
    )
    store, root = fs.FileSystem.from_uri(uri)
    for folder in (folder for batch in batches for folder in batch["url"].to_pylist()):
        entries = _iter_folder_entries(store, f"{root}/{folder}".rstrip("/"))
        while chunk := [
            (f"{folder}/{name}".lstrip("/"), *rest)
            for name, *rest in islice(entries, FILES_PER_TASK)
        ]:
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))


class ObjectFolder:
    """An object store backed by a directory or bucket, with the ``ObjectTable`` interface. Tasks read files by key."""

    def __init__(self, spark: SparkSession, location: str):
        self.uri = (
            Folder(spark, str(location))
            .qualified()
            .removeprefix("file:")
            .replace("s3a://", "s3://", 1)
        )

    def stat(self, keys: DataFrame) -> DataFrame:
        return self._open(keys, None, with_bytes=False).drop("file_bytes")

    def fetch(self, keys: DataFrame, n_keys: int | None = None) -> DataFrame:
        return self._open(keys, n_keys, with_bytes=True)

    def pictures(self, keys: DataFrame, n_keys: int | None = None) -> DataFrame:
        return self.fetch(keys, n_keys)

    def all_pictures(self, spark: SparkSession) -> DataFrame:
        return self.fetch(self.listing(spark))

    def listing(self, spark: SparkSession) -> DataFrame:
        """List ``(url, modified_at)`` recursively, including the empty and hidden files that Spark's listing skips."""
        folders_df = spark.sql("SELECT '' AS url")
        n_folders = 1
        file_dfs = []
        while n_folders:
            folders_df = folders_df.repartition(
                min(n_folders, spark.sparkContext.defaultParallelism)
            )
            schema = "url string, modified_at timestamp, is_folder boolean"
            entries_df = materialize(
                folders_df.mapInArrow(partial(_list_folders, self.uri), schema)
            ).rows
            file_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
            folders_df = entries_df.filter("is_folder").select("url")
            n_folders = folders_df.count()
        return union_all(file_dfs)

    def written_between(self, start_micros: int, end_micros: int) -> "ObjectFolder":
        return self

    def _open(self, keys: DataFrame, n_keys: int | None, with_bytes: bool) -> DataFrame:
        n_keys = keys.count() if n_keys is None else n_keys
        n_tasks = min(
            1 + n_keys // FILES_PER_BATCH,
            estimate_task_count(keys.sparkSession, n_keys, FILES_PER_TASK),
        )
        urls_df = (
            keys.select("url").filter("url IS NOT NULL").distinct().repartition(n_tasks)
        )
        return urls_df.mapInArrow(
            partial(_read_objects, self.uri, with_bytes), SCHEMAS["image_files"]
        )


ObjectStore = ObjectTable | ObjectFolder
ObjectSource = ObjectStore | DataFrame | str


def open_object_store(spark: SparkSession, source: ObjectSource) -> ObjectStore:
    """Open a DataFrame or ``.parquet`` path as an ``ObjectTable``, and any other path as an ``ObjectFolder``."""
    if isinstance(source, ObjectStore):
        return source
    if isinstance(source, DataFrame):
        return ObjectTable(source)
    if str(source).rstrip("/").endswith(".parquet"):
        return ObjectTable(read_with_schema(spark, str(source), "image_files"))
    return ObjectFolder(spark, source)


def read_probes(spark: SparkSession, source: str) -> DataFrame:
    """Read query images from a ``.parquet`` uploads table, a directory or a single file.

    For a directory or single file, the object key is used as the ``upload_id``.
    """
    source = str(source).rstrip("/")
    if source.endswith(".parquet"):
        return read_with_schema(spark, source, "uploads")
    if Folder(spark, source).is_single_file():
        key_df = spark.createDataFrame(pa.table({"url": [os.path.basename(source)]}))
        images_df = ObjectFolder(spark, os.path.dirname(source) or ".").fetch(
            key_df, n_keys=1
        )
    else:
        images_df = ObjectFolder(spark, source).all_pictures(spark)
    return images_df.withColumnRenamed("url", "upload_id")
