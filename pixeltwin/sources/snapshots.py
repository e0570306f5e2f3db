"""Atomic job output: multiple Parquet tables published in a single commit.

A job writes its tables to new directories under ``<location>/data``, then adds a small commit record under
``<location>/commits`` that references them. Readers use the latest commit, so a failed job leaves the previous
output intact and a successful one exposes none of the data it replaced. Files are never deleted or
overwritten; directories not referenced by the latest commit can be expired once their readers have finished.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from posixpath import dirname
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixeltwin.runtime import CountedRows, run_in_parallel
from pixeltwin.sources.files import Folder

QUARANTINE = "quarantine"

# When a table has more data directories than this, its newest ones are compacted.
MAX_FOLDERS = 16

# A table's data directory and its row count, followed by the remaining live files if some were replaced.
Part = tuple[str, int, *tuple[str, ...]]


class IncompatibleSnapshot(ValueError):
    """The stored snapshot is incompatible with the requested operation."""


class Snapshot:
    """The tables and properties of one commit. Version 0 represents a location with no commits."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        version: int,
        properties: dict,
        tables: dict,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.version = version
        self.properties = properties
        self._tables = tables

    @classmethod
    def latest(cls, spark: SparkSession, location: str):
        """Return the latest snapshot at a location, or an empty version 0 if there are no commits."""
        commit_json = Folder(spark, f"{location}/commits").read_last("*.json")
        if commit_json is None:
            return cls(spark, location, 0, {}, {})
        return cls(spark, location, **json.loads(commit_json))

    @classmethod
    def load(cls, spark: SparkSession, location: str, **expected: Any):
        """Return the latest snapshot, which must exist and have the expected properties."""
        snapshot = cls.latest(spark, location)
        if not snapshot.version:
            raise FileNotFoundError(f"nothing has been committed at {location}")
        return snapshot.require(**expected)

    def require(self, **expected: Any):
        """Raise IncompatibleSnapshot if the committed properties differ from the expected values."""
        for name, value in expected.items():
            if self.version and self.properties.get(name) != value:
                raise IncompatibleSnapshot(
                    f"{self.location} has {name}={self.properties.get(name)!r}, not {value!r}"
                )
        return self

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def n_rows(self, name: str) -> int:
        return (
            sum(part[1] for part in self._tables[name]["folders"])
            if name in self
            else 0
        )

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories and files, for tools that read it directly."""
        return self._paths(self._tables[name]["folders"])

    def superseded_paths(self) -> list[str]:
        """Return unreferenced data directories. Safe to delete only if this is the latest commit and no job runs."""
        referenced = {
            part[0].split("/")[1]
            for table in self._tables.values()
            for part in table["folders"]
        }
        names = Folder(self.spark, f"{self.location}/data").names("[0-9a-f]" * 32)
        return [
            f"{self.location}/data/{name}" for name in names if name not in referenced
        ]

    def row_counts(self) -> dict[str, int]:
        return {name: self.n_rows(name) for name in self._tables}

    def read(self, name: str, or_empty: str | None = None) -> DataFrame:
        """Read a table with its committed schema. If ``or_empty`` gives a DDL schema, a missing table reads as empty."""
        if or_empty and name not in self:
            return self._read(StructType.fromDDL(or_empty), [])
        table = self._tables[name]
        return self._read(StructType.fromJson(table["schema"]), table["folders"])

    def counted(self, name: str) -> CountedRows:
        return CountedRows(self.read(name), self.n_rows(name))

    def _paths(self, parts: Sequence[Part]) -> list[str]:
        return [
            f"{self.location}/{path}"
            for folder, n_rows, *files in parts
            if n_rows
            for path in files or [folder]
        ]

    def _read(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        if not (paths := self._paths(parts)):
            return self.spark.range(0).select(
                [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        return self.spark.read.schema(schema).parquet(*paths)


class Draft(Snapshot):
    """A pending commit. ``Draft.latest`` and ``Draft.load`` start from stored tables; ``Draft.fresh`` starts empty."""

    @classmethod
    def fresh(cls, spark: SparkSession, location: str) -> "Draft":
        return cls(spark, location, Snapshot.latest(spark, location).version, {}, {})

    def write(self, **tables: DataFrame) -> None:
        """Overwrite tables, writing them concurrently."""
        for name in tables:
            self._tables.pop(name, None)
        self.append(**tables)

    def append(self, **tables: DataFrame) -> None:
        """Append rows to tables, writing them concurrently."""
        parts = run_in_parallel(
            self.spark, *(partial(self._save, rows) for rows in tables.values())
        )
        for (name, rows), part in zip(tables.items(), parts):
            self._register(name, rows.schema, part)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to one table and return only the new rows, read back from storage."""
        part = self._save(rows)
        self._register(name, rows.schema, part)
        return self._read(rows.schema, [part])

    def screen(
        self, name: str, rows: DataFrame, id_cols: Sequence[str]
    ) -> tuple[CountedRows, DataFrame]:
        """Append valid rows (null ``reason``) to a table and quarantine the rest, in a single pass.

        The quarantine table exposes ``id_cols`` and ``reason``. Returns the new accepted and rejected rows,
        read back from storage.
        """
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        flagged_df = rows.selectExpr("*", "reason IS NULL AS accepted")
        flagged_df = flagged_df.observe(
            observation,
            F.expr("count(*) - count(reason) AS good"),
            F.expr("count(reason) AS bad"),
        )
        flagged_df.write.partitionBy("accepted").parquet(f"{self.location}/{folder}")
        valid_schema = StructType(
            [field for field in rows.schema if field.name != "reason"]
        )
        quarantine_schema = StructType(
            [rows.schema[column] for column in (*id_cols, "reason")]
        )
        counts = observation.get
        accepted = (f"{folder}/accepted=true", counts["good"])
        rejected = (f"{folder}/accepted=false", counts["bad"])
        self._register(name, valid_schema, accepted)
        self._register(QUARANTINE, quarantine_schema, rejected)
        return CountedRows(
            self._read(valid_schema, [accepted]), counts["good"]
        ), self._read(quarantine_schema, [rejected])

    def take_files(
        self,
        name: str,
        rows_per_file: Mapping[str, int],
        paths_to_remove: Sequence[str],
    ) -> CountedRows:
        """Remove files, given by full path, from a table in the pending commit and return their rows."""
        table = self._tables[name]
        paths_to_remove = set(paths_to_remove)
        removed = []
        remaining = {part[0]: {} for part in table["folders"]}
        for path, n_rows in rows_per_file.items():
            relative_path = path[path.rindex("/data/") + 1 :]
            if path in paths_to_remove:
                removed.append((dirname(relative_path), n_rows, relative_path))
            else:
                remaining[dirname(relative_path)][relative_path] = n_rows
        updated = {
            folder: (folder, sum(remaining[folder].values()), *remaining[folder])
            for folder, *_ in removed
        }
        table["folders"] = [
            part
            for part in (updated.get(old[0], old) for old in table["folders"])
            if part[1]
        ]
        return CountedRows(
            self._read(StructType.fromJson(table["schema"]), removed),
            sum(part[1] for part in removed),
        )

    def compact(self, **merge_fns: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the small, recent parts of tables over ``MAX_FOLDERS``, applying a table's merge function if given."""
        for name, table in self._tables.items():
            parts = table["folders"]
            if len(parts) > MAX_FOLDERS:
                recent_parts = [parts.pop(), parts.pop()]
                while parts and parts[-1][1] <= 2 * sum(
                    part[1] for part in recent_parts
                ):
                    recent_parts.append(parts.pop())
                rows = self._read(StructType.fromJson(table["schema"]), recent_parts)
                parts.append(
                    self._save(merge_fns[name](rows) if name in merge_fns else rows)
                )

    def commit(self, **properties: Any) -> Snapshot:
        """Publish the tables. Raise FileExistsError if another job committed to this location in the meantime."""
        self.version += 1
        self.properties = {**self.properties, **properties}
        commit_json = json.dumps(
            {
                "version": self.version,
                "properties": self.properties,
                "tables": self._tables,
            }
        )
        Folder(self.spark, f"{self.location}/commits").create(
            f"{self.version:012d}.json", commit_json.encode()
        )
        return Snapshot(self.spark, self.location, **json.loads(commit_json))

    def _save(self, rows: DataFrame) -> tuple[str, int]:
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        rows.observe(observation, F.expr("count(*) AS n")).write.parquet(
            f"{self.location}/{folder}"
        )
        return folder, observation.get["n"]

    def _register(self, name: str, schema: StructType, part: tuple[str, int]) -> None:
        table = self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "folders": []}
        )
        if part[1]:
            table["folders"].append(part)


def publish(location: str, tables: dict[str, DataFrame], **properties: Any) -> Snapshot:
    """Commit a snapshot that replaces all tables at a location with the given ones."""
    draft = Draft.fresh(next(iter(tables.values())).sparkSession, location)
    draft.write(**tables)
    return draft.commit(**properties)
