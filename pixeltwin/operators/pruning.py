"""Prune a large table before a shuffle when only a few of its rows are needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pixeltwin.operators.skew import SMALL_INPUT_BYTES
from pixeltwin.runtime import CountedRows, estimate_input_bytes, materialize

# Smaller tables are cheaper to shuffle than to prune.
LARGE_TABLE_ROWS = 200_000

# Maximum number of integer keys to push down into the scan, and of 8-byte key digests to broadcast.
PUSHED_VALUES = 256
BROADCAST_VALUES = 4_000_000


def should_prune(n_rows: int, n_keys: int) -> bool:
    return n_rows >= LARGE_TABLE_ROWS and n_keys <= min(BROADCAST_VALUES, n_rows // 2)


def sort_for_data_skipping(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort globally so lookups can skip files. Small tables are always fully scanned, so sort those per partition."""
    return (
        rows.orderBy(*columns)
        if estimate_input_bytes(rows) > SMALL_INPUT_BYTES
        else rows.sortWithinPartitions(*columns)
    )


def pruned(table: CountedRows, keys: CountedRows, column: str) -> DataFrame:
    """Return a superset of the table's rows whose ``column`` value is in ``keys``. Callers still have to join.

    The pushed-down predicate uses equalities, because Parquet skips pages for a long IN list only by its min/max range.
    """
    if not should_prune(table.n_rows, keys.n_rows):
        return table.rows
    if keys.n_rows <= PUSHED_VALUES and isinstance(
        table.rows.schema[column].dataType, IntegralType
    ):
        values = {value for (value,) in keys.rows.select(column).collect()} - {None}
        return table.rows.filter(
            " OR ".join(f"{column} = {value}" for value in values) or "false"
        )
    digests = F.broadcast(keys.rows.selectExpr(f"xxhash64({column}) AS wanted_digest"))
    return table.rows.join(
        digests, F.expr(f"xxhash64({column}) = wanted_digest"), "left_semi"
    )


def deduplicate_by(rows: DataFrame, column: str) -> DataFrame:
    """Keep one row per value of ``column``. Duplicates are detected on that column alone, and only they are shuffled."""
    duplicate_keys, n_duplicate_keys = materialize(
        rows.groupBy(F.xxhash64(column).alias("digest")).count().filter("count > 1")
    )
    if n_duplicate_keys > BROADCAST_VALUES:
        return rows.dropDuplicates([column])
    digests = F.broadcast(duplicate_keys.select("digest"))
    is_duplicate = F.xxhash64(column) == F.col("digest")
    deduplicated = rows.join(digests, is_duplicate, "left_semi").dropDuplicates(
        [column]
    )
    return rows.join(digests, is_duplicate, "left_anti").union(deduplicated)
