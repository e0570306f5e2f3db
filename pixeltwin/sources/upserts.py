"""Key lookups and copy-on-write upserts for snapshot tables. Only files with a matching key are rewritten."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pixeltwin.operators.pruning import pruned, should_prune
from pixeltwin.operators.relational import aggregate
from pixeltwin.operators.skew import lookup
from pixeltwin.runtime import CountedRows
from pixeltwin.sources.snapshots import Draft


def filter_by_keys(
    table: CountedRows, keys: CountedRows, column: str, unique: bool = False
) -> DataFrame:
    """Semi-join ``table`` to ``keys`` on ``column``.

    Set ``unique`` if the column is unique in the table. There are then no hot keys, so skew detection is skipped.
    """
    keys_df = keys.rows.select(column).distinct()
    max_rows_per_key = 1 if unique else table.n_rows
    return lookup(
        pruned(table, keys, column), keys_df, [column], "left_semi", max_rows_per_key
    ).select(*table.rows.columns)


def _files(
    table: CountedRows, keys: CountedRows, column: str, unique: bool
) -> list[Row]:
    """Return ``(file, n_rows, touched)`` for each data file in one scan, where ``touched`` marks a matching key.

    As in ``pruned``, small key sets are broadcast as hashes. A collision only causes an unnecessary file rewrite.
    """
    file_keys_df = table.rows.selectExpr(column, "_metadata.file_path AS file")
    keys_df = keys.rows.select(column).dropna()
    if should_prune(table.n_rows, keys.n_rows):
        key_hashes_df = keys_df.selectExpr(f"xxhash64({column}) AS wanted").distinct()
        joined_df = file_keys_df.join(
            F.broadcast(key_hashes_df), F.expr(f"xxhash64({column}) = wanted"), "left"
        )
    else:
        keys_df = keys_df.distinct().selectExpr(column, "true AS wanted")
        joined_df = lookup(
            file_keys_df, keys_df, [column], "left", 1 if unique else table.n_rows
        )
    return aggregate(
        joined_df, ["file"], "count(*) AS n_rows", "count(wanted) > 0 AS touched"
    ).collect()


def replace_rows(
    draft: Draft,
    name: str,
    keys: CountedRows,
    column: str,
    rows: DataFrame,
    order: str = "",
    unique: bool = False,
) -> None:
    """Delete the stored rows that match ``keys`` and insert ``rows``, creating the table if it does not exist.

    New files are sorted by the key column. Pass ``order`` if the table is looked up by a different column.
    See ``filter_by_keys`` for ``unique``.
    """
    if draft.n_rows(name) and keys.n_rows:
        files = _files(draft.counted(name), keys, column, unique)
        affected = draft.take_files(
            name,
            {row.file: row.n_rows for row in files},
            [r.file for r in files if r.touched],
        )
        max_rows_per_key = 1 if unique else affected.n_rows
        retained_df = lookup(
            affected.rows,
            keys.rows.select(column).distinct(),
            [column],
            "left_anti",
            max_rows_per_key,
        )
        rows = rows.unionByName(retained_df)
    draft.append(**{name: rows.hint("rebalance").sortWithinPartitions(order or column)})


def append_new_rows(draft: Draft, name: str, rows: DataFrame) -> None:
    """Append the distinct rows that are not already in a log table, so that reruns are idempotent."""
    draft.append(
        **{
            name: (
                rows.subtract(draft.read(name).select(*rows.columns))
                if name in draft
                else rows.distinct()
            )
        }
    )
