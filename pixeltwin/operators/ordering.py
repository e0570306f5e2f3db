"""Skew-resistant window functions that avoid processing a huge group in a single task.

Regular groups use a plain window. A hot group is range-partitioned into ordered slices, each slice gets its own
window, and a summary with one row per slice propagates the result across slice boundaries.

Sort orders are lists of SQL expressions, ascending with nulls first, and must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.operators.relational import aggregate
from pixeltwin.operators.skew import group_hash_sql, hot_groups, may_have_hot_keys
from pixeltwin.runtime import materialize

# Together with the limit on hot groups, this bounds the size of the broadcast slice summary.
MAX_SLICES = 20_000


def _window_spec_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def _split_hot_groups(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    largest: int | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and hot groups, giving hot rows a ``slice`` id that increases with the sort order."""
    if not may_have_hot_keys(df, largest):
        return df, None
    df, n_rows = materialize(df)
    salt_counts = hot_groups(df, partition_by) if may_have_hot_keys(df, n_rows) else {}
    if not salt_counts:
        return df, None
    is_hot = f"{group_hash_sql(partition_by)} IN ({', '.join(f'{group_hash}L' for group_hash in salt_counts)})"
    n_slices = min(MAX_SLICES, sum(salt_counts.values()))
    hot_df = df.filter(is_hot).repartitionByRange(
        n_slices, *map(F.expr, (*partition_by, *order_by))
    )
    # Range bounds are sampled, so materialize the slices to keep them consistent across both reads.
    return (
        df.filter(f"NOT {is_hot}"),
        materialize(hot_df.selectExpr("*", "spark_partition_id() AS slice")).rows,
    )


def _join_slice_summary(
    sliced_df: DataFrame,
    summary_df: DataFrame,
    partition_by: Sequence[str],
    *summary_exprs: str,
) -> DataFrame:
    slice_key = f"struct({', '.join(partition_by)}, slice)"
    summary_df = summary_df.selectExpr(f"{slice_key} AS slice_key", *summary_exprs)
    return sliced_df.join(F.broadcast(summary_df), F.expr(f"{slice_key} = slice_key"))


def with_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    total: str | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group, and the group size in the column named by ``total`` if set.

    ``largest`` is an optional upper bound on the group size.
    """
    regular_df, hot_df = _split_hot_groups(df, partition_by, order_by, largest)
    group_window = f"OVER (PARTITION BY {', '.join(partition_by)})"
    total_columns = [total] if total else []
    regular_df = regular_df.selectExpr(
        "*",
        f"bigint(row_number() OVER ({_window_spec_sql(partition_by, order_by)})) AS {output_column}",
        *(f"count(*) {group_window} AS {column}" for column in total_columns),
    )
    if hot_df is None:
        return regular_df
    hot_df = _join_slice_summary(
        hot_df,
        aggregate(hot_df, [*partition_by, "slice"], "count(*) AS slice_rows"),
        partition_by,
        f"sum(slice_rows) OVER ({_window_spec_sql(partition_by, ['slice'])}) - slice_rows AS rows_before",
        *(f"sum(slice_rows) {group_window} AS {column}" for column in total_columns),
    )
    row_number_sql = f"rows_before + row_number() OVER ({_window_spec_sql([*partition_by, 'slice'], order_by)}) AS {output_column}"
    return regular_df.unionByName(
        hot_df.selectExpr(*df.columns, row_number_sql, *total_columns)
    )


def with_previous_row(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the given columns from the group's preceding row, or null for its first row."""
    regular_df, hot_df = _split_hot_groups(df, partition_by, order_by, None)
    struct_sql = f"struct({', '.join(columns)})"
    regular_df = regular_df.selectExpr(
        "*",
        f"lag({struct_sql}) OVER ({_window_spec_sql(partition_by, order_by)}) AS previous",
    )
    if hot_df is None:
        return regular_df
    hot_df = _join_slice_summary(
        hot_df,
        aggregate(
            hot_df,
            [*partition_by, "slice"],
            f"max_by({struct_sql}, struct({', '.join(order_by)})) AS slice_end",
        ),
        partition_by,
        f"lag(slice_end) OVER ({_window_spec_sql(partition_by, ['slice'])}) AS before_slice",
    )
    previous_sql = f"coalesce(lag({struct_sql}) OVER ({_window_spec_sql([*partition_by, 'slice'], order_by)}), before_slice) AS previous"
    return regular_df.unionByName(hot_df.selectExpr(*df.columns, previous_sql))
