"""Mitigate skew by salting hot keys across tasks. Sampling only affects partitioning; no rows are ever dropped."""

from collections.abc import Sequence
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.runtime import (
    MAX_TASKS,
    run_in_parallel,
    estimate_input_bytes,
    materialize,
    estimate_task_count,
)

# One task handles this many rows of one key in well under a second.
GROUP_ROWS = 50_000

# Inputs below this size on disk cannot contain a group that is worth salting.
SMALL_INPUT_BYTES = 4 << 20

# Only this many of the largest groups are salted, which bounds the broadcast table of salt counts. Any other
# group holds less than 1 / MAX_HOT_GROUPS of the rows, which is no more than a task's share in the widest stage.
MAX_HOT_GROUPS = MAX_TASKS

# Rows from each side per tile in a many-to-many join. A task outputs about one full tile.
FAN_ROWS = 1_024

_SAMPLES_PER_PIECE = 16

# Maps the digest of a group's key to its number of salt values.
SaltCounts = dict[int, int]


def group_hash_sql(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(by)})"


def may_have_hot_keys(rows: DataFrame, largest: int | None = None) -> bool:
    """Return whether a group could be too large for one task, based on a known group size bound or the input size."""
    if largest is not None:
        return largest > GROUP_ROWS
    return estimate_input_bytes(rows) > SMALL_INPUT_BYTES


def hot_groups(
    rows: DataFrame, by: Sequence[str], piece_rows: int | None = None
) -> SaltCounts:
    """Estimate salt counts for the hot groups from a sample, targeting about ``piece_rows`` rows per salt value."""
    piece_rows = piece_rows or GROUP_ROWS
    fraction = min(1.0, _SAMPLES_PER_PIECE / piece_rows)
    sizes = rows.sample(fraction, seed=1).groupBy(
        F.expr(f"{group_hash_sql(by)} AS digest")
    )
    sizes = sizes.agg(
        F.expr(f"int(round(count(*) / {fraction * piece_rows})) AS pieces")
    ).filter("pieces > 1")
    return dict(sizes.orderBy(F.desc("pieces")).limit(MAX_HOT_GROUPS).collect())


def with_salt_counts(
    rows: DataFrame, by: Sequence[str], **columns: SaltCounts
) -> DataFrame:
    """Add one salt count column per keyword argument. The columns are null for groups that are not hot."""
    digests = sorted(set().union(*columns.values()))
    counts = {
        name: [salt_counts.get(digest, 1) for digest in digests]
        for name, salt_counts in columns.items()
    }
    hot_keys = rows.sparkSession.createDataFrame(
        pa.table({"hot_digest": digests, **counts})
    )
    return rows.join(
        F.broadcast(hot_keys), F.expr(f"{group_hash_sql(by)} = hot_digest"), "left"
    ).drop("hot_digest")


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_salt_counts: SaltCounts,
    right_salt_counts: SaltCounts,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each hot key into a grid of tiles, and return both sides with their join keys.

    A left row is replicated across one grid row and a right row across one grid column, so each pair is
    joined exactly once. A row's salt is a deterministic hash of its values, which makes task retries safe.
    """
    if not left_salt_counts and not right_salt_counts:
        return left, right, list(on)

    def assign_tiles(
        side: DataFrame, own_count_col: str, other_count_col: str, tile_expr: str
    ) -> DataFrame:
        columns = side.columns
        salted = with_salt_counts(
            side, on, grid_rows=left_salt_counts, grid_columns=right_salt_counts
        ).selectExpr(
            *columns,
            f"if({own_count_col} > 1, pmod(xxhash64({', '.join(columns)}), {own_count_col}), 0) AS own_piece",
            f"explode(sequence(0L, coalesce({other_count_col}, 1) - 1)) AS other_piece",
        )
        return salted.selectExpr(*columns, f"{tile_expr} AS tile")

    return (
        assign_tiles(
            left, "grid_rows", "grid_columns", "shiftleft(own_piece, 32) | other_piece"
        ),
        assign_tiles(
            right, "grid_columns", "grid_rows", "shiftleft(other_piece, 32) | own_piece"
        ),
        [*on, "tile"],
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    largest: int | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with few rows per key.

    Hot keys are salted. ``how`` is ``inner`` or any left join. ``largest`` bounds the rows per key, if known.
    ``hint`` sets the join strategy, for inputs that may be far larger than Spark estimates.
    """
    salt_counts = hot_groups(rows, on) if may_have_hot_keys(rows, largest) else {}
    rows, table, join_keys = salt_hot_keys(rows, table, on, salt_counts, {})
    joined = rows.join(table.hint(hint) if hint else table, join_keys, how)
    return joined.drop("tile") if salt_counts else joined


def find_skewed_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> dict[int, tuple[int, int]]:
    """Map the digests of keys with a large join output to their left and right row counts, largest output first."""
    digest = F.expr(f"{group_hash_sql(on)} AS digest")
    left_counts, right_counts = (
        side.dropna(subset=list(on)).groupBy(digest).count() for side in (left, right)
    )
    sizes = left_counts.toDF("digest", "n_left").join(
        right_counts.toDF("digest", "n_right").hint("merge"), "digest"
    )
    n_joined = F.expr("double(n_left) * n_right")
    skewed_keys = (
        sizes.filter(n_joined > GROUP_ROWS)
        .orderBy(n_joined.desc())
        .limit(MAX_HOT_GROUPS)
    )
    return {row.digest: (row.n_left, row.n_right) for row in skewed_keys.collect()}


def fan_out(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-many join in which a key may be hot on both sides. ``how`` is ``inner`` or ``left``.

    Spark sizes join tasks by their input, but such a key has a small input and outputs the cross product of its two
    sides. Skewed keys are therefore salted into tiles and repartitioned according to their output size.
    """
    if not may_have_hot_keys(rows) and (
        not may_have_hot_keys(table) or rows.count() <= FAN_ROWS
    ):
        return rows.join(table, list(on), how)
    spark = rows.sparkSession
    rows, table = (
        side.rows
        for side in run_in_parallel(
            spark, partial(materialize, rows), partial(materialize, table)
        )
    )
    if not (skewed_keys := find_skewed_join_keys(rows, table, on)):
        return rows.join(table.hint("merge"), list(on), how)
    salt_counts = [
        {digest: ceil(sizes[side] / FAN_ROWS) for digest, sizes in skewed_keys.items()}
        for side in (0, 1)
    ]

    def filter_sides(condition: str) -> list[DataFrame]:
        return [
            with_salt_counts(side, on, pieces=salt_counts[0])
            .filter(condition)
            .drop("pieces")
            for side in (rows, table)
        ]

    unskewed_rows, unskewed_table = filter_sides("pieces IS NULL")
    *salted_sides, join_keys = salt_hot_keys(
        *filter_sides("pieces IS NOT NULL"), on, *salt_counts
    )
    n_tasks = estimate_task_count(
        spark,
        sum(n_left * n_right for n_left, n_right in skewed_keys.values()),
        FAN_ROWS**2,
    )
    skewed_rows, skewed_table = (
        side.repartition(n_tasks, *join_keys) for side in salted_sides
    )
    # With the table as the outer side of the join, its values repeat in runs that compress well on write.
    skewed_result = skewed_table.join(
        skewed_rows.hint("merge"), join_keys, "right" if how == "left" else how
    ).drop("tile")
    return unskewed_rows.join(unskewed_table.hint("merge"), list(on), how).unionByName(
        skewed_result
    )
