"""Aggregation helpers that use map-side partial aggregation, which makes them robust to hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by columns and compute SQL aggregate expressions."""
    return df.groupBy(*by).agg(*map(F.expr, agg_exprs))


def _select_row_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(column for column in df.columns if column not in by)
    selected = aggregate(
        df,
        by,
        f"{agg_func}(struct({value_cols}), struct({', '.join(order)})) AS picked",
    )
    return selected.select(*by, "picked.*")


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row of each group, sorted by the ``order`` expressions ascending with nulls first."""
    return _select_row_per_group(df, by, order, "min_by")


def last_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row of each group, sorted by the ``order`` expressions ascending with nulls first."""
    return _select_row_per_group(df, by, order, "max_by")


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep and rank the first k rows of each group. Spark limits each group to k rows before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {int(k)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
