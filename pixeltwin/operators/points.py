"""Distributed inputs for model fitting: bounded samples and sums over all rows of a DataFrame."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from pixeltwin.functions.vectors import as_matrix
from pixeltwin.operators.relational import aggregate
from pixeltwin.runtime import CountedRows, materialize


def sum_over_tasks(
    df: DataFrame, summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray | int]
) -> np.ndarray:
    """Sum one flattened array per task, element-wise. The sum runs as a shuffle, so only the total is collected.

    A task with an empty partition may return the scalar 0. If all tasks do, the result is an empty array.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = summarize(batches)
        if isinstance(summary, np.ndarray):
            yield pa.record_batch(
                {
                    "position": np.arange(summary.size),
                    "value": summary.ravel().astype(np.float64),
                }
            )

    totals = aggregate(
        df.mapInArrow(summarize_partition, "position bigint, value double"),
        ["position"],
        "sum(value) AS value",
    )
    return totals.toArrow().sort_by("position")["value"].to_numpy()


@dataclass(frozen=True)
class Points:
    """A DataFrame of feature vectors. ``to_matrix`` decodes the column per task, so only its compact form is stored."""

    rows: DataFrame
    n_rows: int
    column: str = "embedding"
    to_matrix: Callable[[pa.Array], np.ndarray] = as_matrix

    @classmethod
    def of(
        cls, df: DataFrame, column: str = "embedding", to_matrix: Callable = as_matrix
    ) -> "Points":
        return cls(*materialize(df), column, to_matrix)

    @property
    def counted(self) -> CountedRows:
        return CountedRows(self.rows, self.n_rows)

    def sample_rows(self, size: int, seed: int, *extra_cols: str) -> pa.Table:
        """Collect a random sample of about ``size`` rows, capped at ``2 * size``."""
        fraction = min(1.0, size / max(self.n_rows, 1))
        return (
            self.rows.select(self.column, *extra_cols)
            .sample(fraction, seed)
            .limit(2 * size)
            .toArrow()
        )

    def sample(self, size: int, seed: int) -> np.ndarray:
        return self.to_matrix(
            self.sample_rows(size, seed)[self.column].combine_chunks()
        )

    def total(self, summarize: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``summarize`` to every batch of points and return the flattened element-wise sum."""
        column, to_matrix = self.column, self.to_matrix
        return sum_over_tasks(
            self.rows.select(column),
            lambda batches: sum(
                summarize(to_matrix(batch[column])) for batch in batches
            ),
        )


def map_point_batches(
    df: DataFrame,
    keep_cols: Sequence[str],
    output_types: dict[str, pa.DataType],
    batch_fn: Callable[[np.ndarray], Sequence],
    column: str = "embedding",
    to_matrix: Callable[[pa.Array], np.ndarray] = as_matrix,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of points and return ``keep_cols`` plus one column per array it returns."""
    keep_cols = list(keep_cols)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = map(
                pa.array, batch_fn(to_matrix(batch[column])), output_types.values()
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in keep_cols), *arrays],
                [*keep_cols, *output_types],
            )

    output_fields = [
        StructField(name, from_arrow_type(arrow_type))
        for name, arrow_type in output_types.items()
    ]
    schema = StructType([*(df.schema[name] for name in keep_cols), *output_fields])
    return df.select(*dict.fromkeys([*keep_cols, column])).mapInArrow(
        map_partition, schema
    )
