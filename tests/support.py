"""Shared test helpers."""

import sys
import uuid
from collections.abc import Callable
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from pixeltwin.sources.snapshots import Draft
from pixeltwin.sources.tables import SCHEMAS

# Lowered thresholds so that a few hundred rows exercise the code paths designed for billions.
TINY_LIMITS = {
    "GROUP_ROWS": 16,
    "SMALL_INPUT_BYTES": 0,
    "BROADCAST_KEYS": 0,
    "CROWD_PROBES": 2,
    "BUCKET_ROWS": 8,
    "BLOCK_HASHES": 1,
    "CROWD_ROWS": 3,
    "TASK_EDGES": 40,
    "TILE_ROWS": 32,
    "CELL_ROWS": 16,
    "SCANNED_PROBES": 0,
    "BLOCK_PROBES": 32,
    "BLOCK_VECTORS": 32,
    "LARGE_TABLE_ROWS": 0,
    "SPREAD_ABOVE_KEYS": 0,
    "FEW_VISITS": 0,
    "MAX_FOLDERS": 1,
}


@contextmanager
def tiny_limits():
    with pytest.MonkeyPatch.context() as patch:
        for module_name, module in list(sys.modules.items()):
            for limit_name, value in TINY_LIMITS.items():
                if module_name.startswith("pixeltwin.") and hasattr(module, limit_name):
                    patch.setattr(module, limit_name, value)
        yield


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(version: int, after: bool = False):
    """Crash each job once, just before or just after it commits the given version."""
    original_commit = Draft.commit
    crashed_locations = set()

    def crashing_commit(draft: Draft, **properties):
        if draft.version + 1 != version or draft.location in crashed_locations:
            return original_commit(draft, **properties)
        crashed_locations.add(draft.location)
        if after:
            original_commit(draft, **properties)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Draft, "commit", crashing_commit)
        yield


def create_df(spark: SparkSession, **columns) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _get_stage_metric(status_store, stage_id: int, metric_name: str) -> int:
    """Return a stage's metric, or 0 if the stage was evicted from the status store.

    A full status store evicts skipped stages first, even recent ones. They ran no tasks, so 0 is correct.
    """
    try:
        return getattr(status_store.lastStageAttempt(stage_id), metric_name)()
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getName()
            != "java.util.NoSuchElementException"
        ):
            raise
        return 0


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle records its tasks wrote."""
    return sum_stage_metric(spark, job, "shuffleWriteRecords")


def sum_stage_metric(
    spark: SparkSession, job: Callable[[], object], metric_name: str
) -> int:
    """Run a job and sum the given Spark metric across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        _get_stage_metric(status_store, stage_id, metric_name) for stage_id in stage_ids
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame, an Arrow table or a list as tuples, sorted by their non-float values."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        columns = (
            c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
            for c in rows.columns
        )
        rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        map(tuple, rows),
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)
