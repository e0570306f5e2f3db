"""Shared Spark runtime helpers: scratch directories, checkpointing and size estimation."""

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from posixpath import normpath
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Approximate bytes read per scan task. Small inputs yield too few partitions to use every core.
SCAN_TASK_BYTES = 128 << 20
MIN_TASK_BYTES = 256 << 10

# Beyond this many tasks per stage, scheduling and shuffle overhead outweighs the benefit of smaller tasks.
MAX_TASKS = 500_000

log = logging.getLogger(__name__)

# Scratch directories for local sessions, deleted automatically at interpreter exit.
_TEMP_DIRS: list[tempfile.TemporaryDirectory] = []


class CountedRows(NamedTuple):
    """A DataFrame that is cheap to re-read, with its row count or an upper bound on that count."""

    rows: DataFrame
    n_rows: int


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A cluster has to name a folder that all its machines see. Only a local session may go without.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        base_dir is None or normpath(urlsplit(base_dir).path) in current_dir
    ):
        return current_dir
    is_local = sc.master.startswith("local")
    if base_dir is None:
        if not is_local:
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        _TEMP_DIRS.append(
            tempfile.TemporaryDirectory(prefix="pixeltwin-", ignore_cleanup_errors=True)
        )
        base_dir = _TEMP_DIRS[-1].name
    elif not is_local and urlsplit(base_dir).scheme == "file":
        log.warning(
            "%s is %s, which has to be the same mounted folder on every machine",
            CHECKPOINT_SETTING,
            base_dir,
        )
    sc.setCheckpointDir(base_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> CountedRows:
    """Write a DataFrame to a reliable checkpoint, which survives executor loss, and count it in the same pass.

    Upstream shuffle files are released immediately instead of waiting for JVM garbage collection.
    """
    get_scratch_dir(rows.sparkSession)
    observation = Observation()
    observed_df = rows.observe(observation, F.expr("count(*) AS n"))
    checkpointed_df = observed_df.checkpoint()
    observed_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return CountedRows(checkpointed_df, observation.get["n"])


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size from plan statistics, without running a job. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a few small files across cores before expensive per-row work. Larger inputs are never shuffled."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_input_bytes(rows)
    if (
        n_bytes <= MIN_TASK_BYTES
        or n_bytes >= n_cores * SCAN_TASK_BYTES
        or len(rows.inputFiles()) >= n_cores
    ):
        return rows
    return rows.repartition(min(n_cores, ceil(n_bytes / MIN_TASK_BYTES)))


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Return the number of tasks for a workload, with the default parallelism as a lower bound."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(MAX_TASKS, ceil(total_work / work_per_task)),
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions) - 1) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions[1:]]
        return [actions[0](), *(future.result() for future in futures)]
