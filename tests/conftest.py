import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from tests.support import explain_plan, tiny_limits


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="check the named queries on this dataset folder instead",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of tiny jobs, so limiting JIT compilation and enlarging code caches is much faster.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("odd"),
        datasets.make_edge_case_tables() | datasets.make_photo_tables(),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """A dataset in which only the model tables are populated."""
    models = {
        name: datasets.make_edge_case_tables()[name]
        for name in ("model_weights", "ranking_networks")
    }
    return datasets.write(tmp_path_factory.mktemp("empty"), models)


@pytest.fixture
def as_if_huge():
    with tiny_limits():
        yield


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of each DataFrame a test checkpoints, since checkpointing truncates lineage."""
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(explain_plan(df)) or checkpoint(df),
    )
    return plans
