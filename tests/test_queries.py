"""Check each named query against its reference SQL, brute-force implementation or invariants on several datasets."""

import sys
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from pixeltwin.queries import discover_queries
from tests import guarantees
from tests.brute_force import BruteForce
from tests.result_columns import RESULT_COLUMNS
from tests.support import assert_same_rows, run_sql, tiny_limits, to_sorted_tuples

QUERIES = discover_queries()


def pytest_generate_tests(metafunc):
    datasets = metafunc.config.getoption("dataset") or [
        "sf0.01",
        "odd",
        "odd, as if huge",
        "empty",
    ]
    metafunc.parametrize("run", datasets, indirect=True, scope="module")


@pytest.fixture(scope="module")
def run(request, spark, odd_data, empty_data):
    """Run the selected queries concurrently on one dataset, since a single query leaves most cores idle."""
    name, _, use_tiny_limits = request.param.partition(",")
    data_dir = {"odd": odd_data, "empty": empty_data}.get(name) or str(
        request.getfixturevalue("sample_data") / name
    )
    cases = (
        getattr(item, "callspec", SimpleNamespace(params={})).params
        for item in request.session.items
    )
    selected_queries = [
        case["query"] for case in cases if case.get("run") == request.param
    ]

    def execute_query(query: str):
        result_df = QUERIES[query](spark, data_dir)
        return (
            result_df.toArrow(),
            result_df.dtypes,
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with tiny_limits() if use_tiny_limits else nullcontext(), ThreadPoolExecutor(
        4
    ) as pool:
        yield SimpleNamespace(
            data=BruteForce(data_dir),
            results={
                query: pool.submit(execute_query, query) for query in selected_queries
            },
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_query(run, query):
    actual, dtypes, plan = run.results[query].result()
    assert ", ".join(map(" ".join, dtypes)) == RESULT_COLUMNS[query]
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )
    if sql := getattr(
        sys.modules[QUERIES[query].__module__], f"{query.upper()}_SQL", None
    ):
        expected = run_sql(run.data.data_dir, sql)
        assert actual.column_names == expected.column_names
        assert_same_rows(actual, expected)
    elif hasattr(BruteForce, query):
        assert_same_rows(actual, getattr(run.data, query)())
    else:
        getattr(guarantees, query)(to_sorted_tuples(actual), run.data)
