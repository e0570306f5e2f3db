import random

import pytest

from pixeltwin.operators.ordering import with_row_number, with_previous_row
from pixeltwin.operators.pruning import pruned
from pixeltwin.operators.relational import top_k_per_group
from pixeltwin.operators.skew import hot_groups, lookup, salt_hot_keys
from pixeltwin.runtime import CountedRows
from tests.support import assert_same_rows, create_df

N_ROWS = 900


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share a hot key and a sixth have a null key."""
    rng = random.Random(1)
    keys = [
        "hot" if i % 3 == 0 else None if i % 6 == 1 else f"k{i // 4}"
        for i in range(N_ROWS)
    ]
    return create_df(
        spark,
        id=range(N_ROWS),
        key=keys,
        score=[rng.choice([None, 1, 2]) for _ in keys],
    ).repartition(5)


def test_detects_only_hot_keys(skewed):
    assert sorted(hot_groups(skewed, ["key"], 15).values()) == [10, 20]


def test_salted_join_matches_plain_join_with_bounded_group_size(skewed):
    salt_counts = hot_groups(skewed, ["key"], 15)
    other_df = skewed.toDF("other_id", "key", "other_score")
    left, right, join_keys = salt_hot_keys(
        skewed,
        other_df,
        ["key"],
        salt_counts,
        {key_hash: 3 for key_hash in salt_counts},
    )
    assert_same_rows(
        left.join(right, join_keys).select("id", "other_id"),
        skewed.join(other_df, "key").select("id", "other_id"),
    )
    assert left.groupBy(*join_keys).count().filter("count > 40").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = create_df(
        spark, key=["hot", "hot", "k5", "absent", None], value=range(5)
    )
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_sliced_row_number_matches_single_window(skewed, as_if_huge):
    numbered_df = with_row_number(
        skewed, ["key"], ["score IS NULL", "score", "id"], "n", total="size"
    )
    assert "slice" in numbered_df._jdf.queryExecution().optimizedPlan().toString()
    window_exprs = (
        "row_number() OVER (PARTITION BY key ORDER BY score NULLS LAST, id)",
        "count(*) OVER (PARTITION BY key)",
    )
    assert_same_rows(numbered_df, skewed.selectExpr("*", *window_exprs))


def test_previous_row_matches_lag_across_slices(skewed, as_if_huge):
    expected_df = skewed.selectExpr(
        "*", "lag(struct(id, score)) OVER (PARTITION BY key ORDER BY id)"
    )
    assert_same_rows(
        with_previous_row(skewed, ["key"], ["id"], ["id", "score"]), expected_df
    )


@pytest.mark.parametrize(
    "column, n_wanted", [("id", 0), ("id", 5), ("id", 300), ("key", 5)]
)
def test_pruning_matches_semi_join(skewed, as_if_huge, column, n_wanted):
    filter_df = skewed.filter(f"id < {n_wanted} AND key IS NOT NULL")
    pruned_df = pruned(
        CountedRows(skewed, N_ROWS), CountedRows(filter_df, n_wanted), column
    )
    assert_same_rows(
        pruned_df, skewed.join(filter_df, column, "left_semi").select(skewed.columns)
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = (
        top_k_per_group(skewed, ["key"], ["id"], 10)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "10, Partial" in plan
