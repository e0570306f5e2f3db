"""Tests for skewed searches where many requests query the same hash and that hash has many hits."""

import random

import pytest

from pixeltwin.operators import skew
from pixeltwin.operators.archive import searchable_catalog
from pixeltwin.plans.full_index import find_request_hits
from tests.support import assert_same_rows, create_df
from tests.test_crowds import make_hash_cluster, tables


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        n
        for _, n in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_search_tables(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "FAN_ROWS", 64, raising=False)
    return tables(
        spark, [random.Random(0).getrandbits(1024)] * 250, make_hash_cluster(250, 1)
    )


def test_hot_hash_hits_are_distributed_across_partitions(spark, monkeypatch):
    requests, archive = make_skewed_search_tables(spark, monkeypatch)
    hits = find_request_hits(requests, searchable_catalog(archive))
    assert_same_rows(
        hits.select("request_id", "rank"),
        [(n, rank + 1) for n in range(250) for rank in range(250)],
    )
    assert largest_partition_fraction(hits) < 0.4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_matches_regular_join(spark, monkeypatch, as_if_huge, how):
    monkeypatch.setattr(skew, "FAN_ROWS", 8)
    left_df = create_df(
        spark,
        key=["hot", None] * 20 + ["rare", "unknown"],
        ours=[n // 4 for n in range(42)],
    )
    right_df = create_df(
        spark,
        key=["hot", None] * 15 + ["rare", "unasked"],
        theirs=[n // 4 for n in range(32)],
    )
    assert_same_rows(
        skew.fan_out(left_df, right_df, ["key"], how),
        left_df.join(right_df, ["key"], how),
    )
