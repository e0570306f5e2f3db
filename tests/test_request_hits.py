"""Tests for the shuffle volume of hash searches and for unchanged results with compact hash encodings."""

import random

import pytest

from pixeltwin.functions.hashes import hex_length
from pixeltwin.operators import shards
from pixeltwin.operators.archive import searchable_catalog
from pixeltwin.plans.full_index import find_request_hits
from tests.support import (
    assert_same_rows,
    sum_stage_metric,
    explain_plan,
    count_shuffled_rows,
)
from tests.test_crowds import tables


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_archived_hashes_are_not_shuffled_as_hex(unaided):
    rng, hits = random.Random(1), []
    hashes = [rng.getrandbits(1024) for _ in range(2_000)]
    requests, archive = tables(unaided, hashes[:20], hashes)
    shuffle_bytes = sum_stage_metric(
        unaided,
        lambda: hits.extend(
            find_request_hits(requests, searchable_catalog(archive)).collect()
        ),
        "shuffleWriteBytes",
    )
    assert sorted((hit.request_id, int(hit.hash_hex, 16)) for hit in hits) == list(
        enumerate(hashes[:20])
    )
    assert shuffle_bytes < 3 * 200 * len(hashes)


@pytest.mark.parametrize("size", [6, 8, 10, 32])
def test_hits_preserve_hex_and_rank_with_null_duplicate_and_invalid_rows(spark, size):
    zero, low, high = (
        f"{value:0{hex_length(size)}x}" for value in (0, 0xA, 0xC << size**2 - 4)
    )
    # The corrupted hashes are synthetic test data.
    invalid_hashes = [None, "", "g" * len(zero), zero[1:]]
    archive_rows = [
        ("a", high),
        ("b", high.upper()),
        ("a", high),
        (None, low),
        *(("c", hash_hex) for hash_hex in invalid_hashes),
    ]
    request_rows = [
        (1, zero),
        (1, zero),
        (1, high.upper()),
        (None, low),
        *((2, hash_hex) for hash_hex in invalid_hashes),
    ]
    archive = spark.createDataFrame(
        [(seq, *row, size) for seq, row in enumerate(archive_rows)],
        "seq long, url string, hash_hex string, hash_size int",
    )
    requests = spark.createDataFrame(
        [(*row, size) for row in request_rows],
        "request_id long, hash_hex string, hash_size int",
    )
    catalog = searchable_catalog(archive, size)
    assert_same_rows(
        find_request_hits(requests, catalog, radius=2),
        [
            (1, 1, 2, low, 1, None),
            (1, 2, 2, high, 2, "a"),
            (1, 1, 0, high, 2, "a"),
            (None, 1, 0, low, 1, None),
        ],
    )
    assert find_request_hits(
        requests.filter("request_id = 2"), catalog, radius=2
    ).isEmpty()


def create_skewed_bucket_df(spark):
    return spark.range(1_000).selectExpr(
        "id AS seq", "CASE WHEN id = 1 THEN 'rare' WHEN id > 1 THEN 'x' END AS bucket"
    )


def test_singleton_buckets_are_pooled_without_shuffling_other_rows(unaided):
    assert (
        count_shuffled_rows(
            unaided,
            lambda: shards.with_shard(create_skewed_bucket_df(unaided)).collect(),
        )
        < 100
    )


@pytest.mark.parametrize("limit, is_broadcast", [(2, True), (1, False)])
def test_singleton_buckets_are_broadcast_only_within_threshold(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(shards, "BROADCAST_LONE_ROWS", limit)
    sharded_df = shards.with_shard(create_skewed_bucket_df(spark))
    assert ("BroadcastHashJoin" in explain_plan(sharded_df)) == is_broadcast
    assert_same_rows(
        sharded_df.select("seq", "shard"),
        [(n, "x" if n > 1 else shards.POOL_SHARD) for n in range(1_000)],
    )
