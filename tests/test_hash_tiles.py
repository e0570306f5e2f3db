"""Tests for searches over dense clusters of rounded hashes, where nearly every pair is a hit."""

import random
from collections import defaultdict

import pytest

from pixeltwin.operators import hash_tiles, shards
from pixeltwin.plans.sharded_index import find_request_shard_hits
from tests.datasets import flip_random_bits
from tests.support import assert_same_rows, create_df, count_shuffled_rows


def make_rounded_hash_cluster(size: int, seed: int) -> list[int]:
    rng = random.Random(seed)
    base_mantissa = random.Random(0).getrandbits(52)
    return [
        (2**52 | flip_random_bits(base_mantissa, rng.randint(3, 6), 52, rng)) << 940
        for _ in range(size)
    ]


def create_hex_hash_df(spark, values: list[int], id_col: str):
    df = create_df(
        spark,
        **{id_col: range(len(values))},
        hash_hex=[f"{value:0256x}" for value in values],
    )
    return df.selectExpr("*", "32 AS hash_size")


def create_decimal_hash_df(spark, values: list[int]):
    return create_df(
        spark,
        seq=range(len(values)),
        url=map(str, range(len(values))),
        dhash=map(str, values),
    )


@pytest.mark.parametrize("tile_hashes", [40, hash_tiles.TILE_HASHES])
def test_shard_hits_match_brute_force_with_duplicate_and_unrounded_hashes(
    spark, monkeypatch, tile_hashes
):
    monkeypatch.setattr(hash_tiles, "TILE_HASHES", tile_hashes)
    probes = [*make_rounded_hash_cluster(200, 1), 0, 5 << 700]
    unrounded = [
        probes[0] | 1,
        probes[1] | 1 << 64 | 1,
        probes[2] | 63 << 64 | 63,
        probes[3] >> 64,
    ]
    corpus = [
        *make_rounded_hash_cluster(300, 2),
        *unrounded,
        *probes[4:9] * 3,
        0,
        3,
        1 << 1023,
    ]
    corpus_df = create_decimal_hash_df(spark, corpus)
    hashes_by_shard = defaultdict(list)
    for row in shards.with_shard(shards.with_bucket(corpus_df)).collect():
        hashes_by_shard[row.shard].append(row.dhash)
    url_by_hash = {str(value): str(seq) for seq, value in enumerate(corpus)}
    expected = []
    for request_id, probe in enumerate(probes):
        for shard, shard_hashes in hashes_by_shard.items():
            top_k = sorted(
                ((probe ^ int(dhash)).bit_count(), dhash) for dhash in shard_hashes
            )[:2]
            expected += [
                (request_id, shard, rank, d, h, url_by_hash[h])
                for rank, (d, h) in enumerate(top_k, 1)
                if d <= 10
            ]
    assert_same_rows(
        find_request_shard_hits(
            create_hex_hash_df(spark, probes, "request_id"), corpus_df
        ),
        expected,
    )


def test_ranking_does_not_shuffle_shard_hits_once_per_join_key(spark):
    requests = create_hex_hash_df(
        spark, make_rounded_hash_cluster(120, 1), "request_id"
    )
    corpus_df = create_decimal_hash_df(spark, make_rounded_hash_cluster(2_000, 2))
    assert (
        count_shuffled_rows(
            spark, lambda: find_request_shard_hits(requests, corpus_df).collect()
        )
        < 120 * 2_000 / 4
    )
