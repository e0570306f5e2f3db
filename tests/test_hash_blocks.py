"""Tests that block-based and key-based tiling return the same hits, and that blocks replicate each hash far less."""

import random
from collections import defaultdict

import pytest

from pixeltwin.operators import hash_tiles
from pixeltwin.operators.hash_keys import Hashes, HashFormat
from pixeltwin.operators.relational import top_k_per_group
from pixeltwin.plans.sharded_index import index_hashes, load_shards, find_upload_hits
from pixeltwin.runtime import materialize
from tests.support import assert_same_rows, count_shuffled_rows
from tests.test_hash_tiles import (
    create_decimal_hash_df,
    create_hex_hash_df,
    make_rounded_hash_cluster,
)

LIMIT_OVERRIDES = {
    "large blocks": {},
    "small blocks": {
        "BLOCK_HASHES": 90,
        "TILE_HASHES": 40,
        "_PAIRS_AT_ONCE": 50,
        "LOCAL_KEY_COST": 0.01,
    },
    "keys": {"BLOCK_HASHES": 1},
    "split keys": {"BLOCK_HASHES": 1, "TILE_HASHES": 40},
}


def make_sharded_hashes(spark, values: list[int]) -> Hashes:
    """Assign two thirds of the hashes to shard 0 and distribute the rest across shards 0-6."""
    df = create_hex_hash_df(spark, values, "row_no").selectExpr(
        "*", "if(row_no % 3 > 0, 0, row_no % 7) AS shard"
    )
    return Hashes.of(df, HashFormat(rounded=True))


@pytest.mark.parametrize("radius", [3, 10])
@pytest.mark.parametrize("limits", LIMIT_OVERRIDES)
def test_weight_sums_and_top_k_hits_match_brute_force(
    spark, monkeypatch, limits, radius
):
    for name, value in LIMIT_OVERRIDES[limits].items():
        monkeypatch.setattr(hash_tiles, name, value)
    probe_values = [*make_rounded_hash_cluster(200, 1), 0, 5 << 700]
    unrounded = [
        probe_values[0] | 1,
        probe_values[1] | 1 << 64 | 1,
        probe_values[2] | 63 << 64 | 63,
        probe_values[3] >> 64,
    ]
    corpus_values = [
        *make_rounded_hash_cluster(300, 2),
        *unrounded,
        *probe_values[4:9],
        0,
        3,
        1 << 1023,
    ]
    weight_sums = defaultdict(int)
    hits_by_probe_shard = defaultdict(list)
    for i, probe in enumerate(probe_values):
        for j, value in enumerate(corpus_values):
            if (distance := (probe ^ value).bit_count()) <= radius:
                weight_sums[i] += j
                hits_by_probe_shard[i, 0 if j % 3 else j % 7].append((distance, j))

    probes = make_sharded_hashes(spark, probe_values)
    corpus = make_sharded_hashes(spark, corpus_values)
    assert_same_rows(
        hash_tiles.sum_hit_weights(probes, corpus, radius, "row_no"),
        weight_sums.items(),
    )
    candidates_df = hash_tiles.find_top_k_candidates(
        probes, corpus, radius, 2, "shard", "1"
    )
    top_k_df = top_k_per_group(
        candidates_df, ["probe_row_no", "contest"], ["distance", "row_no"], 2
    )
    expected = [
        (i, *hit)
        for (i, _), hits in hits_by_probe_shard.items()
        for hit in sorted(hits)[:2]
    ]
    assert_same_rows(top_k_df.select("probe_row_no", "distance", "row_no"), expected)


def test_hashes_are_not_shuffled_once_per_mask(spark):
    rng = random.Random(3)
    values = [(2**52 | rng.getrandbits(52)) << 940 for _ in range(4_000)]
    probes = make_sharded_hashes(spark, values[:2_000])
    corpus = make_sharded_hashes(spark, values[2_000:])
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: hash_tiles.find_top_k_candidates(
            probes, corpus, 10, 2, "shard", "1"
        ).collect(),
    )
    assert n_shuffled < 3 * len(values)


def test_top_k_hits_are_shuffled_only_for_ranking_and_url_lookup(spark, tmp_path):
    index = index_hashes(
        create_decimal_hash_df(spark, make_rounded_hash_cluster(500, 2)),
        str(tmp_path / "index"),
    )
    uploads = materialize(
        create_hex_hash_df(
            spark, make_rounded_hash_cluster(1_000, 1), "upload_id"
        ).drop("hash_size")
    )
    hits = []
    hashes, urls = load_shards(spark, index.location)
    n_shuffled = count_shuffled_rows(
        spark, lambda: hits.extend(find_upload_hits(uploads, hashes, urls).collect())
    )
    assert n_shuffled < 4 * len(hits)
