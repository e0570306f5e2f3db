"""Tests for nearest and top-k searches where both sides contain a cluster of distinct near-duplicates of one image."""

import random
import re

import numpy as np
import pytest

from pixeltwin.operators import crowds
from pixeltwin.operators.hash_keys import Hashes, generate_self_join_keys
from pixeltwin.operators.pruning import deduplicate_by
from pixeltwin.operators.search import (
    find_best_matches,
    find_nearest_urls,
    summarize_searches,
)
from tests.datasets import flip_random_bits
from tests.support import assert_same_rows, create_df, count_shuffled_rows


def make_hash_cluster(size: int, seed: int, n_bits: int = 1024) -> list[int]:
    rng = random.Random(seed)
    base_hash = random.Random(0).getrandbits(n_bits)
    return [
        flip_random_bits(base_hash, rng.randint(3, 6), n_bits, rng) for _ in range(size)
    ]


def tables(spark, probes: list[int], corpus: list[int], hash_size: int = 32):
    def create_hash_df(values: list[int], id_col: str):
        hex_hashes = [f"{value:0{hash_size**2 // 4}x}" for value in values]
        return create_df(
            spark, **{id_col: range(len(values))}, hash_hex=hex_hashes
        ).selectExpr("*", f"{hash_size} AS hash_size")

    requests = create_hash_df(probes, "request_id").selectExpr(
        "*", "int(NULL) AS radius"
    )
    return requests, create_hash_df(corpus, "seq").selectExpr(
        "*", "lpad(seq, 5, '0') AS url"
    )


@pytest.mark.parametrize("tile_hashes", [150, crowds.TILE_HASHES])
def test_results_match_brute_force_with_and_without_exact_matches(
    spark, monkeypatch, tile_hashes
):
    monkeypatch.setattr(crowds, "TILE_HASHES", tile_hashes)
    corpus = make_hash_cluster(600, seed=1)
    probes = corpus[:200] + make_hash_cluster(400, seed=2)
    candidates_by_probe = (
        [
            ((probe ^ value).bit_count(), value, f"{n:05}")
            for n, value in enumerate(corpus)
        ]
        for probe in probes
    )
    hits_by_probe = [
        [hit for hit in candidates if hit[0] <= 10]
        for candidates in candidates_by_probe
    ]
    expected_best = [
        (n, "found", min(hits)[2], min(hits)[0]) for n, hits in enumerate(hits_by_probe)
    ]
    assert_same_rows(find_best_matches(*tables(spark, probes, corpus)), expected_best)
    top_k_by_probe = [
        sorted((distance, url) for distance, _, url in hits)[:3]
        for hits in hits_by_probe
    ]
    assert_same_rows(
        find_nearest_urls(*tables(spark, probes, corpus), k=3),
        [
            (n, rank, url, d)
            for n, hits in enumerate(top_k_by_probe)
            for rank, (d, url) in enumerate(hits, 1)
        ],
    )


def test_shuffled_rows_scale_linearly_with_cluster_size(spark):
    # Disable auto-broadcast so both sizes get the same plan; the smaller input could otherwise fall below the threshold.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    n_shuffled_small, n_shuffled_large = (
        count_shuffled_rows(
            session,
            lambda: find_best_matches(
                *tables(session, make_hash_cluster(size, 1), make_hash_cluster(size, 2))
            ).collect(),
        )
        for size in (2_000, 8_000)
    )
    assert 0 < n_shuffled_large < 4.5 * n_shuffled_small


def test_counts_short_hash_hits_without_shuffling_pairs(spark):
    probes = make_hash_cluster(1_000, 1, 64)
    corpus = sorted(set(make_hash_cluster(1_000, 2, 64)))
    summary = []
    requests, archive = tables(spark, probes, corpus, hash_size=8)
    n_shuffled = count_shuffled_rows(
        spark, lambda: summary.extend(summarize_searches(requests, archive).collect())
    )
    n_hits = np.count_nonzero(
        np.bitwise_count(np.uint64(probes)[:, None] ^ np.uint64(corpus)) <= 10
    )
    assert sum(row.n_hits for row in summary) == n_hits and n_shuffled < n_hits / 20


def test_deduplication_shuffles_full_rows_only_for_duplicate_keys(spark):
    deduplicated_df = deduplicate_by(
        spark.range(1_000).selectExpr("least(id, 989) AS url", "'pixels' AS payload"),
        "url",
    )
    assert (
        count_shuffled_rows(spark, deduplicated_df.collect) <= 11
        and deduplicated_df.count() == 990
    )


def test_broadcasts_only_counted_keys_regardless_of_size_estimates(
    spark, checkpointed_plans
):
    probes, corpus = (
        Hashes.distinct(df)
        for df in tables(spark, make_hash_cluster(400, 1), make_hash_cluster(400, 2))
    )
    crowds.resolve_hot_keys(
        probes,
        generate_self_join_keys(probes, 10),
        corpus,
        generate_self_join_keys(corpus, 10),
        10,
        crowds.TopKSpec(),
    )
    broadcast_join_keys = re.findall(
        r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: \[(\w+)",
        "\n".join(checkpointed_plans),
    )
    assert set(broadcast_join_keys) == {"key"}
