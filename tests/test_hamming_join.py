import random

import pytest

from pixeltwin.functions.hashes import hex_length
from pixeltwin.operators.hamming_join import nearest, pairs, within
from pixeltwin.operators.hash_keys import (
    Hashes,
    HashFormat,
    choose_tiers,
    generate_self_join_keys,
)
from tests.brute_force import apart, rounded
from tests.datasets import flip_random_bits, make_related_hashes
from tests.support import create_df, count_shuffled_rows, to_sorted_tuples


def make_hashes(spark, values, hash_format=HashFormat(), **columns) -> Hashes:
    return Hashes.of(
        create_df(
            spark,
            hash_hex=[f"{v:0{hex_length(hash_format.stored_size)}x}" for v in values],
            **columns,
        ),
        hash_format,
    )


def found(hits) -> list[tuple]:
    return sorted(
        (int(a, 16), int(b, 16), d)
        for a, b, d in to_sorted_tuples(
            hits.select("probe_hash_hex", "hash_hex", "distance")
        )
    )


@pytest.mark.parametrize(
    "size, radius",
    [(5, 3), (8, 0), (8, 19), (8, 64), (12, 16), (32, -1), (32, 16), (32, 300)],
)
def test_within_matches_brute_force(spark, size, radius):
    rng = random.Random(radius)
    hash_format = HashFormat(size)
    corpus = [
        value
        for value in make_related_hashes(max(size * size, 64), 10, rng)
        if value < 2 ** (size * size)
    ]
    probes = {
        flip_random_bits(
            value, min(size * size, max(0, radius + delta)), size * size, rng
        )
        for value in corpus
        for delta in (0, 1)
    }
    hits = within(
        make_hashes(spark, probes, hash_format),
        make_hashes(spark, corpus, hash_format),
        radius,
    )
    assert found(hits) == sorted(
        (p, h, apart(p, h)) for p in probes for h in corpus if apart(p, h) <= radius
    )


def test_distinguishes_rounded_hashes_with_colliding_folded_words(spark):
    mantissa = random.Random(1).getrandbits(52) | 2**52
    hash_format = HashFormat(rounded=True)
    values = [
        rounded(value << shift)
        for value in (mantissa, mantissa ^ 7, 1)
        for shift in (11, 75, 971)
    ]
    hashes = make_hashes(spark, values, hash_format)
    assert found(within(hashes, hashes, 10)) == sorted(
        (a, b, apart(a, b)) for a in values for b in values if apart(a, b) <= 10
    )


def test_nearest_expands_radius_until_all_probes_are_resolved(spark):
    rng, hash_format = random.Random(2), HashFormat(8)
    corpus = list({rng.getrandbits(20) for _ in range(300)})
    radius_by_probe = {
        2**64 - 1 - (2**n_low_bits - 1): radius
        for n_low_bits, radius in zip(range(0, 64, 2), [64, 30, 12] * 11)
    }
    hits = nearest(
        make_hashes(
            spark, radius_by_probe, hash_format, radius=radius_by_probe.values()
        ),
        make_hashes(spark, corpus, hash_format),
    )
    nearest_by_probe = {
        probe: min((apart(probe, value), value) for value in corpus)
        for probe in radius_by_probe
    }
    assert found(hits) == sorted(
        (probe, value, d)
        for probe, (d, value) in nearest_by_probe.items()
        if d <= radius_by_probe[probe]
    )


def test_splits_hot_bucket_without_dropping_or_duplicating_pairs(spark, as_if_huge):
    rng = random.Random(3)
    values = sorted(
        {
            (
                flip_random_bits(0, 6, 1024, rng)
                if i % 2
                else flip_random_bits(0, 4, 1024, rng)
            )
            for i in range(120)
        }
    )
    hits = pairs(make_hashes(spark, values), 10)
    assert "tile" in hits._jdf.queryExecution().optimizedPlan().toString()
    expected = [
        (a, b, apart(a, b))
        for a in values
        for b in values
        if a < b and apart(a, b) <= 10
    ]
    assert sorted((min(a, b), max(a, b), d) for a, b, d in found(hits)) == expected


def test_hot_corpus_hash_triggers_aqe_skew_join(spark):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus = [rng.getrandbits(1024) for _ in range(100)]
    probes = {flip_random_bits(corpus[0], 5, 1024, rng) for _ in range(1000)} | set(
        corpus
    )
    hits = within(make_hashes(session, probes), make_hashes(session, corpus), 10)
    assert len(hits.collect()) == len(probes)
    assert "skew=true" in hits._jdf.queryExecution().executedPlan().toString()


def test_blank_margins_do_not_cause_join_key_collisions(spark):
    rng = random.Random(4)
    content_mask = sum(0x00FFFF00 << 32 * row for row in range(6, 26))
    keys = generate_self_join_keys(
        make_hashes(spark, {rng.getrandbits(1024) & content_mask for _ in range(1000)}),
        10,
    )
    assert keys.rows.groupBy("key").count().filter("count > 2").isEmpty()


def test_larger_tables_use_more_selective_masks():
    mask_counts = [
        len(choose_tiers(HashFormat(8), {10: n}, n)[0].masks)
        for n in (10**3, 10**6, 10**9)
    ]
    assert mask_counts[0] < mask_counts[1] < mask_counts[2]
    assert len(choose_tiers(HashFormat(32), {10: 10**11}, 10**11)[0].masks) == 11


def test_rare_large_radius_probes_use_separate_tier():
    assert [
        tier.radius
        for tier in choose_tiers(HashFormat(32), {2: 50, 10: 10**8, 400: 3}, 10**9)
    ] == [10, 400]


def test_rejects_mismatched_hash_formats(spark):
    with pytest.raises(ValueError):
        within(make_hashes(spark, [1], HashFormat(8)), make_hashes(spark, [1]), 10)


def test_large_radius_self_join_does_not_shuffle_near_duplicate_pairs(spark):
    rng, hits = random.Random(6), []
    base_hash = rng.getrandbits(1024)
    values = sorted(
        {flip_random_bits(base_hash, rng.randint(3, 9), 1024, rng) for _ in range(400)}
    )
    n_shuffled = count_shuffled_rows(
        spark, lambda: hits.extend(found(pairs(make_hashes(spark, values), 100, 0.99)))
    )
    expected = [(a, b, apart(a, b)) for a in values for b in values if a < b]
    assert sorted((min(a, b), max(a, b), d) for a, b, d in hits) == expected
    assert n_shuffled < len(expected) / 4
