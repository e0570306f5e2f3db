import random
from collections import Counter, defaultdict
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import pytest

from pixeltwin.llm import near_dedup, queries, shingles
from pixeltwin.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from tests.llm.corpora import documents, apply_random_edits, make_random_words
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force_similarities(texts: dict[int, str]) -> dict[tuple[int, int], float]:
    """Return the weighted Jaccard similarity of every pair of texts that share a shingle.

    Shingles are not hashed and TF-IDF weights are not rounded.
    """
    words = {
        doc_id: [word.decode() for word in text.lower().encode().split()]
        for doc_id, text in texts.items()
    }
    bags = {
        doc_id: Counter(
            tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))
        )
        for doc_id, tokens in words.items()
    }
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    prior = 100 + 0.01 * len(texts)
    idf = {
        shingle: 1 + log((len(texts) + prior) / (len(ids) + prior))
        for shingle, ids in inverted_index.items()
    }
    totals = {
        doc_id: sum(n * idf[shingle] for shingle, n in bag.items())
        for doc_id, bag in bags.items()
    }
    for shingle, ids in inverted_index.items():
        for a, b in combinations(ids, 2):
            overlaps[a, b] += min(bags[a][shingle], bags[b][shingle]) * idf[shingle]
    return {
        (a, b): overlap / (totals[a] + totals[b] - overlap)
        for (a, b), overlap in overlaps.items()
    }


def assert_valid_clusters(
    clusters: dict[int, int], texts: dict[int, str], tolerance: float = 0.004
) -> None:
    components = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), similarity in brute_force_similarities(texts).items():
        assert similarity < 0.8 + tolerance or clusters[a] == clusters[b]
        if similarity >= 0.8 - tolerance and b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    assert clusters.keys() == texts.keys()
    assert all(
        label in components[doc_id] and label <= doc_id and clusters[label] == label
        for doc_id, label in clusters.items()
    )


def make_near_duplicate_texts(n: int) -> dict[int, str]:
    """Generate many variants of one text, a chain of successive edits, and texts that share only boilerplate."""
    rng = random.Random(n)
    original = make_random_words(rng, 150)
    boilerplate = make_random_words(rng, 100)
    chain = [make_random_words(rng, 150)]
    for _ in range(n // 2):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(n)]
    texts = [
        *chain,
        *variants,
        *(boilerplate + make_random_words(rng, rng.randint(18, 40)) for _ in range(n)),
    ]
    return dict(enumerate(map(" ".join, rng.sample(texts, len(texts)))))


def test_clusters_match_brute_force(spark, mixed_dir, mixed_texts):
    rows = queries.near_dedup(spark, mixed_dir).collect()
    assert_valid_clusters({row.doc_id: row.class_id for row in rows}, mixed_texts)
    sizes = Counter(row.class_id for row in rows)
    assert all(
        row.class_size == sizes[row.class_id]
        and row.kept == (row.doc_id == row.class_id)
        for row in rows
    )


def test_dense_clusters_edit_chains_and_boilerplate_need_few_comparisons(
    spark, monkeypatch, as_if_huge
):
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "TILE_MEMBERS", 20)
    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    texts = make_near_duplicate_texts(160)
    clusters = find_near_duplicate_clusters(documents(spark, texts.items())).select(
        "doc_id", "class_id"
    )
    assert_valid_clusters(dict(clusters.collect()), texts)
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (4, None),
        (3, ""),
        (5, " \n"),
        (1, "A b"),
        (1, "A b"),
        (None, "a  B"),
        (1, "else"),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        find_near_duplicate_clusters(docs).drop("digest"),
        [
            (3, 3, 3, True),
            (4, 3, 3, False),
            (5, 3, 3, False),
            (1, 1, 3, True),
            (None, 1, 3, False),
        ]
        + [(1, 1, 1, True), (None, None, 1, True)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (1, "A b"),
        (1, "else"),
        (3, ""),
        (None, "alone"),
    ]


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = shingles.WeightedMinHashSampler(160, seed=1)
    collision_rates = []
    expected = []
    for _ in range(60):
        features = np.sort(rng.integers(-(2**63), 2**63, size))
        weights_a, weights_b = rng.integers(1, 200, (2, size))
        collision_rates.append(
            np.mean(
                sampler.sample(features, weights_a)
                == sampler.sample(features[1:], weights_b[1:])
            )
        )
        expected.append(
            shingles.weighted_jaccard(features, weights_a, features[1:], weights_b[1:])
        )
    assert np.mean(collision_rates) == pytest.approx(np.mean(expected), abs=0.015)


def test_tf_idf_downweights_common_shingles_and_upweights_repeated_ones(spark):
    texts = documents(spark, [(n, f"all of us say this {n}") for n in range(900)])
    idf = shingles.inverse_document_frequencies(texts, 5)
    common, rare, repeated = shingles.tf_idf(
        pa.array(["all of us say this", "of us say this 7", "x " * 6]), 5, idf
    )
    assert (
        common[1] == [16]
        and rare[1] == [round(16 * (1 + log(1009 / 110)))]
        and repeated[1] >= 2 * rare[1]
    )
