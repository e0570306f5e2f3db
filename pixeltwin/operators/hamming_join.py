"""Exact Hamming distance joins, implemented as equi-joins.

Hashes within the radius share a join key (see ``operators.hash_keys``), so joining the compact key tables finds every
matching pair. Only these candidates are then joined to their full hashes to compute the exact distance.
"""

from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from pixeltwin.functions.hashes import hamming_distance, xor_fold_to_four_words
from pixeltwin.functions.masks import hamming_distance_cdf
from pixeltwin.operators.crowds import TopKSpec, resolve_hot_keys
from pixeltwin.operators.hash_keys import (
    Hashes,
    HashFormat,
    MaskTier,
    is_first_shared_key,
    choose_tiers,
    generate_counted_keys,
    generate_self_join_keys,
    choose_self_join_tier,
    has_shared_key,
)
from pixeltwin.operators.pruning import PUSHED_VALUES, pruned, should_prune
from pixeltwin.operators.relational import aggregate, first_per_group, union_all
from pixeltwin.operators.skew import (
    fan_out,
    hot_groups,
    lookup,
    salt_hot_keys,
    with_salt_counts,
)
from pixeltwin.runtime import (
    CountedRows,
    run_in_parallel,
    materialize,
    estimate_task_count,
)

# Broadcast a join side that has at most this many keys (24 bytes each).
BROADCAST_KEYS = 500_000

# Keys per task when both sides are shuffled, which bounds each task's hash table.
KEYS_PER_TASK = 2_000_000

# A key with more hashes than this is salted, so that its comparisons are split into tiles across tasks.
BUCKET_ROWS = 2_048

# The XOR folds of unrelated hashes differ in about 32 bits, so the fold prefilter removes little beyond this radius.
MAX_FOLD_CHECK_RADIUS = 28

# Expected random hits per input row above which a nearest-neighbor search expands its radius in stages.
RANDOM_HITS_PER_ROW = 8

# Masks used to pre-group near-duplicates in a self-join. Grouping applies if there are at least twice this many.
NUM_GROUPING_MASKS = 8

UNIQUE_PAIR_CONDITION = "probe.hash_id < corpus.hash_id"


def _join_key_tables(left: CountedRows, right: CountedRows) -> DataFrame:
    """Join two key tables, aliased as ``probe`` and ``corpus``."""
    spark, join_cols = left.rows.sparkSession, ["key"]
    sides, build_side = [left.rows, right.rows], int(right.n_rows < left.n_rows)
    needs_shuffle = min(left.n_rows, right.n_rows) > BROADCAST_KEYS
    if (
        left.n_rows <= PUSHED_VALUES
        or needs_shuffle
        and 16 * left.n_rows <= right.n_rows
    ):
        sides[1] = pruned(right, left, "key")
    if needs_shuffle:
        sides_to_sample = sides[:1] if right is left else sides
        salt_counts = run_in_parallel(
            spark,
            *(
                partial(hot_groups, side, join_cols, BUCKET_ROWS)
                for side in sides_to_sample
            ),
        )
        *sides, join_cols = salt_hot_keys(
            *sides, join_cols, salt_counts[0], salt_counts[-1]
        )
        sides = [
            side.repartition(
                estimate_task_count(spark, left.n_rows + right.n_rows, KEYS_PER_TASK),
                *join_cols,
            )
            for side in sides
        ]
    sides[build_side] = sides[build_side].hint(
        "shuffle_hash" if needs_shuffle else "broadcast"
    )
    return sides[0].alias("probe").join(sides[1].alias("corpus"), join_cols)


def _find_candidate_pairs(
    hash_format: HashFormat,
    left: CountedRows,
    right: CountedRows,
    max_distance: int | str,
    condition: str = "true",
) -> DataFrame:
    """Return id pairs that share a key, satisfy ``condition`` and may be within ``max_distance``, once per shared key."""
    if (
        hash_format.narrow
        or isinstance(max_distance, str)
        or max_distance <= MAX_FOLD_CHECK_RADIUS
    ):
        fold_col = "hash_id" if hash_format.narrow else "fold"
        condition = f"({condition}) AND bit_count(probe.{fold_col} ^ corpus.{fold_col}) <= {max_distance}"
    candidates = (
        _join_key_tables(left, right)
        .filter(condition)
        .selectExpr("probe.hash_id AS probe_hash_id", "corpus.hash_id")
    )
    # After a shuffle join, duplicates of a pair are in different partitions, so map-side deduplication gains nothing.
    return (
        candidates.repartition("probe_hash_id", "hash_id")
        if min(left.n_rows, right.n_rows) > BROADCAST_KEYS
        else candidates
    )


def _with_distance(probes: Hashes, corpus: Hashes, candidates: DataFrame) -> DataFrame:
    probe_df = probes.rows.toDF(*(f"probe_{column}" for column in probes.rows.columns))
    candidates = candidates.distinct()
    corpus_df = corpus.rows
    if should_prune(corpus.n_rows, probes.n_rows):
        candidates, n_candidates = materialize(candidates)
        corpus_df = pruned(
            CountedRows(corpus_df, corpus.n_rows),
            CountedRows(candidates, n_candidates),
            "hash_id",
        )
    joined_df = candidates.join(probe_df, "probe_hash_id").join(corpus_df, "hash_id")
    return joined_df.selectExpr(
        "*",
        f"{hamming_distance('probe_words', 'words', corpus.form.stored_size)} AS distance",
    )


def join_on_keys(
    probes: Hashes,
    probe_keys: CountedRows,
    corpus: Hashes,
    corpus_keys: CountedRows,
    radius: int,
    condition: str,
) -> DataFrame:
    """Compute distances for the hash pairs that share a key and satisfy a condition on the aliases ``probe`` and ``corpus``.

    The caller still has to filter on ``distance``. The key counts are upper bounds.
    """
    return _with_distance(
        probes,
        corpus,
        _find_candidate_pairs(corpus.form, probe_keys, corpus_keys, radius, condition),
    )


def _build_join_keys(
    probes: Hashes, corpus: Hashes, max_radius: int
) -> tuple[CountedRows, CountedRows, list[MaskTier]]:
    """Return the probe keys, the corpus keys, and the mask tiers used to generate them."""
    if probes.form != corpus.form:
        raise ValueError(
            f"cannot search {corpus.form} hashes with {probes.form} probes"
        )
    has_radius_col = "radius" in probes.rows.columns
    radius_counts: Counter[int] = Counter()
    for requested_radius, n_probes in (
        probes.radii
        if has_radius_col and probes.n_rows
        else {max_radius: probes.n_rows}
    ).items():
        radius_counts[max(0, min(requested_radius, max_radius))] += n_probes

    use_stored_keys = (
        corpus.tier is not None and max(radius_counts) <= corpus.tier.radius
    )
    tiers = (
        [corpus.tier]
        if use_stored_keys
        else choose_tiers(corpus.form, radius_counts, corpus.n_rows)
    )
    n_probe_keys = sum(
        n * len(next(t for t in tiers if t.radius >= r).masks)
        for r, n in radius_counts.items()
    )
    n_corpus_keys = corpus.n_rows * sum(len(tier.masks) for tier in tiers)
    probe_keys = generate_counted_keys(
        probes,
        n_probe_keys,
        tiers,
        f"least(radius, {max_radius})" if has_radius_col else None,
    )
    corpus_keys = (
        CountedRows(corpus.keys, n_corpus_keys)
        if use_stored_keys
        else generate_counted_keys(corpus, n_corpus_keys, tiers)
    )
    return probe_keys, corpus_keys, tiers


def within(
    probes: Hashes,
    corpus: Hashes,
    radius: int | None = None,
    best: TopKSpec | None = None,
) -> DataFrame:
    """Return every pair of a probe and a corpus hash that differ in at most ``radius`` bits.

    If the probes have a ``radius`` column, each uses its own value, capped by the argument if one is given. The
    result has the corpus columns, the probe columns prefixed with ``probe_``, and ``distance``. Callers that
    only need the top-k hits should pass ``best``: other hits may then be omitted, which keeps hot keys cheap.
    """
    max_radius = (
        corpus.form.stored_size**2
        if radius is None
        else min(radius, corpus.form.stored_size**2)
    )
    has_radius_col = "radius" in probes.rows.columns
    probe_keys, corpus_keys, _ = _build_join_keys(probes, corpus, max_radius)
    max_distance = "reach" if has_radius_col else max_radius
    hot_key_candidates = []
    if best:
        hot_key_candidates, probe_keys = resolve_hot_keys(
            probes, probe_keys, corpus, corpus_keys, max_distance, best
        )
    candidates = _find_candidate_pairs(
        corpus.form, probe_keys, corpus_keys, max_distance
    )
    distances_df = _with_distance(
        probes, corpus, union_all([candidates, *hot_key_candidates])
    )
    return distances_df.filter(
        f"distance <= least(probe_radius, {max_radius})"
        if has_radius_col
        else f"distance <= {max_radius}"
    )


def prefilter_corpus(probes: Hashes, corpus: Hashes, radius: int) -> Hashes:
    """Return a subset of the corpus that contains all hits. With few probes, a large corpus is pruned in one scan."""
    if not should_prune(corpus.n_rows, probes.n_rows):
        return corpus
    probe_keys, corpus_keys, _ = _build_join_keys(
        probes, corpus, min(radius, corpus.form.stored_size**2)
    )
    if probe_keys.n_rows > BROADCAST_KEYS:
        return corpus
    candidate_ids = materialize(
        _find_candidate_pairs(corpus.form, probe_keys, corpus_keys, radius)
        .select("hash_id")
        .distinct()
    )
    return Hashes(
        *materialize(
            pruned(CountedRows(corpus.rows, corpus.n_rows), candidate_ids, "hash_id")
        ),
        corpus.form,
    )


def find_weighted_hits(probes: Hashes, corpus: Hashes) -> DataFrame:
    """Return ``(probe_hash_id, probe_radius, probe_weight, weight)`` for the hits of unrounded, weighted hashes.

    Single-word hashes are compared inside the join, so their hits can be aggregated without being shuffled.
    """
    if not corpus.form.narrow:
        return within(probes, corpus).select(
            "probe_hash_id", "probe_radius", "probe_weight", "weight"
        )
    probe_keys, corpus_keys, tiers = _build_join_keys(
        probes, corpus, corpus.form.hash_size**2
    )
    is_hit = f"if(bit_count(probe.hash_id ^ corpus.hash_id) <= reach, {is_first_shared_key(tiers)}, false)"
    hits = _join_key_tables(probe_keys, corpus_keys).filter(is_hit)
    return hits.selectExpr(
        "probe.hash_id AS probe_hash_id",
        "reach AS probe_radius",
        "probe.weight AS probe_weight",
        "corpus.weight",
    )


def _max_sparse_radius(probes: Hashes, corpus: Hashes) -> int:
    """Return the largest radius at which the expected number of random hits stays proportional to the input size."""
    cdf = hamming_distance_cdf(corpus.form.hash_size**2)
    search_radii = np.arange(len(cdf))
    expected_hits = (
        sum(
            n * cdf[np.minimum(search_radii, radius)]
            for radius, n in probes.radii.items()
        )
        * corpus.n_rows
    )
    return (
        int(
            np.searchsorted(
                expected_hits,
                RANDOM_HITS_PER_ROW * (probes.n_rows + corpus.n_rows),
                side="right",
            )
        )
        - 1
    )


def nearest(probes: Hashes, corpus: Hashes) -> DataFrame:
    """Return the nearest corpus hash within each probe's own ``radius``, breaking ties by the smallest hash.

    A very large radius would match much of the corpus, so the search starts with a smaller one and expands it
    only for the probes that are still unmatched.
    """
    probe_cols = ["probe_hash_hex", "probe_radius"]
    internal_cols = ("words", "hash_id", "probe_words", "probe_hash_id")
    results, search_radius = [], -1
    while True:
        sparse_radius = (
            min(_max_sparse_radius(probes, corpus), 4 * max(search_radius, 16))
            if probes.n_rows
            else 0
        )
        search_radius = max(
            sparse_radius, search_radius + 1 + max(search_radius, 0) // 8
        )
        nearest_df = first_per_group(
            within(probes, corpus, search_radius, TopKSpec()).drop(*internal_cols),
            probe_cols,
            ["distance", "hash_hex"],
        )
        if search_radius >= max(probes.radii, default=0):
            return union_all([*results, nearest_df])
        results.append(materialize(nearest_df).rows)
        matched_df = results[-1].selectExpr(
            "probe_hash_hex AS hash_hex", "probe_radius AS radius"
        )
        larger_radius_df = probes.rows.filter(f"radius > {search_radius}")
        unmatched = materialize(
            larger_radius_df.join(matched_df, ["hash_hex", "radius"], "left_anti")
        )
        probes = replace(probes, rows=unmatched.rows, n_rows=unmatched.n_rows)


def _with_pivot(hashes: Hashes, tier: MaskTier) -> Hashes:
    """Add ``pivot``, the smallest id among the hashes that share a key under a grouping mask, or null if none do."""
    grouping_tier = tier._replace(masks=tier.masks[:NUM_GROUPING_MASKS])
    keys = generate_counted_keys(
        hashes, hashes.n_rows * NUM_GROUPING_MASKS, [grouping_tier]
    ).rows.select("key", "hash_id")
    shared_keys = aggregate(
        keys, ["key"], "min(hash_id) AS pivot", "count(*) AS n"
    ).filter("n > 1")
    members = lookup(
        keys,
        shared_keys.select("key", "pivot"),
        ["key"],
        largest=hashes.n_rows,
        hint="merge",
    )
    pivots = aggregate(members, ["hash_id"], "min(pivot) AS pivot")
    return Hashes(
        *materialize(hashes.rows.join(pivots.hint("merge"), "hash_id", "left")),
        hashes.form,
    )


def _find_cross_group_pairs(grouped: Hashes, tier: MaskTier, radius: int) -> DataFrame:
    """Return the id pairs that share a key but not a pivot. Keys are shuffled once, and only hot keys use a join."""
    keys, n_keys = generate_counted_keys(
        grouped, grouped.n_rows * len(tier.masks), [tier], keep=["pivot"]
    )
    is_cross_group = (
        f"{UNIQUE_PAIR_CONDITION} AND (probe.pivot = corpus.pivot) IS NOT TRUE"
    )
    hot_key_candidates = []
    if grouped.n_rows > BUCKET_ROWS and (
        salt_counts := hot_groups(keys, ["key"], BUCKET_ROWS)
    ):
        flagged_keys = with_salt_counts(keys, ["key"], pieces=salt_counts)
        hot_keys = CountedRows(
            materialize(flagged_keys.filter("pieces IS NOT NULL").drop("pieces")).rows,
            n_keys,
        )
        keys = flagged_keys.filter("pieces IS NULL")
        hot_key_candidates = [
            _find_candidate_pairs(
                grouped.form, hot_keys, hot_keys, radius, is_cross_group
            )
        ]
    keys = keys.select("key", "hash_id", "pivot").repartition(
        estimate_task_count(keys.sparkSession, n_keys, KEYS_PER_TASK), "key"
    )
    entry_expr = "struct(hash_id, pivot)"
    buckets = keys.selectExpr(
        f"{entry_expr} AS probe",
        f"collect_list({entry_expr}) OVER (PARTITION BY key) AS mates",
    )
    candidates = buckets.selectExpr("probe", "explode(mates) AS corpus").filter(
        is_cross_group
    )
    return union_all(
        [
            candidates.selectExpr(
                "probe.hash_id AS probe_hash_id", "corpus.hash_id AS hash_id"
            ),
            *hot_key_candidates,
        ]
    )


def _prefilter_candidates(
    hashes: Hashes, candidates: DataFrame, radius: int
) -> DataFrame:
    """Drop candidates whose four-word XOR folds are already too far apart, before joining them to the full rows."""
    folds = hashes.rows.selectExpr(
        "hash_id",
        f"{xor_fold_to_four_words('words', hashes.form.stored_size, 13)} AS folds",
    )
    pairs_df = candidates.repartition("probe_hash_id", "hash_id").distinct()
    pairs_df = pairs_df.join(
        folds.toDF("probe_hash_id", "probe_folds").hint("merge"), "probe_hash_id"
    )
    pairs_df = pairs_df.join(folds.hint("merge"), "hash_id")
    return pairs_df.filter(
        f"{hamming_distance('probe_folds', 'folds', 16)} <= {radius}"
    ).select("probe_hash_id", "hash_id")


def _find_pairs_by_group(hashes: Hashes, tier: MaskTier, radius: int) -> DataFrame:
    """Compute distances for the pairs that share a key, both within and across groups of near-duplicates.

    Near-duplicates share most of their keys. Within a group each pair is generated only once and is never shuffled.
    """
    grouped = _with_pivot(hashes, tier)
    members = grouped.rows.filter("pivot IS NOT NULL")
    probe_df = members.toDF(
        *(
            column if column == "pivot" else f"probe_{column}"
            for column in members.columns
        )
    )
    in_group_pairs = (
        fan_out(probe_df, members, ["pivot"])
        .filter("probe_hash_id < hash_id")
        .drop("pivot")
    )
    # Groups depend on how ids were assigned. Requiring a shared key keeps the result deterministic.
    in_group_pairs = in_group_pairs.filter(has_shared_key(hashes.form, tier))
    in_group_pairs = in_group_pairs.selectExpr(
        "*",
        f"{hamming_distance('probe_words', 'words', hashes.form.stored_size)} AS distance",
    )
    cross_group_pairs = _prefilter_candidates(
        hashes, _find_cross_group_pairs(grouped, tier, radius), radius
    )
    return _with_distance(hashes, hashes, cross_group_pairs).unionByName(in_group_pairs)


def pairs(hashes: Hashes, radius: int, recall: float = 1.0) -> DataFrame:
    """Return each unordered pair of distinct hashes within the radius once, with the same schema as ``within``.

    The hashes must be unrounded and come from ``Hashes.of``. With a recall below 1, a pair at the full radius is
    found with that probability and closer pairs with a higher one, which needs far fewer keys at large radii.
    """
    if (
        not hashes.form.narrow
        and len((tier := choose_self_join_tier(hashes, radius, recall)).masks)
        >= 2 * NUM_GROUPING_MASKS
    ):
        return _find_pairs_by_group(hashes, tier, radius).filter(
            f"distance <= {radius}"
        )
    keys = generate_self_join_keys(hashes, radius, recall)
    return join_on_keys(
        hashes, keys, hashes, keys, radius, UNIQUE_PAIR_CONDITION
    ).filter(f"distance <= {radius}")
