"""Exact searches of single-word and rounded hashes that count or rank hits without materializing them all.

These hashes have so few distinguishing bits that a probe's hit count grows with the corpus. They are therefore compared
in tiles of bounded size, using whichever strategy replicates fewer rows: either each probe block is paired with each
corpus block and keys are generated locally, or, if blocks would outnumber masks, hashes are shuffled by key. A pair is
counted only under its first shared key, and each tile emits only totals or top-k hits. Results identify hashes by the
``row_no`` from ``with_row_numbers``.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pixeltwin.functions.hashes import FULL_SIZE, word_count, word_fields
from pixeltwin.operators.crowds import TILE_HASHES
from pixeltwin.operators.hash_keys import (
    LOCAL_KEY_COST,
    Hashes,
    MaskTier,
    generate_counted_keys,
    choose_tile_tier,
)
from pixeltwin.operators.relational import aggregate, union_all
from pixeltwin.operators.skew import hot_groups, salt_hot_keys, with_salt_counts
from pixeltwin.runtime import run_in_parallel, materialize, estimate_task_count

# Keys that a Python worker holds in memory at once, and keys sorted per task.
BIN_KEYS = 50_000
SORTED_KEYS = 500_000

# Hashes per block on either side. A task processes its probes in batches of ``TILE_HASHES``.
BLOCK_HASHES = 262_144

_PAIRS_AT_ONCE = 1 << 16

# Multiplicative hashing constant: multiplying by this odd number mixes all bits of a word into its high bits.
_MIXER = np.uint64(0x9E3779B97F4A7C15)

# Parallel arrays of row indices into a probe table and a corpus table. Hits also include the distances.
Pairs = tuple[np.ndarray, np.ndarray]
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# Aggregates the hits between a probe table and a corpus table into a tile's output rows.
HitAggregator = Callable[[pa.Table, pa.Table, Iterator[Hits]], pa.Table]


def with_row_numbers(hashes: Hashes, order: str | None = None) -> Hashes:
    """Checkpoint hashes with a unique ``row_no``, which increases with the ``order`` column if one is given."""
    df = hashes.rows.orderBy(order) if order else hashes.rows
    return Hashes(
        *materialize(df.selectExpr("*", "monotonically_increasing_id() AS row_no")),
        hashes.form,
    )


def _trim_zero_words(hashes: Hashes, *extra_cols: str) -> Hashes:
    """Replace ``words`` with the ``span`` from the first to the last nonzero word, at most two words after rounding."""
    words = word_fields("words", hashes.form.stored_size)
    cases = [f"WHEN {word} != 0 THEN {index}" for index, word in enumerate(words)]
    first_nonzero, last_nonzero = (
        f"CASE {' '.join(ordered_cases)} ELSE 0 END"
        for ordered_cases in (cases, reversed(cases))
    )
    span_expr = f"slice(array({', '.join(words)}), first_word + 1, {last_nonzero} - first_word + 1) AS span"
    df = hashes.rows.selectExpr("*", f"{first_nonzero} AS first_word")
    return replace(
        hashes,
        rows=df.selectExpr("hash_id", "row_no", "first_word", span_expr, *extra_cols),
    )


def _words(table: pa.Table) -> np.ndarray:
    spans = table["span"].combine_chunks()
    row_indices = spans.value_parent_indices().to_numpy()
    word_indices = (
        table["first_word"].to_numpy()[row_indices]
        + np.arange(len(row_indices))
        - np.searchsorted(row_indices, row_indices)
    )
    words = np.zeros((len(table), word_count(FULL_SIZE)), np.int64)
    words[row_indices, word_indices] = spans.flatten().to_numpy()
    return words.view(np.uint64)


def _get_folds(table: pa.Table) -> np.ndarray:
    return table["hash_id"].to_numpy().view(np.uint64)


def _find_close_fold_pairs(
    probes: pa.Table, corpus: pa.Table, radius: int
) -> Iterator[Pairs]:
    """Yield bounded batches of pairs that share a key and have folds within the radius. Inputs must be sorted by key."""
    probe_folds = _get_folds(probes)
    corpus_folds = _get_folds(corpus)
    buffered = []
    n_buffered = 0
    keys = [table["key"].to_numpy() for table in (probes, corpus)]
    shared_keys = np.intersect1d(*keys)
    bounds = (
        np.searchsorted(table_keys, shared_keys, side).tolist()
        for table_keys in keys
        for side in ("left", "right")
    )
    for probe_start, probe_end, corpus_start, corpus_end in zip(*bounds):
        for batch_start in range(
            probe_start,
            probe_end,
            batch_size := ceil(_PAIRS_AT_ONCE / (corpus_end - corpus_start)),
        ):
            is_close = (
                np.bitwise_count(
                    probe_folds[
                        batch_start : min(batch_start + batch_size, probe_end), None
                    ]
                    ^ corpus_folds[corpus_start:corpus_end]
                )
                <= radius
            )
            i, j = np.divmod(np.flatnonzero(is_close), corpus_end - corpus_start)
            buffered.append((i + batch_start, j + corpus_start))
            if (n_buffered := n_buffered + len(i)) >= _PAIRS_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*buffered)))
                buffered, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffered)))


def _pairs_in_bin(
    probes: pa.Table, corpus: pa.Table, masks: np.ndarray, radius: int
) -> Iterator[Pairs]:
    """Yield the pairs from ``_find_close_fold_pairs``, excluding those that also match under an earlier mask."""
    probe_folds = _get_folds(probes)
    corpus_folds = _get_folds(corpus)
    probe_mask_nos = probes["mask_no"].to_numpy()
    for i, j in _find_close_fold_pairs(probes, corpus, radius):
        diff_bits = probe_folds[i] ^ corpus_folds[j]
        pair_mask_nos = probe_mask_nos[i]
        is_first_match = np.ones(len(i), bool)
        for mask_no, mask in enumerate(masks[: pair_mask_nos.max()]):
            is_first_match &= (diff_bits & mask != 0) | (pair_mask_nos <= mask_no)
        yield i[is_first_match], j[is_first_match]


def _find_close_pairs_for_mask(
    ours: np.ndarray, theirs: np.ndarray, mask: np.uint64, radius: int
) -> Iterator[Pairs]:
    """Yield bounded batches of fold pairs within the radius: all that match under the mask, plus bucket collisions."""
    probe_buckets, corpus_buckets = (
        ((folds & mask) * _MIXER >> 48).astype(np.uint16) for folds in (ours, theirs)
    )
    sort_order = np.argsort(corpus_buckets, kind="stable")
    bucket_sizes = np.bincount(corpus_buckets, minlength=1 << 16)
    theirs, pair_counts = theirs[sort_order], bucket_sizes[probe_buckets]
    pair_ends = np.cumsum(pair_counts)
    offsets = np.cumsum(bucket_sizes)[probe_buckets] - pair_ends
    for probe_indices in np.split(
        np.arange(len(ours)), np.flatnonzero(np.diff(pair_ends // _PAIRS_AT_ONCE)) + 1
    ):
        j = np.repeat(offsets[probe_indices], pair_counts[probe_indices])
        start = pair_ends[probe_indices[-1]] - len(j)
        j += np.arange(start, start + len(j))
        diff_bits = np.repeat(ours[probe_indices], pair_counts[probe_indices])
        diff_bits ^= theirs.take(j)
        close_indices = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        yield np.searchsorted(pair_ends, start + close_indices, "right"), sort_order[
            j[close_indices]
        ]


def _pairs_in_block(
    ours: np.ndarray, theirs: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[Pairs]:
    """Yield each pair of folds within the radius once, under its first matching mask."""
    for mask_no, mask in enumerate(masks):
        for i, j in _find_close_pairs_for_mask(ours, theirs, mask, radius):
            diff_bits = ours[i] ^ theirs[j]
            first_matches = np.flatnonzero(diff_bits & mask == 0)
            for start in range(0, mask_no, 16):
                first_matches = first_matches[
                    (
                        diff_bits[first_matches]
                        & masks[start : min(start + 16, mask_no), None]
                    ).all(axis=0)
                ]
            yield i[first_matches], j[first_matches]


def _filter_pairs_by_distance(
    ours: np.ndarray, theirs: np.ndarray, pairs: Iterator[Pairs], radius: int
) -> Iterator[Hits]:
    for i, j in pairs:
        distances = np.bitwise_count(ours[i] ^ theirs[j]).sum(axis=1, dtype=np.int64)
        is_hit = distances <= radius
        yield i[is_hit], j[is_hit], distances[is_hit]


def _search_bin(
    masks: np.ndarray,
    radius: int,
    summarize: HitAggregator,
    probes: pa.Table,
    corpus: pa.Table,
) -> pa.Table:
    if not len(probes) or not len(corpus):
        return summarize(probes, corpus, iter(()))
    probes = probes.sort_by("key")
    corpus = corpus.sort_by("key")
    pairs = _pairs_in_bin(probes, corpus, masks, radius)
    return summarize(
        probes,
        corpus,
        _filter_pairs_by_distance(_words(probes), _words(corpus), pairs, radius),
    )


def _search_by_keys(
    probes: Hashes,
    corpus: Hashes,
    radius: int,
    summarize: HitAggregator,
    schema: str,
    tier: MaskTier,
) -> DataFrame:
    """Search by shuffling every hash once per mask, salting hot keys to split them into tiles."""
    spark = probes.rows.sparkSession
    masks = np.array(tier.masks, np.uint64)
    n_keys = (probes.n_rows + corpus.n_rows) * len(tier.masks)

    def build_keys_and_salt_counts(hashes: Hashes) -> tuple[DataFrame, dict[int, int]]:
        keep_cols = ["mask_no", *hashes.rows.columns[1:]]
        keys = generate_counted_keys(
            hashes, hashes.n_rows * len(masks), [tier], keep=keep_cols
        ).rows
        return keys, (
            hot_groups(keys, ["key"], TILE_HASHES)
            if hashes.n_rows > TILE_HASHES
            else {}
        )

    sides, salt_counts = zip(
        *run_in_parallel(
            spark,
            partial(build_keys_and_salt_counts, probes),
            partial(build_keys_and_salt_counts, corpus),
        )
    )
    *sides, join_cols = salt_hot_keys(*sides, ["key"], *salt_counts)
    n_tasks = estimate_task_count(spark, n_keys, SORTED_KEYS)
    n_bins = (
        n_tasks * (SORTED_KEYS // BIN_KEYS)
        if n_keys > SORTED_KEYS
        else estimate_task_count(spark, n_keys, BIN_KEYS)
    )
    tile_key = f"xxhash64({', '.join(join_cols)})"
    select_exprs = (
        f"* EXCEPT ({', '.join(join_cols)})",
        f"{tile_key} AS key",
        f"pmod({tile_key}, {n_bins}) AS bin",
    )
    left, right = (
        side.selectExpr(*select_exprs).repartition(n_tasks, "bin") for side in sides
    )
    left, right = (side.toDF(*side.columns).groupBy("bin") for side in (left, right))
    return left.cogroup(right).applyInArrow(
        partial(_search_bin, masks, radius, summarize), schema
    )


def _assign_blocks(hashes: Hashes, n_blocks: int) -> DataFrame:
    """Add ``block``. A ``contest`` (ranking group) is split only if it is large, as each block emits its own top-k hits."""
    df = hashes.rows
    partition_expr = "xxhash64(row_no)"
    if "contest" in df.columns:
        partition_expr = "shiftright(contest, 1)"
        if hashes.n_rows > TILE_HASHES and (
            salt_counts := hot_groups(df, ["contest"], TILE_HASHES)
        ):
            df = with_salt_counts(df, ["contest"], pieces=salt_counts)
            partition_expr += " + pmod(xxhash64(row_no), coalesce(pieces, 1))"
    return df.selectExpr(
        *hashes.rows.columns, f"pmod({partition_expr}, {n_blocks}) AS block"
    )


def _search_by_blocks(
    probes: Hashes,
    corpus: Hashes,
    radius: int,
    summarize: HitAggregator,
    schema: str,
    height: int,
    width: int,
) -> DataFrame:
    """Search a grid of ``height`` probe blocks by ``width`` corpus blocks, with one task per pair of blocks."""
    batch_size = TILE_HASHES
    tile_shape = min(batch_size, ceil(probes.n_rows / height)), ceil(
        corpus.n_rows / width
    )
    masks = np.array(
        choose_tile_tier(corpus.form, radius, *tile_shape, LOCAL_KEY_COST).masks,
        np.uint64,
    )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        probe_table = tile.filter(tile["is_probe"])
        corpus_table = tile.filter(pc.invert(tile["is_probe"]))
        if not len(corpus_table):
            return
        corpus_words = _words(corpus_table)
        for probe_batch in (
            probe_table.slice(start, batch_size)
            for start in range(0, len(probe_table), batch_size)
        ):
            pairs = _pairs_in_block(
                _get_folds(probe_batch), _get_folds(corpus_table), masks, radius
            )
            yield from summarize(
                probe_batch,
                corpus_table,
                _filter_pairs_by_distance(
                    _words(probe_batch), corpus_words, pairs, radius
                ),
            ).to_batches(_PAIRS_AT_ONCE)

    def replicate_to_tiles(
        hashes: Hashes, n_blocks: int, is_probe: bool, tile_ids_expr: str
    ) -> DataFrame:
        replicated_df = _assign_blocks(hashes, n_blocks).selectExpr(
            "*", f"explode({tile_ids_expr}) AS tile"
        )
        return replicated_df.selectExpr(
            *hashes.rows.columns, f"{is_probe} AS is_probe", "int(tile) AS tile"
        )

    probe_df = replicate_to_tiles(
        probes,
        height,
        True,
        f"sequence(block * {width}, block * {width} + {width - 1})",
    )
    corpus_df = replicate_to_tiles(
        corpus, width, False, f"sequence(block, {height * width - 1}, {width})"
    )
    tiles_df = union_all([probe_df, corpus_df]).repartitionById(height * width, "tile")
    return tiles_df.groupBy("tile").applyInArrow(search_tile, schema)


def _search_in_tiles(
    probes: Hashes, corpus: Hashes, radius: int, summarize: HitAggregator, schema: str
) -> DataFrame:
    """Aggregate the hits of hashes from ``_trim_zero_words``, by blocks or by keys, whichever shuffles fewer rows."""
    if probes.form != corpus.form or not corpus.form.narrow:
        raise ValueError(
            f"cannot search {corpus.form} hashes in tiles with {probes.form} probes"
        )
    parallelism = probes.rows.sparkSession.sparkContext.defaultParallelism
    width = max(ceil(corpus.n_rows / BLOCK_HASHES), isqrt(parallelism))
    height = max(ceil(probes.n_rows / BLOCK_HASHES), parallelism // width, 1)
    tier = choose_tile_tier(corpus.form, radius, probes.n_rows, corpus.n_rows)
    if probes.n_rows * width + corpus.n_rows * height < (
        probes.n_rows + corpus.n_rows
    ) * len(tier.masks):
        return _search_by_blocks(
            probes, corpus, radius, summarize, schema, height, width
        )
    return _search_by_keys(probes, corpus, radius, summarize, schema, tier)


def _sum_tile_weights(
    probes: pa.Table, corpus: pa.Table, hits: Iterator[Hits]
) -> pa.Table:
    weights = corpus["weight"].to_numpy()
    totals = np.zeros(len(probes), np.int64)
    has_hits = np.zeros(len(probes), bool)
    for i, j, _ in hits:
        np.add.at(totals, i, weights[j])
        has_hits[i] = True
    return pa.table(
        {"probe_row_no": probes["row_no"].filter(has_hits), "weight": totals[has_hits]}
    )


def sum_hit_weights(
    probes: Hashes, corpus: Hashes, radius: int, weight: str
) -> DataFrame:
    """Return ``(probe_row_no, weight)`` for each probe with hits, summing the corpus expression ``weight`` over them."""
    trimmed_corpus = _trim_zero_words(corpus, f"bigint({weight}) AS weight")
    partial_sums = _search_in_tiles(
        _trim_zero_words(probes),
        trimmed_corpus,
        radius,
        _sum_tile_weights,
        "probe_row_no bigint, weight bigint",
    )
    return aggregate(partial_sums, ["probe_row_no"], "sum(weight) AS weight")


def _top_k_hits(
    k: int, hits: np.ndarray, group_ids: np.ndarray, tie_breakers: np.ndarray
) -> np.ndarray:
    """Keep the top k stacked hits per probe and group. The last two arguments hold a dense rank per corpus hash."""
    i, j, distances = hits
    group_keys = i * len(group_ids) + group_ids[j]
    sort_order = np.lexsort(
        (distances * len(tie_breakers) + tie_breakers[j], group_keys)
    )
    group_keys = group_keys[sort_order]
    positions = np.arange(len(sort_order))
    return hits[
        :,
        sort_order[
            positions
            - np.maximum.accumulate(positions * (group_keys != np.roll(group_keys, 1)))
            < k
        ],
    ]


def _top_k_in_tile(
    k: int, probes: pa.Table, corpus: pa.Table, hits: Iterator[Hits]
) -> pa.Table:
    dense_ranks = [
        np.unique(corpus[name].to_numpy(), return_inverse=True)[1]
        for name in ("contest", "row_no")
    ]
    buffered = [np.zeros((3, 0), np.int64)]
    n_new_hits = 0
    for batch in hits:
        buffered.append(np.array(batch))
        if (n_new_hits := n_new_hits + len(batch[0])) >= max(
            _PAIRS_AT_ONCE, 2 * buffered[0].shape[1]
        ):
            buffered = [_top_k_hits(k, np.hstack(buffered), *dense_ranks)]
            n_new_hits = 0
    i, j, distances = _top_k_hits(k, np.hstack(buffered), *dense_ranks)
    columns = {name: corpus[name].take(j) for name in ("row_no", "contest", "weight")}
    return pa.table(
        {
            "probe_row_no": probes["row_no"].take(i),
            **columns,
            "distance": np.int32(distances),
        }
    )


def find_top_k_candidates(
    probes: Hashes, corpus: Hashes, radius: int, k: int, group_col: str, weight: str
) -> DataFrame:
    """Return distinct hits that include each probe's top k by distance and ``row_no``, per corpus ``group_col`` value.

    The schema is ``(probe_row_no, row_no, contest, weight, distance)``, where ``contest`` is a hash of that value.
    """
    trimmed_corpus = _trim_zero_words(
        corpus, f"xxhash64({group_col}) AS contest", f"bigint({weight}) AS weight"
    )
    schema = "probe_row_no bigint, row_no bigint, contest bigint, weight bigint, distance int"
    return _search_in_tiles(
        _trim_zero_words(probes),
        trimmed_corpus,
        radius,
        partial(_top_k_in_tile, k),
        schema,
    )
