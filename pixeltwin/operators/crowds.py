"""Top-k nearest-neighbor search under hot join keys, without materializing all near-duplicate pairs.

A key shared by many probes may also be shared by many corpus hashes, and nearly all of those pairs match. The keys
that such probes have in common are excluded from the equi-join. Their hashes are instead compared in tiles of
bounded size, and each tile emits only the top k matches per probe.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixeltwin.operators.hash_keys import Hashes
from pixeltwin.operators.pruning import pruned
from pixeltwin.operators.relational import aggregate
from pixeltwin.operators.skew import hot_groups, salt_hot_keys
from pixeltwin.runtime import CountedRows, materialize, estimate_task_count

# A key is hot if more than this many probes share it. This bounds the join fan-out per corpus hash on any other key.
CROWD_PROBES = 128

# Probes or corpus hashes per tile, and the number of pairwise distances a task computes per batch.
TILE_HASHES = 16_384
_PAIRS_AT_ONCE = 1 << 16

# Maximum number of hot keys to broadcast.
BROADCAST_CROWD_KEYS = 1_000_000


class TopKSpec(NamedTuple):
    """Keep the top ``k`` matches per probe and value of the corpus column ``per``, ranked by distance then ``order``."""

    k: int = 1
    order: str = "hash_hex"
    per: str | None = None


def _find_hot_probe_keys(probe_keys: DataFrame, threshold: int) -> CountedRows:
    keys, n_keys = materialize(
        aggregate(probe_keys, ["key"], "count(*) AS n").filter(f"n > {threshold}")
    )
    return CountedRows(
        keys.hint("broadcast" if n_keys <= BROADCAST_CROWD_KEYS else "merge"), n_keys
    )


def _words(table: pa.Table) -> np.ndarray:
    return np.array([field.to_numpy() for field in table["words"].flatten()]).view(
        np.uint64
    )


def _nearest_within_radius(
    ours: np.ndarray, reach: np.ndarray, theirs: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield index pairs matching each of ``ours`` to its k nearest ``theirs`` within ``reach``. Lower indices win ties."""
    n_corpus = theirs.shape[1]
    for start in range(0, len(reach), batch_size := ceil(_PAIRS_AT_ONCE / n_corpus)):
        distances = np.zeros(
            (len(reach[start : start + batch_size]), n_corpus), np.int16
        )
        for probe_word, corpus_word in zip(ours[:, start : start + batch_size], theirs):
            distances += np.bitwise_count(probe_word[:, None] ^ corpus_word)
        top_k = np.partition(
            distances * np.int64(n_corpus) + np.arange(n_corpus),
            min(k, n_corpus) - 1,
            axis=1,
        )[:, :k]
        rows, columns = np.nonzero(
            top_k // n_corpus <= reach[start : start + batch_size, None]
        )
        yield np.array([start + rows, top_k[rows, columns] % n_corpus])


def _top_k_in_tile(k: int, probes: pa.Table, corpus: pa.Table) -> pa.Table:
    probes, corpus = probes.sort_by("key"), corpus.sort_by(
        [("contest", "ascending"), ("tie", "ascending")]
    )
    probe_words = _words(probes)
    corpus_words = _words(corpus)
    keys = probes["key"].to_numpy()
    radii = probes["reach"].to_numpy()
    matches = [np.zeros((2, 0), np.int64)]
    for group_start, group_end in pairwise(
        [*np.unique(corpus["contest"].to_numpy(), return_index=True)[1], len(corpus)]
    ):
        start, end = (
            np.searchsorted(keys, corpus["key"][group_start].as_py(), side)
            for side in ("left", "right")
        )
        nearest = _nearest_within_radius(
            probe_words[:, start:end],
            radii[start:end],
            corpus_words[:, group_start:group_end],
            k,
        )
        matches += [indices + [[start], [group_start]] for indices in nearest]
    probe_idx, corpus_idx = np.hstack(matches)
    return pa.table(
        {
            "probe_hash_id": probes["hash_id"].take(probe_idx),
            "hash_id": corpus["hash_id"].take(corpus_idx),
        }
    )


def _search_hot_key_tiles(
    probes: CountedRows, corpus: CountedRows, k: int
) -> DataFrame:
    """Find the top k matches in each tile. Hot keys get dedicated tiles; less frequent keys are hashed into shared ones."""
    n_bins = estimate_task_count(
        probes.rows.sparkSession, probes.n_rows + corpus.n_rows, TILE_HASHES
    )
    bin_expr = f"if(n > {CROWD_PROBES}, key, pmod(key, {n_bins})) AS bin"
    sides = [side.rows.selectExpr("*", bin_expr) for side in (probes, corpus)]
    is_large = max(probes.n_rows, corpus.n_rows) > TILE_HASHES
    n_salts = [
        hot_groups(side, ["bin"], TILE_HASHES) if is_large else {} for side in sides
    ]
    *sides, join_keys = salt_hot_keys(*sides, ["bin"], *n_salts)
    n_tiles = n_bins + sum(
        n_salts[0].get(key, 1) * n_salts[1].get(key, 1)
        for key in {*n_salts[0], *n_salts[1]}
    )
    n_tasks = estimate_task_count(probes.rows.sparkSession, n_tiles, 4)
    left, right = (
        side.toDF(*side.columns).repartition(n_tasks, *join_keys).groupBy(*join_keys)
        for side in sides
    )
    return left.cogroup(right).applyInArrow(
        partial(_top_k_in_tile, k), "probe_hash_id bigint, hash_id bigint"
    )


def resolve_hot_keys(
    probes: Hashes,
    probe_keys: CountedRows,
    corpus: Hashes,
    corpus_keys: CountedRows,
    reach: int | str,
    best: TopKSpec,
) -> tuple[list[DataFrame], CountedRows]:
    """Return ``(probe_hash_id, hash_id)`` DataFrames of the top matches under hot keys, and the remaining probe keys.

    ``reach`` is the search radius, or the name of the ``probe_keys`` column that holds it.
    """
    if min(probes.n_rows, corpus.n_rows) <= CROWD_PROBES:
        return [], probe_keys
    if not (hot_keys := _find_hot_probe_keys(probe_keys.rows, CROWD_PROBES)).n_rows:
        return [], probe_keys
    # Spark estimates a key table to be as small as its source hashes, and would broadcast it without a join hint.
    hot_probe_ids = (
        probe_keys.rows.join(hot_keys.rows, "key")
        .select("hash_id")
        .distinct()
        .hint("merge")
    )
    shared_keys = _find_hot_probe_keys(
        probe_keys.rows.join(hot_probe_ids, "hash_id"), 1
    )

    queries = probe_keys.rows.join(shared_keys.rows, "key").selectExpr(
        "key", "n", "hash_id", f"{reach} AS reach"
    )
    queries = queries.join(
        probes.rows.select("hash_id", "words").distinct().hint("merge"), "hash_id"
    )
    candidates = (
        pruned(corpus_keys, shared_keys, "key")
        .join(shared_keys.rows, "key")
        .select("key", "n", "hash_id")
        .distinct()
    )
    ranking_exprs = f"{best.order} AS tie", f"xxhash64(key, {best.per or 0}) AS contest"
    candidates = candidates.join(corpus.rows.hint("merge"), "hash_id")
    candidates = materialize(
        candidates.selectExpr("key", "n", "hash_id", "words", *ranking_exprs)
    )

    matches = []
    if best.k == 1 and not best.per:
        # An exact match is always the nearest, so probes that have one can skip the search.
        join_keys = ["hash_id", "words"]
        corpus_hashes = candidates.rows.select(*join_keys).distinct().hint("merge")
        matches.append(
            queries.join(corpus_hashes, join_keys).selectExpr(
                "hash_id AS probe_hash_id", "hash_id"
            )
        )
        queries = queries.join(corpus_hashes, join_keys, "left_anti")
    matches.append(_search_hot_key_tiles(materialize(queries), candidates, best.k))
    return matches, CountedRows(
        probe_keys.rows.join(shared_keys.rows, "key", "left_anti"), probe_keys.n_rows
    )
