"""Exact nearest-neighbour search by cosine similarity, as a join of query blocks with vector blocks.

Within each block pair, products of int8-quantised tiles estimate every similarity with a guaranteed error bound.
Only pairs whose upper bound reaches a query's k-th best lower bound are rescored in double precision and pushed to
its top-k heap. The bounds ensure that no true neighbour is pruned.
"""

import heapq
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.operators.relational import aggregate, top_k_per_group
from pixeltwin.runtime import CountedRows, materialize, estimate_task_count

# Target number of vector components per block (32 MB in double precision).
BLOCK_COMPONENTS = 4 << 20
TILE_QUERIES, TILE_VECTORS = 256, 4096

_RESCORED_COMPONENTS = 1 << 20
# Tolerance for single-precision rounding in an estimate and its bounds.
_ROUNDING = 1e-5


class _QuantizedTile(NamedTuple):
    """Vectors and their int8 quantisation: each unit vector is ``scale * codes`` plus a residual of norm ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _iter_quantized_tiles(block: pa.Table, size: int) -> Iterator[_QuantizedTile]:
    for batch in block.combine_chunks().to_batches(size):
        vectors = (
            batch["vector"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(batch), -1)
        )
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
        ).astype(np.float32)
        yield _QuantizedTile(
            batch["id"].to_numpy(), vectors, norms, codes, scales, errors
        )


def _cosine_bounds(
    queries: _QuantizedTile, vectors: _QuantizedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return Cauchy-Schwarz lower and upper bounds on the pairwise cosine similarities of two tiles."""
    # BLAS has no integer matrix product, but floats represent these sums exactly.
    exact_dtype = (
        np.float32 if queries.codes.shape[1] * 127 * 127 < 1 << 24 else np.float64
    )
    estimates = queries.codes.astype(exact_dtype) @ vectors.codes.astype(exact_dtype).T
    estimates *= np.outer(queries.scales, vectors.scales)
    errors = np.outer(1 + queries.errors, 1 + vectors.errors) - np.float32(
        1 - _ROUNDING
    )
    return estimates - errors, estimates + errors


def _positions_within_runs(ascending: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal values."""
    return np.arange(len(ascending)) - np.searchsorted(ascending, ascending)


def _offer(
    queries: _QuantizedTile,
    vectors: _QuantizedTile,
    heaps: list[list[tuple[float, int]]],
    k: int,
) -> None:
    """Update each query's top-k heap of ``(score, ~id)`` with candidates from one tile of vectors."""
    lower, upper = _cosine_bounds(queries, vectors)
    not_self = queries.ids[:, None] != vectors.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(vectors.ids) > k:
        thresholds = np.maximum(
            thresholds,
            np.partition(np.where(not_self, lower, -np.inf), -k, axis=1)[:, -k],
        )
    rows, columns = np.nonzero((upper >= thresholds[:, None]) & not_self)

    scores = np.empty(len(rows))
    batch_size = max(1, _RESCORED_COMPONENTS // queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (
            queries.vectors[rows[batch]] * vectors.vectors[columns[batch]]
        ).sum(axis=1)
    scores /= queries.norms[rows] * vectors.norms[columns]

    ids = vectors.ids[columns]
    top_k = np.lexsort((ids, -scores, rows))[_positions_within_runs(rows) < k]
    for row, entry in zip(
        rows[top_k].tolist(), zip(scores[top_k].tolist(), (~ids[top_k]).tolist())
    ):
        (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
            heaps[row], entry
        )


def _limit_duplicate_vectors(block: pa.Table, max_copies: int) -> pa.Table:
    """Keep at most ``max_copies`` rows per distinct vector, preferring the smallest ids."""
    components = (
        block["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    _, group_ids = np.unique(
        components.view(f"V{components.nbytes // len(block)}"), return_inverse=True
    )
    order = np.lexsort((block["id"].to_numpy(), group_ids))
    return block.take(order[_positions_within_runs(group_ids[order]) < max_copies])


def _search_blocks(query_block: pa.Table, vector_block: pa.Table, k: int) -> pa.Table:
    results, vector_tiles = [], []
    if len(query_block) and len(vector_block):
        # Bounds cannot prune duplicates, but their scores tie, so only the first k besides the query can be selected.
        vector_tiles = list(
            _iter_quantized_tiles(
                _limit_duplicate_vectors(vector_block, k + 1), TILE_VECTORS
            )
        )
    for queries in (
        _iter_quantized_tiles(query_block, TILE_QUERIES) if vector_tiles else ()
    ):
        heaps = [[] for _ in queries.ids]
        for vectors in vector_tiles:
            _offer(queries, vectors, heaps, k)
        results += [
            (query, ~key, score)
            for query, heap in zip(queries.ids.tolist(), heaps)
            for score, key in heap
        ]
    result_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(results, result_type))


def _prepare_vectors(rows: DataFrame, id_col: str, vector_col: str) -> CountedRows:
    vectors = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    vectors = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return materialize(aggregate(vectors, ["id"], "min(vector) AS vector"))


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` neighbours by cosine similarity.

    Ties are broken by the smaller id. A query never matches its own id or a vector of a different dimension, and
    returns fewer than ``k`` rows if there are not enough candidates. Rows with a null id are dropped, as are vectors
    that are null, empty or zero or contain a null or non-finite component. Duplicate ids are resolved to their
    minimum vector. Blocks are hash-partitioned by id, so duplicate vectors cause no skew, and each block pair emits
    at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, n_queries = _prepare_vectors(queries, id_col, vector_col)
    corpus, n_vectors = _prepare_vectors(corpus, id_col, vector_col)
    rows_per_block = max(
        1, BLOCK_COMPONENTS // (corpus.selectExpr("max(size(vector))").first()[0] or 1)
    )
    n_query_blocks = max(1, ceil(n_queries / rows_per_block))
    n_vector_blocks = estimate_task_count(
        corpus.sparkSession, n_vectors, rows_per_block
    )
    n_tasks = estimate_task_count(
        corpus.sparkSession, n_query_blocks * n_vector_blocks, 1
    )

    def group_by_block_pair(
        rows: DataFrame, query_block_expr: str, vector_block_expr: str
    ):
        keyed_df = rows.selectExpr(
            "*",
            f"{query_block_expr} AS query_block",
            f"{vector_block_expr} AS vector_block",
        )
        block_pair_expr = f"query_block * {n_vector_blocks} + vector_block AS meeting"
        keyed_df = keyed_df.selectExpr(
            "id", "vector", block_pair_expr, "size(vector) AS length"
        )
        return keyed_df.repartition(n_tasks, "meeting", "length").groupBy(
            "meeting", "length"
        )

    query_blocks = group_by_block_pair(
        queries,
        f"pmod(xxhash64(id), {n_query_blocks})",
        f"explode(sequence(1L, {n_vector_blocks}))",
    )
    vector_blocks = group_by_block_pair(
        corpus,
        f"explode(sequence(0L, {n_query_blocks - 1}))",
        f"pmod(xxhash64(id), {n_vector_blocks}) + 1",
    )
    candidates_df = query_blocks.cogroup(vector_blocks).applyInArrow(
        lambda left, right: _search_blocks(left, right, k),
        "query_id long, vec_id long, score double",
    )
    ranked_df = top_k_per_group(
        candidates_df, ["query_id"], ["score DESC", "vec_id"], k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
