"""Nearest-neighbour search and similarity self-join over rows of ``(id, embedding)``.

The vector space is partitioned into cells around k-means centroids. Each corpus vector is assigned to the cell of
its nearest centroid, and probes are routed to the cells that may contain a match. Both sides are shuffled by cell
into tiles of bounded size and compared with a matrix product. Each tile emits only the matching pairs.

In high dimensions a probe may have to search nearly every cell. An exact search then replicates far fewer vectors
by scanning the whole corpus once per large block of probes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from pixeltwin.functions.vectors import (
    DISTANCE_STEP,
    matrix_to_list_array,
    as_matrix,
    iter_cell_boundary_distances,
    find_close_pairs,
    first_k_duplicate_indices,
    merge_top_k_distances,
    nearest_centroid,
    rough_distances,
)
from pixeltwin.operators.cells import EMPTY_CELL_CENTROIDS, fit_cell_centroids
from pixeltwin.operators.points import Points
from pixeltwin.operators.pruning import pruned
from pixeltwin.operators.relational import aggregate, top_k_per_group, union_all
from pixeltwin.operators.skew import (
    SaltCounts,
    hot_groups,
    lookup,
    may_have_hot_keys,
    salt_hot_keys,
)
from pixeltwin.runtime import (
    CountedRows,
    run_in_parallel,
    materialize,
    estimate_task_count,
)

# Probe or corpus rows per tile. Larger cells are salted into a grid of tiles.
TILE_ROWS = 8_192

# Target corpus rows per cell for exact search. Smaller cells prune better, but each probe searches more of them.
CELL_ROWS = 4_096

# Comparing a row with this many probes costs about as much as processing it in a cell-based search.
SCANNED_PROBES = 32_768

# Probes held in memory and corpus rows streamed per task when there are too many probes to broadcast.
BLOCK_PROBES = 32_768
BLOCK_VECTORS = 131_072

# Number of probes sampled to estimate how well cells prune.
TRIAL_VISITORS = 128

# Up to this many (probe, cell) pairs are searched in one pass, without first taking a bound from the nearest cell.
FEW_VISITS = 100_000

# A row is replicated for every cell it is routed to. A task emits the replicas in batches of about this size.
ROUTED_BYTES = 2 << 20

_SEED = 7

# For one input batch: pairs of row indices and the cell that each of those rows is routed to.
CellAssignments = Iterable[tuple[np.ndarray, np.ndarray]]
CellRouter = Callable[[pa.RecordBatch, np.ndarray], CellAssignments]


def _route_to_cells(rows: DataFrame, router: CellRouter) -> DataFrame:
    """Replicate each row once for every ``cell`` that the router assigns it to."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(1, len(batch) * ROUTED_BYTES // max(batch.nbytes, 1))
            for row_indices, cells in router(batch, as_matrix(batch["embedding"])):
                for start in range(0, len(row_indices), chunk_size):
                    chunk = slice(start, start + chunk_size)
                    yield batch.take(row_indices[chunk]).append_column(
                        "cell", pa.array(cells[chunk], pa.int32())
                    )

    return rows.mapInArrow(
        route_batches, StructType([*rows.schema, StructField("cell", IntegerType())])
    )


def assign_nearest_cell(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cell``, the index of the nearest centroid."""
    if len(centres) <= 1:
        return rows.selectExpr("*", "0 AS cell")
    return _route_to_cells(
        rows,
        lambda _, points: [(np.arange(len(points)), nearest_centroid(points, centres))],
    )


def _find_matches_within_bounds(
    probes: np.ndarray,
    bounds: np.ndarray,
    corpus: pa.Table | pa.RecordBatch,
    k: int | None,
) -> tuple:
    """Return probe indices, corpus ids and distances within the bounds, limited to the top k by distance and id if set."""
    corpus = corpus.sort_by("id")
    candidates = as_matrix(corpus["embedding"])
    candidate_indices = (
        np.arange(len(corpus))
        if k is None
        else first_k_duplicate_indices(candidates, k)
    )
    i, j, distances = find_close_pairs(probes, candidates[candidate_indices], bounds, k)
    return i, corpus["id"].take(candidate_indices[j]), distances


def _pair_schema(probe_id: DataType, match_id: DataType) -> StructType:
    return (
        StructType()
        .add("probe_id", probe_id)
        .add("match_id", match_id)
        .add("distance", "double")
    )


def _compare_within_cells(
    probes: CountedRows, corpus: CountedRows, k: int | None
) -> DataFrame:
    """Return ``(probe_id, match_id, distance)`` for same-cell probe and corpus rows within the probe's ``bound``.

    If k is set, keep each probe's k nearest matches per tile. The row counts are upper bounds on the size of a cell.
    """

    def compare_tile(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        i = np.zeros(0, np.int64)
        match_ids = candidates["id"][:0]
        distances = np.zeros(0)
        if len(probes) and len(candidates):
            i, match_ids, distances = _find_matches_within_bounds(
                as_matrix(probes["embedding"]),
                probes["bound"].to_numpy(),
                candidates,
                k,
            )
        return pa.table(
            {
                "probe_id": probes["id"].take(i),
                "match_id": match_ids,
                "distance": distances,
            }
        )

    def get_salt_counts(side: CountedRows) -> SaltCounts:
        return (
            hot_groups(side.rows, ["cell"], TILE_ROWS)
            if side.n_rows > TILE_ROWS
            else {}
        )

    spark = probes.rows.sparkSession
    salt_counts = run_in_parallel(
        spark, partial(get_salt_counts, probes), partial(get_salt_counts, corpus)
    )
    *sides, join_keys = salt_hot_keys(probes.rows, corpus.rows, ["cell"], *salt_counts)
    # Tiles are cheap to shuffle but CPU-heavy to compare, so partitions must not be coalesced by byte size.
    n_tasks = estimate_task_count(spark, probes.n_rows + corpus.n_rows, 4 * TILE_ROWS)
    left, right = (
        side.toDF(*side.columns).repartition(n_tasks, *join_keys).groupBy(*join_keys)
        for side in sides
    )
    return left.cogroup(right).applyInArrow(
        compare_tile, _pair_schema(*(side.schema["id"].dataType for side in sides))
    )


def _top_k_per_probe(matches_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches_df, ["probe_id"], ["distance", "match_id"], k)


def _with_distance_bound(probes: DataFrame, limit: float) -> DataFrame:
    return probes.selectExpr("id", "embedding", f"double('{limit}') AS bound")


def search_cells(
    probes: Points,
    corpus: Points,
    centres: np.ndarray,
    k: int,
    limit: float = inf,
    visits: int | None = None,
) -> DataFrame:
    """Return ``(probe_id, match_id, distance, rank)`` for each probe's k nearest corpus rows within the limit.

    Each probe searches its own cell first. The k-th distance found there prunes every cell whose boundary
    is farther away, and only the remaining cells are searched, so the result is exact. Setting ``visits`` also
    restricts the search to that many nearest cells, which may miss neighbours. Ties are broken by the smaller id.
    """
    visits = min(visits or len(centres), len(centres))

    def find_matches(routed_df: DataFrame) -> DataFrame:
        candidates = corpus.counted
        if probes.n_rows * visits < len(centres):
            candidates = candidates._replace(
                rows=pruned(
                    candidates, CountedRows(routed_df, probes.n_rows * visits), "cell"
                )
            )
        return _compare_within_cells(
            CountedRows(routed_df, probes.n_rows), candidates, k
        )

    def select_cells(
        skip_own_cell: bool, batch: pa.RecordBatch, points: np.ndarray
    ) -> CellAssignments:
        radii = np.sqrt(batch["bound"].to_numpy() + DISTANCE_STEP)
        for (
            rows,
            own_cells,
            centroid_dists,
            boundary_dists,
        ) in iter_cell_boundary_distances(points, centres):
            cell_mask = boundary_dists <= radii[rows, None]
            cell_mask &= (
                centroid_dists
                <= np.partition(centroid_dists, visits - 1, axis=1)[:, visits - 1, None]
            )
            cell_mask[np.arange(len(own_cells)), own_cells] = not skip_own_cell
            row_indices, cells = np.nonzero(cell_mask)
            yield row_indices + rows.start, cells

    probes_df = _with_distance_bound(probes.rows, limit)
    if visits <= 1:
        return _top_k_per_probe(
            find_matches(assign_nearest_cell(probes_df, centres)), k
        )
    if probes.n_rows * visits <= FEW_VISITS:
        return _top_k_per_probe(
            find_matches(_route_to_cells(probes_df, partial(select_cells, False))), k
        )

    own_cell_matches_df = materialize(
        _top_k_per_probe(find_matches(assign_nearest_cell(probes_df, centres)), k)
    ).rows
    bounds_df = own_cell_matches_df.where(f"rank = {k}").selectExpr(
        "probe_id AS id", "distance"
    )
    probes_df = probes_df.join(bounds_df, "id", "left").selectExpr(
        "id", "embedding", "least(distance, bound) AS bound"
    )
    probes_df = probes_df.repartition(
        estimate_task_count(probes_df.sparkSession, probes.n_rows, TILE_ROWS)
    )
    other_cell_matches_df = find_matches(
        _route_to_cells(probes_df, partial(select_cells, True))
    )
    return _top_k_per_probe(
        own_cell_matches_df.drop("rank").union(other_cell_matches_df).distinct(), k
    )


def _iter_top_k_candidates(
    ids: pa.Array,
    probes: np.ndarray,
    batches: Iterable[pa.RecordBatch],
    k: int,
    limit: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs within each probe's distance bound, tightening the bound after every corpus batch."""
    top_k_distances = np.full((len(ids), k), float(limit))
    for batch in filter(len, batches) if len(ids) else ():
        i, match_ids, distances = _find_matches_within_bounds(
            probes, top_k_distances[:, -1], batch, k
        )
        top_k_distances = merge_top_k_distances(top_k_distances, i, distances)
        yield pa.record_batch(
            {"probe_id": ids.take(i), "match_id": match_ids, "distance": distances}
        )


def _broadcast_scan(
    probes: pa.Table, corpus_df: DataFrame, k: int, limit: float
) -> DataFrame:
    """Search by broadcasting a small probe set, so that the corpus is read once and never shuffled."""
    id_type = from_arrow_type(probes["id"].type)
    ids = probes["id"].combine_chunks()
    broadcast_probes = corpus_df.sparkSession.sparkContext.broadcast(
        as_matrix(probes["embedding"])
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_top_k_candidates(ids, broadcast_probes.value, batches, k, limit)

    schema = _pair_schema(id_type, corpus_df.schema["id"].dataType)
    return _top_k_per_probe(
        corpus_df.select("id", "embedding").mapInArrow(scan, schema), k
    )


def _scan_blocks(
    probes: DataFrame,
    corpus_df: DataFrame,
    k: int,
    limit: float,
    height: int,
    width: int,
) -> DataFrame:
    """Run a block nested-loop search over ``height`` probe blocks and ``width`` corpus blocks, one task per pair.

    Probes sort first within each partition, so a task holds only its probes and one corpus batch at a time.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_buffer = []
        for batch in batches:
            probe_buffer.append(batch.filter(batch["is_probe"]))
            if len(corpus_batch := batch.filter(pc.invert(batch["is_probe"]))):
                probe_buffer = pa.Table.from_batches(probe_buffer)
                ids = probe_buffer["probe_id"].combine_chunks()
                points = as_matrix(probe_buffer["embedding"])
                yield from _iter_top_k_candidates(
                    ids, points, chain([corpus_batch], batches), k, limit
                )

    def replicate_to_tiles(
        rows: DataFrame, n_blocks: int, tiles_sql: str, *columns: str
    ) -> DataFrame:
        bucketed_df = rows.selectExpr(
            "*", f"int(pmod(xxhash64(id, embedding), {n_blocks})) AS block"
        )
        return bucketed_df.selectExpr(
            *columns, "embedding", f"explode({tiles_sql}) AS tile"
        )

    probe_tiles_sql = f"sequence(block * {width}, block * {width} + {width - 1})"
    corpus_tiles_sql = f"sequence(block, {height * width - 1}, {width})"
    probe_tiles_df = replicate_to_tiles(
        probes, height, probe_tiles_sql, "id AS probe_id", "true AS is_probe"
    )
    corpus_tiles_df = replicate_to_tiles(
        corpus_df, width, corpus_tiles_sql, "id", "false AS is_probe"
    )
    tiles_df = union_all([probe_tiles_df, corpus_tiles_df]).repartitionById(
        height * width, "tile"
    )
    schema = _pair_schema(probes.schema["id"].dataType, corpus_df.schema["id"].dataType)
    return _top_k_per_probe(
        tiles_df.sortWithinPartitions("is_probe", ascending=False).mapInArrow(
            scan, schema
        ),
        k,
    )


def _estimate_cells_per_probe(
    probes: Points, corpus: Points, centres: np.ndarray, k: int, limit: float
) -> float:
    """Estimate the mean number of cells within a probe's k-th neighbour distance, from an exact scan for a sample."""
    if len(centres) <= 1 or not len(points := probes.sample(TRIAL_VISITORS, _SEED)):
        return 1
    sample_table = pa.table(
        {"id": np.arange(len(points)), "embedding": matrix_to_list_array(points)}
    )
    kth_neighbours = (
        _broadcast_scan(sample_table, corpus.rows, k, limit)
        .where(f"rank = {k}")
        .toArrow()
    )
    bounds = np.full(len(points), float(limit))
    bounds[kth_neighbours["probe_id"].to_numpy()] = kth_neighbours[
        "distance"
    ].to_numpy()
    radii = np.sqrt(bounds + DISTANCE_STEP)[:, None]
    return sum(
        (boundary_dists <= radii[rows]).sum()
        for rows, *_, boundary_dists in iter_cell_boundary_distances(points, centres)
    ) / len(points)


def _search_large_probe_set(
    probes: Points, corpus: Points, k: int, limit: float
) -> DataFrame:
    """Use a block scan or cell search, whichever shuffles fewer vectors, for a probe set too large to broadcast."""
    centres = fit_cell_centroids(corpus, ceil(corpus.n_rows / CELL_ROWS), _SEED)
    n_routed_probes = probes.n_rows * _estimate_cells_per_probe(
        probes, corpus, centres, k, limit
    )
    # Corpus rows are shuffled once for their cell's own probes, and again for every tile of probes from other cells.
    cell_search_cost = n_routed_probes + corpus.n_rows * (
        1 + ceil((n_routed_probes - probes.n_rows) / max(len(centres), 1) / TILE_ROWS)
    )
    height = max(1, ceil(probes.n_rows / BLOCK_PROBES))
    width = ceil(
        estimate_task_count(
            corpus.rows.sparkSession, corpus.n_rows * height, BLOCK_VECTORS
        )
        / height
    )
    if probes.n_rows * width + corpus.n_rows * height < cell_search_cost:
        return _scan_blocks(probes.rows, corpus.rows, k, limit, height, width)
    indexed_corpus = Points.of(
        assign_nearest_cell(corpus.rows.select("id", "embedding"), centres)
    )
    return search_cells(probes, indexed_corpus, centres, k, limit)


def find_exact_neighbours(
    probes: Points, corpus: Points, k: int, limit: float = inf
) -> DataFrame:
    """Search an unindexed corpus exactly, deduplicating probes first. See ``search_cells`` for the output schema."""
    probe_rows = probes.rows.select("id", "embedding")
    if probes.n_rows <= SCANNED_PROBES:
        probe_rows = probe_rows.toArrow()
        _, first_indices, inverse = np.unique(
            as_matrix(probe_rows["embedding"]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        matches_df = _broadcast_scan(
            probe_rows.take(first_indices), corpus.rows, k, limit
        )
        canonical_ids = pa.table(
            {
                "id": probe_rows["id"],
                "probe_id": probe_rows["id"].take(first_indices[inverse]),
            }
        )
        result_df = matches_df.join(
            corpus.rows.sparkSession.createDataFrame(canonical_ids).hint("broadcast"),
            "probe_id",
        )
    else:
        distinct_probes = Points.of(
            aggregate(probe_rows, ["embedding"], "min(id) AS id")
        )
        canonical_ids = lookup(
            probe_rows,
            distinct_probes.rows.toDF("embedding", "probe_id"),
            ["embedding"],
            largest=probes.n_rows,
        )
        canonical_ids = materialize(canonical_ids.drop("embedding")).rows
        matches_df = _search_large_probe_set(distinct_probes, corpus, k, limit)
        result_df = lookup(
            canonical_ids, matches_df, ["probe_id"], largest=probes.n_rows
        )
    return result_df.selectExpr("id AS probe_id", "match_id", "distance", "rank")


def with_match_columns(
    matches_df: DataFrame, probes: Points, corpus: Points, *columns: str
) -> DataFrame:
    """Add columns of each matched corpus row. The join may be skewed, as one row can match very many probes."""
    if may_have_hot_keys(matches_df, probes.n_rows):
        matches_df = materialize(matches_df).rows
    return lookup(
        matches_df,
        corpus.rows.selectExpr("id AS match_id", *columns),
        ["match_id"],
        largest=probes.n_rows,
    )


def precision_at_k_by_category(probes: Points, corpus: Points, k: int) -> DataFrame:
    """Return, per probe ``category``, how many labelled rows among the k nearest neighbours share that category."""
    matches_df = find_exact_neighbours(probes, corpus, k).join(
        probes.rows.selectExpr("id AS probe_id", "category"), "probe_id"
    )
    counts_df = aggregate(
        with_match_columns(matches_df, probes, corpus, "category AS match_category"),
        ["category"],
        "count_if(rank = 1) AS n_probes",
        "count(match_category) AS n_judged",
        "count_if(match_category = category) AS n_same",
    )
    return counts_df.selectExpr("*", "try_divide(n_same, n_judged) AS share_same")


def fit_ivf_centroids(corpus: Points) -> np.ndarray:
    """Fit about sqrt(n) centroids for approximate search over a corpus of n rows."""
    return fit_cell_centroids(corpus, ceil(sqrt(corpus.n_rows)), _SEED)


def estimate_nprobe(
    corpus_df: DataFrame,
    centres: np.ndarray,
    sample_probes: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many nearest cells to search to reach the target recall, from an exact scan for sample probes."""
    if len(centres) <= 1 or not len(sample_probes):
        return max(len(centres), 1)

    sample_table = pa.table(
        {
            "id": np.arange(len(sample_probes)),
            "embedding": matrix_to_list_array(sample_probes),
        }
    )
    matches = _broadcast_scan(
        sample_table, corpus_df.selectExpr("cell AS id", "embedding"), k, inf
    ).toArrow()
    centroid_dists = np.vstack(
        [distances for _, distances in rough_distances(sample_probes, centres)]
    )
    cell_ranks = centroid_dists.argsort(axis=1).argsort(axis=1)[
        matches["probe_id"].to_numpy(), matches["match_id"].to_numpy()
    ]
    return int(np.quantile(cell_ranks, recall, method="higher")) + 1


def _estimate_boundary_margin(
    points: Points, centres: np.ndarray, limit: float, recall: float
) -> float:
    """Return the maximum distance from a cell's boundary at which a point is still routed to that cell.

    If two near points lie in different cells, one is within half their distance of the boundary, so that margin
    gives full recall. In high dimensions pairs rarely cross a boundary perpendicularly, so a smaller margin is
    estimated from the true pairs of a sample. Falls back to the exact margin if the sample has too few pairs.
    """
    exact_margin = sqrt(limit + DISTANCE_STEP) / 2
    n_bins = 100
    if recall >= 1 or len(centres) < 16:
        return exact_margin
    sample = points.sample(2_000, _SEED + 1)
    sample_cells = nearest_centroid(sample, centres)

    def compute_margin_histogram(batch: np.ndarray) -> np.ndarray:
        i, j, _ = find_close_pairs(sample, batch, np.full(len(sample), limit))
        is_distinct = (sample[i] != batch[j]).any(axis=1)
        left = sample[i[is_distinct]]
        right = batch[j[is_distinct]]
        left_centres = centres[sample_cells[i[is_distinct]]]
        right_centres = centres[nearest_centroid(right, centres)]
        normals = right_centres - left_centres
        midpoints = (right_centres + left_centres) / 2
        projections = [
            np.abs(np.einsum("ij,ij->i", side - midpoints, normals))
            for side in (left, right)
        ]
        margins = np.minimum(*projections) / np.maximum(
            np.linalg.norm(normals, axis=1), 1e-300
        )
        return np.bincount(
            np.minimum(np.ceil(margins / exact_margin * n_bins), n_bins).astype(int),
            minlength=n_bins + 1,
        )

    cumulative_counts = np.cumsum(points.total(compute_margin_histogram))
    if cumulative_counts[-1] * (1 - recall) < 5:
        return exact_margin
    return (
        exact_margin
        * max(
            1, int(np.searchsorted(cumulative_counts, recall * cumulative_counts[-1]))
        )
        / n_bins
    )


def near_pairs(vectors: DataFrame, limit: float, recall: float = 1.0) -> DataFrame:
    """Return ``(id_a, id_b, distance)`` for distinct embeddings within the limit, targeting the given recall.

    Identical embeddings are deduplicated, keeping the smallest id.
    """
    points = Points.of(aggregate(vectors, ["embedding"], "min(id) AS id"))
    centres = (
        fit_cell_centroids(points, ceil(points.n_rows / CELL_ROWS), _SEED)
        if points.n_rows > CELL_ROWS
        else EMPTY_CELL_CENTROIDS
    )
    margin = _estimate_boundary_margin(points, centres, limit, recall)

    def select_cells_within_margin(
        _: pa.RecordBatch, batch: np.ndarray
    ) -> CellAssignments:
        for rows, *_, boundary_dists in iter_cell_boundary_distances(batch, centres):
            row_indices, cells = np.nonzero(boundary_dists <= margin)
            yield row_indices + rows.start, cells

    probes_df = _with_distance_bound(points.rows, limit)
    probes_df = (
        _route_to_cells(probes_df, select_cells_within_margin)
        if len(centres) > 1
        else assign_nearest_cell(probes_df, centres)
    )
    corpus = CountedRows(assign_nearest_cell(points.rows, centres), points.n_rows)
    matches_df = _compare_within_cells(
        CountedRows(probes_df, points.n_rows), corpus, None
    ).where("probe_id != match_id")
    ordered_id_exprs = (
        "least(probe_id, match_id) AS id_a",
        "greatest(probe_id, match_id) AS id_b",
    )
    return matches_df.selectExpr(*ordered_id_exprs, "distance").distinct()
