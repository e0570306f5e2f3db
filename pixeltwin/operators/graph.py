"""Connected components and hop counts over an edge table ``(a, b)`` of bigint node ids."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixeltwin.operators.relational import aggregate, union_all
from pixeltwin.operators.skew import lookup
from pixeltwin.runtime import materialize, estimate_task_count

# Maximum number of edges from one graph or component assigned to a single task, at 16 bytes per edge.
TASK_EDGES = 1_000_000


def _index_edges(
    table: pa.Table, start: str, end: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, and both endpoints of each edge as indices into that array."""
    nodes, endpoints = np.unique(
        np.concatenate([table[start].to_numpy(), table[end].to_numpy()]),
        return_inverse=True,
    )
    return nodes, *np.split(endpoints, 2)


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Map each node to the root of its component within these edges: the node with the lowest random priority."""
    nodes, a, b = _index_edges(edges, "a", "b")
    priorities = np.empty(len(nodes), np.int64)
    priorities[a], priorities[b] = (
        edges["a_priority"].to_numpy(),
        edges["b_priority"].to_numpy(),
    )
    order = np.argsort(priorities)
    nodes, ranks = nodes[order], np.argsort(order)
    parent = np.arange(len(nodes))
    a = ranks[a]
    b = ranks[b]
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return pa.table({"node": nodes, "root": nodes[parent]})


def _find_local_roots(edges: DataFrame, n_bins: int, iteration: int) -> DataFrame:
    """Return one ``(node, root)`` row per bin containing the node. Binning by edge avoids skew from high-degree nodes."""
    priority_exprs = (
        f"xxhash64({endpoint}, {iteration}) AS {endpoint}_priority" for endpoint in "ab"
    )
    bins = edges.selectExpr(
        "a", "b", *priority_exprs, f"pmod(xxhash64(a, b, {iteration}), {n_bins}) AS bin"
    ).groupBy("bin")
    return bins.applyInArrow(_contract_edges, "node bigint, root bigint")


def connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge. The component id is one of its node ids.

    Each iteration hash-partitions the ``n_edges`` edges into bins, contracts each bin independently, and links the
    roots assigned to a node in different bins. Random priorities shrink any graph, including long chains, by a constant
    factor (Bögeholz, Brand and Todor, ICDE 2020), so each iteration needs fewer bins until only one remains.
    """
    merges = []
    n_bins = estimate_task_count(edges.sparkSession, n_edges, TASK_EDGES)
    while n_bins > 1:
        leader_expr = f"min_by(root, xxhash64(root, {len(merges)})) AS leader"
        leaders = aggregate(
            _find_local_roots(edges, n_bins, len(merges)),
            ["node"],
            leader_expr,
            "collect_set(root) AS roots",
        )
        merges.append(leaders := materialize(leaders))
        edges = (
            leaders.rows.selectExpr("leader AS a", "explode(roots) AS b")
            .filter("a != b")
            .distinct()
        )
        if n_edges > TASK_EDGES:
            edges, n_edges = materialize(edges)
        n_bins = ceil(n_edges / TASK_EDGES)

    labels = _find_local_roots(edges, 1, len(merges)).toDF("node", "component")
    for leaders, n_nodes in reversed(merges):
        labels = lookup(
            leaders.drop("roots"),
            labels.toDF("leader", "component"),
            ["leader"],
            "left",
            n_nodes,
        )
        labels = labels.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _breadth_first_search(arcs: pa.Table) -> pa.Table:
    """Compute hop counts for all components in a bin with a multi-source BFS from the sources of the ``open`` arcs."""
    nodes, source, target = _index_edges(arcs, "source", "target")
    frontier = np.unique(source[arcs["open"].to_numpy()])
    order = np.argsort(source)
    target = target[order]
    offsets = np.searchsorted(source[order], np.arange(len(nodes) + 1))
    hops, depth = np.full(len(nodes), -1, np.int32), 0
    while len(frontier):
        hops[frontier], depth = depth, depth + 1
        degrees = offsets[frontier + 1] - offsets[frontier]
        neighbors = target[
            np.repeat(offsets[frontier + 1] - np.cumsum(degrees), degrees)
            + np.arange(degrees.sum())
        ]
        frontier = np.unique(neighbors[hops[neighbors] < 0])
    return pa.table({"node": nodes[hops > 0], "hops": hops[hops > 0]})


def _finish_bfs_in_bins(arcs: DataFrame, n_arcs: int, depth: int) -> DataFrame:
    n_bins = estimate_task_count(arcs.sparkSession, n_arcs, TASK_EDGES / 2)
    bins = arcs.selectExpr(
        "source", "target", "open", f"pmod(xxhash64(root), {n_bins}) AS bin"
    ).groupBy("bin")
    return bins.applyInArrow(_breadth_first_search, "node bigint, hops int").selectExpr(
        "node", f"hops + {depth} AS hops"
    )


def compute_hop_counts(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return ``(node, hops)``, the shortest path length to ``root``, for every non-root node.

    Each edge must carry its component's ``root``. Components that fit in one task are searched locally in bins. Larger
    ones advance one BFS level per distributed iteration, dropping traversed edges until the remainder fits.
    """
    arcs = edges.selectExpr("root", "stack(2, a, b, b, a) AS (source, target)").filter(
        "target != root"
    )
    arcs = arcs.selectExpr("*", "source = root AS open")
    n_arcs = 2 * n_edges
    results, depth = [], 0
    while n_arcs > 2 * TASK_EDGES:
        arcs, n_arcs = materialize(arcs)
        component_sizes = aggregate(arcs, ["root"], "count(*) AS n")
        # Safe to collect: each of these components exceeds a task's capacity, so there are very few of them.
        large_roots = [
            row.root
            for row in component_sizes.filter(f"n > {2 * TASK_EDGES}").collect()
        ]
        if not large_roots:
            break
        is_large = f"root IN ({', '.join(f'{root}L' for root in large_roots)})"
        results.append(
            _finish_bfs_in_bins(arcs.filter(f"NOT {is_large}"), n_arcs, depth)
        )
        arcs, depth = arcs.filter(is_large), depth + 1
        reached = materialize(arcs.filter("open").select("target").distinct()).rows
        results.append(reached.selectExpr("target AS node", f"{depth} AS hops"))
        frontier = reached.selectExpr("target AS source", "true AS reached")
        arcs = lookup(
            lookup(arcs, reached, ["target"], "left_anti", n_arcs),
            frontier,
            ["source"],
            "left",
            n_arcs,
        )
        arcs = arcs.selectExpr(
            "root", "source", "target", "reached IS NOT NULL AS open"
        )
    return union_all([*results, _finish_bfs_in_bins(arcs, n_arcs, depth)])
