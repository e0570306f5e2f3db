"""Cluster near-duplicate documents as connected components under weighted Jaccard similarity.

LSH banding of weighted MinHash signatures puts similar texts into shared buckets. Buckets are never expanded into
all pairs:

1. Each member is verified against the bucket's pivot (its most central member), which resolves large groups of
   near duplicates.
2. Members of buckets that still span several components go through an exact prefix-filter join (Xiao et al., WWW
   2008). It discards texts that only share boilerplate, and finds every edge that the first step could have missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixeltwin.llm.arrays import to_list_array, flatten_lists, lengths_to_offsets
from pixeltwin.llm.shingles import (
    WeightedMinHashSampler,
    lsh_band_keys,
    inverse_document_frequencies,
    tf_idf,
    weighted_jaccard,
)
from pixeltwin.llm.sieve import BloomFilter, apply_dedup_decisions
from pixeltwin.llm.texts import iter_chunks, select_id_and_text, sanitize_text
from pixeltwin.operators.graph import connected_components
from pixeltwin.operators.relational import aggregate
from pixeltwin.operators.skew import hot_groups, lookup, salt_hot_keys
from pixeltwin.runtime import CountedRows, materialize

# Approximate rows per task for a salted hot key: members verified against one pivot, or prefix entries per join side.
TILE_MEMBERS = 2_000

_VECTOR = "shingles", "weights"


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _compute_signatures(
    idf: Broadcast,
    shingle_words: int,
    n_bands: int,
    band_size: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sampler = None
    for chunk in iter_chunks(batches):
        sampler = sampler or WeightedMinHashSampler(n_bands * band_size, seed)
        samples = np.stack(
            [
                sampler.sample(*vector)
                for vector in tf_idf(chunk["text"], shingle_words, idf.value)
            ]
        )
        keys = to_list_array(
            lsh_band_keys(samples, n_bands).ravel(), np.arange(len(chunk) + 1) * n_bands
        )
        yield chunk.select(["doc_id", "digest"]).append_column("keys", keys)


def _vectorise(
    idf: Broadcast, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, weights = zip(*tf_idf(chunk["text"], shingle_words, idf.value))
        offsets = lengths_to_offsets(list(map(len, shingles)))
        columns = to_list_array(np.concatenate(shingles), offsets), to_list_array(
            np.concatenate(weights), offsets
        )
        yield pa.record_batch([chunk["node"], *columns], ["node", *_VECTOR])


def _filter_similar_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns = (
            flatten_lists(batch[f"{side}_{name}"]) for side in "ab" for name in _VECTOR
        )
        vectors = (
            np.split(values.to_numpy(), offsets[1:-1]) for values, offsets in columns
        )
        yield batch.select(["a", "b"]).filter(
            np.fromiter(map(weighted_jaccard, *vectors), float) >= threshold
        )


def _verified(pairs: DataFrame, vectors: DataFrame, threshold: float) -> CountedRows:
    """Return the distinct pairs ``(a, b)`` that meet the similarity threshold. Column ``a`` may be heavily skewed."""
    pairs, n_pairs = materialize(pairs.distinct())
    if not n_pairs:
        return CountedRows(pairs, 0)
    a_vectors, b_vectors = (
        vectors.toDF(side, *(f"{side}_{name}" for name in _VECTOR)) for side in "ab"
    )
    pairs, a_vectors, join_keys = salt_hot_keys(
        pairs, a_vectors, ["a"], hot_groups(pairs, ["a"], TILE_MEMBERS), {}
    )
    joined = pairs.join(b_vectors, "b").join(a_vectors, join_keys).drop("tile")
    return materialize(
        joined.mapInArrow(partial(_filter_similar_pairs, threshold), "a long, b long")
    )


def _build_pivot_edges(nodes: DataFrame) -> DataFrame:
    """Return ``(key, node, pivot)`` for each non-pivot bucket member. The pivot has the most LSH collisions."""
    entries = nodes.selectExpr("node", "explode(keys) AS key")
    shared_buckets = materialize(
        aggregate(entries, ["key"], "count(*) AS n").filter("n > 1")
    ).rows
    max_bucket_size = shared_buckets.selectExpr("max(n)").first()[0] or 0
    with_sizes = lookup(
        BloomFilter(shared_buckets, "key").possible(entries),
        shared_buckets,
        ["key"],
        largest=max_bucket_size,
    )
    members = materialize(
        aggregate(
            with_sizes, ["node"], "sum(n - 1) AS mates", "collect_list(key) AS keys"
        )
    ).rows
    members = members.selectExpr("node", "mates", "explode(keys) AS key")
    pivots = aggregate(members, ["key"], "max_by(node, struct(mates, node)) AS pivot")
    pivot_edges = lookup(
        members.drop("mates"), pivots, ["key"], largest=max_bucket_size
    )
    return materialize(
        pivot_edges.filter("node != pivot").select("key", "node", "pivot")
    ).rows


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_unresolved_nodes(
    pivot_edges: DataFrame, components: DataFrame
) -> CountedRows:
    """Return ``(node, component)`` for the non-pivot members of buckets where they span several components."""
    members, n_members = materialize(
        _with_components(pivot_edges.drop("pivot"), components)
    )
    mixed_buckets = aggregate(
        members, ["key"], "min(component) != max(component) AS mixed"
    ).filter("mixed")
    return materialize(
        lookup(members, mixed_buckets, ["key"], largest=n_members)
        .select("node", "component")
        .distinct()
    )


def _prefix_filter_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``(a, b)``, a superset of the similar pairs that span different components.

    Shingles are ordered from rare to common. The overlap of two vectors is bounded by each one's suffix weight from
    their first shared shingle, and must be at least ``t / (1 + t)`` of their combined weight to meet threshold ``t``.
    """
    min_similarity = threshold - 1e-9
    min_overlap = min_similarity / (1 + min_similarity)
    vectors = materialize(
        vectors.withColumn(
            "total", F.expr("aggregate(weights, 0L, (sum, x) -> sum + x)")
        )
    ).rows
    entries = vectors.selectExpr(
        "node", "component", "total", "inline(arrays_zip(shingles, weights))"
    )
    entries = entries.toDF("node", "component", "total", "shingle", "weight")

    # Shingles that occur in only one component cannot contribute to cross-component overlap.
    shared_shingles = aggregate(
        entries,
        ["shingle"],
        "count(*) AS n",
        "min(component) != max(component) AS shared",
    )
    shared_shingles = materialize(shared_shingles.filter("shared").drop("shared")).rows
    max_freq = shared_shingles.selectExpr("max(n)").first()[0] or 0
    suffix_weight_expr = "sum(weight) OVER (PARTITION BY node ORDER BY n DESC, shingle ROWS UNBOUNDED PRECEDING) AS rest"
    entries = lookup(
        BloomFilter(shared_shingles, "shingle").possible(entries),
        shared_shingles,
        ["shingle"],
        largest=max_freq,
    )
    entries = entries.selectExpr(
        "shingle", "node", "component", "total", suffix_weight_expr
    )
    prefixes = materialize(entries.filter(f"rest >= {min_similarity} * total")).rows

    # In any similar pair, one vector has enough suffix weight to match a vector of the same total weight.
    min_total_expr = (
        f"min(if(rest >= 2 * {min_overlap} * total, total, NULL)) AS lightest"
    )
    by_component = aggregate(
        prefixes, ["shingle", "component"], "count(*) AS n", min_total_expr
    )
    agg_exprs = (
        "max_by(component, struct(n, component)) AS majority",
        "min(lightest) AS lightest",
        "count(*) AS n",
    )
    shingle_stats = aggregate(by_component, ["shingle"], *agg_exprs).filter("n > 1")
    prefixes = lookup(prefixes, shingle_stats, ["shingle"], largest=max_freq).filter(
        f"rest >= {min_overlap} * (total + lightest)"
    )
    entry_expr = "struct(node, component, total, rest) AS entry"
    prefixes = materialize(
        prefixes.selectExpr("shingle", "component != majority AS minor", entry_expr)
    ).rows

    # Restrict the right side to minority components, so pairs within a shingle's largest component are never generated.
    left = prefixes.selectExpr("shingle", "entry AS a")
    right = prefixes.filter("minor").selectExpr("shingle", "entry AS b")
    hot_keys = (
        hot_groups(side, ["shingle"], TILE_MEMBERS) if max_freq > TILE_MEMBERS else {}
        for side in (left, right)
    )
    left, right, join_keys = salt_hot_keys(left, right, ["shingle"], *hot_keys)
    is_candidate = f"a.component != b.component AND least(a.rest, b.rest) >= {min_overlap} * (a.total + b.total)"
    return (
        left.join(right, join_keys)
        .filter(is_candidate)
        .selectExpr("least(a.node, b.node) a", "greatest(a.node, b.node) b")
    )


def _find_components(
    pivot_edges: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(node, component)`` for the nodes with at least one verified edge."""
    edges = _verified(
        pivot_edges.selectExpr("pivot AS a", "node AS b"), vectors, threshold
    )
    components, n_connected = materialize(connected_components(*edges))
    unresolved, n_unresolved = _find_unresolved_nodes(pivot_edges, components)
    if not n_unresolved:
        return components
    edges, n_edges = _verified(
        _prefix_filter_pairs(vectors.join(unresolved, "node"), threshold),
        vectors,
        threshold,
    )
    return (
        connected_components(edges.union(components), n_edges + n_connected)
        if n_edges
        else components
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 32,
    band_size: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, class_id, class_size, kept, digest)`` for every document.

    Two texts share an edge if the weighted Jaccard similarity of their TF-IDF shingles (see ``shingles``) is at least
    ``threshold``. Every edge is verified exactly. The false negative rate at similarity ``s`` is
    ``(1 - s ** band_size) ** n_bands``, by default three in a million at the threshold. ``class_id`` is the smallest id
    in the cluster, and that document is marked ``kept``; a null id is kept only if there is no other. Null, empty and
    blank texts form one cluster. Rows with the same id and text are deduplicated to one output row, but all count
    towards ``class_size``. ``digest`` is a hash of the text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_id_and_text(docs, id_col, text_col)
    idf = docs.sparkSession.sparkContext.broadcast(
        inverse_document_frequencies(texts, shingle_words)
    )
    signatures = texts.withColumn("digest", _digest(F.col("text"))).mapInArrow(
        partial(_compute_signatures, idf, shingle_words, n_bands, band_size, seed),
        "doc_id long, digest binary, keys array<long>",
    )
    signatures, n_rows = materialize(signatures)

    # Collapse exact duplicates into a single node.
    nodes = aggregate(
        signatures,
        ["digest"],
        "min(doc_id) AS doc_id",
        "count(*) AS n_rows",
        "first(keys) AS keys",
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id())).rows
    pivot_edges = _build_pivot_edges(nodes)

    candidates = pivot_edges.selectExpr(
        "explode(array(node, pivot)) AS node"
    ).distinct()
    candidates = materialize(
        nodes.join(candidates, "node").select("node", "doc_id", "digest")
    ).rows
    candidate_texts = (
        BloomFilter(candidates, "doc_id")
        .possible(texts)
        .select(_digest(F.col("text")).alias("digest"), "text")
    )
    candidate_texts = (
        candidate_texts.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "text")
    )
    schema = "node long, shingles array<long>, weights array<long>"
    vectors = materialize(
        candidate_texts.mapInArrow(partial(_vectorise, idf, shingle_words), schema)
    ).rows

    nodes = materialize(
        _with_components(
            nodes.drop("keys"), _find_components(pivot_edges, vectors, threshold)
        )
    ).rows
    representative_expr = "min(struct(doc_id IS NULL, doc_id, digest)) AS first"
    clusters = aggregate(
        nodes, ["component"], representative_expr, "sum(n_rows) AS class_size"
    )
    clusters_by_digest = lookup(
        nodes.select("digest", "component"), clusters, ["component"], largest=n_rows
    )
    assignments = lookup(
        signatures.select("doc_id", "digest").distinct(),
        clusters_by_digest,
        ["digest"],
        largest=n_rows,
    )
    kept_expr = "doc_id <=> first.doc_id AND digest = first.digest AS kept"
    return assignments.selectExpr(
        "doc_id", "first.doc_id AS class_id", "class_size", kept_expr, "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row per cluster found by ``find_near_duplicate_clusters``, preserving all columns."""
    decisions = materialize(
        find_near_duplicate_clusters(docs, id_col, text_col, **options).filter(
            "class_size > 1"
        )
    ).rows
    return apply_dedup_decisions(
        docs, id_col, _digest(sanitize_text(F.col("doc")[text_col])), decisions
    )
