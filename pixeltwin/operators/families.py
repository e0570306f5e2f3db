"""Cluster hashes into families: the connected components of the near-duplicate graph.

A widely copied image produces *hot keys*, shared by a huge number of distinct hashes that are all near one another.
Enumerating their pairs would take quadratic work for a linear-size result. Hot keys are therefore salted and first
linked only within small random buckets. After that, only pairs that could still change the result are compared.
The results are exact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE, hamming_distance
from pixeltwin.operators.archive import get_current_hashes
from pixeltwin.operators.graph import connected_components, compute_hop_counts
from pixeltwin.operators.hamming_join import UNIQUE_PAIR_CONDITION, join_on_keys
from pixeltwin.operators.hash_keys import Hashes, generate_self_join_keys
from pixeltwin.operators.relational import aggregate, first_per_group
from pixeltwin.operators.skew import hot_groups, lookup, with_salt_counts
from pixeltwin.runtime import CountedRows, materialize

# A key is hot if well over this many hashes share it.
CROWD_ROWS = 512

# The salted buckets of a hot key are smaller than CROWD_ROWS by this factor.
_CUTS = 64


@dataclass
class LinkGraph:
    """A subset of the near-duplicate pairs, as hash id edges ``(a, b)``, sufficient to connect every family."""

    hashes: Hashes
    radius: int
    edges: CountedRows | None = None
    crowds: DataFrame | None = None
    _families: DataFrame | None = None

    @classmethod
    def of(cls, hashes: Hashes, radius: int) -> "LinkGraph":
        graph = cls(hashes, radius)
        keys = generate_self_join_keys(hashes, radius)
        salt_counts = (
            hot_groups(keys.rows, ["key"], CROWD_ROWS)
            if hashes.n_rows > 4 * CROWD_ROWS
            else {}
        )
        if salt_counts:
            annotated_keys = with_salt_counts(keys.rows, ["key"], pieces=salt_counts)
            graph.crowds = annotated_keys.filter("pieces IS NOT NULL").drop("pieces")
            salted_key_expr = (
                f"xxhash64(key, pmod(xxhash64(key, hash_id), {_CUTS}L * pieces)) AS key"
            )
            keys = CountedRows(
                annotated_keys.selectExpr(salted_key_expr, "* EXCEPT (key, pieces)"),
                keys.n_rows,
            )
        graph.link(keys, keys, UNIQUE_PAIR_CONDITION)
        if salt_counts:
            graph.link_strays()
        return graph

    def link(self, left: CountedRows, right: CountedRows, condition: str) -> bool:
        """Add edges for near-duplicates that share a key and satisfy ``condition``. Return whether any were found."""
        candidates = join_on_keys(
            self.hashes, left, self.hashes, right, self.radius, condition
        )
        matches = candidates.filter(f"distance <= {self.radius}").selectExpr(
            "probe_hash_id AS a", "hash_id AS b"
        )
        added, existing = materialize(matches), self.edges
        self.edges = (
            CountedRows(existing.rows.union(added.rows), existing.n_rows + added.n_rows)
            if existing
            else added
        )
        if added.n_rows:
            self._families = None
        return added.n_rows > 0

    def link_strays(self) -> None:
        """For each hot key, compare the hashes outside its largest family with those in every other family."""
        hot_rows = materialize(self.with_family(self.crowds))
        family_sizes = aggregate(hot_rows.rows, ["key", "family"], "count(*) AS n")
        largest_families = F.broadcast(
            aggregate(
                family_sizes, ["key"], "max_by(family, struct(n, family)) AS family"
            )
        )
        outliers = materialize(
            hot_rows.rows.join(largest_families, ["key", "family"], "left_anti")
        )
        if outliers.n_rows:
            self.link(outliers, hot_rows, "probe.family != corpus.family")

    def with_family(self, rows: DataFrame) -> DataFrame:
        if self._families is None:
            self._families = connected_components(*self.edges).toDF("hash_id", "family")
        labelled = rows.join(self._families, "hash_id", "left")
        return labelled.selectExpr(
            "* EXCEPT (family)", "coalesce(family, hash_id) AS family"
        )

    @property
    def largest_family(self) -> int:
        return min(self.hashes.n_rows, self.edges.n_rows + 1)

    def hops(self, roots: DataFrame) -> DataFrame:
        """Return ``(hash_id, hops)``, the shortest path length from each non-root hash to its ``root``.

        Hop counts over a subset of the edges are exact unless an omitted edge spans two or more BFS levels.
        """
        roots = roots.selectExpr("hash_id AS a", "root")
        while True:
            rooted_edges = lookup(
                self.edges.rows, roots, ["a"], largest=self.largest_family
            )
            hops = compute_hop_counts(rooted_edges, self.edges.n_rows).toDF(
                "hash_id", "hops"
            )
            if self.crowds is None:
                return hops
            hops = materialize(hops).rows
            if not self.link_shortcuts(hops):
                return hops

    def link_shortcuts(self, hops: DataFrame) -> bool:
        """Add edges under hot keys that span two or more BFS levels, and return whether any were found.

        The hashes closest to the root are tried first. They usually match nearly all others, so the rest can be skipped.
        """
        hot_rows = materialize(self.crowds.join(hops, "hash_id", "left").fillna(0)).rows
        hop_ranges = aggregate(
            hot_rows, ["key"], "min(hops) AS nearest", "max(hops) AS farthest"
        )
        hot_rows = hot_rows.join(F.broadcast(hop_ranges), "key")
        targets = materialize(hot_rows.filter("hops >= nearest + 2"))
        if not targets.n_rows:
            return False
        for level_filter in (
            "hops = nearest",
            "hops = nearest + 1",
            "hops > nearest + 1",
        ):
            sources = materialize(
                hot_rows.filter(f"{level_filter} AND hops <= farthest - 2")
            )
            if sources.n_rows and self.link(
                sources, targets, "corpus.hops >= probe.hops + 2"
            ):
                return True
        return False


def cluster_hashes(hashes: Hashes, radius: int = DEFAULT_RADIUS) -> DataFrame:
    """Label each hash with the size and the smallest hash of its family."""
    graph = LinkGraph.of(hashes, radius)
    members = materialize(
        graph.with_family(hashes.rows).select("hash_hex", "family")
    ).rows
    families = aggregate(
        members, ["family"], "min(hash_hex) AS cluster_hash", "count(*) AS n_hashes"
    )
    return lookup(members, families, ["family"], largest=graph.largest_family).drop(
        "family"
    )


def trace_original_urls(archive: DataFrame, radius: int = DEFAULT_RADIUS) -> DataFrame:
    """Map each URL to the earliest URL in its family, with the hop count and Hamming distance between the two."""
    current = materialize(
        get_current_hashes(archive, [FULL_SIZE]).select("url", "seq", "hash_hex")
    )
    graph = LinkGraph.of(
        Hashes.of(first_per_group(current.rows, ["hash_hex"], ["seq"])), radius
    )
    members = materialize(graph.with_family(graph.hashes.rows)).rows
    originals = aggregate(
        members, ["family"], "min_by(struct(hash_id, url, words), seq) AS original"
    )
    lineage = lookup(
        members, originals, ["family"], largest=graph.largest_family
    ).selectExpr(
        "hash_id",
        "hash_hex",
        "original.hash_id AS root",
        "original.url AS original_url",
        f"{hamming_distance('words', 'original.words', FULL_SIZE)} AS distance",
    )
    lineage = materialize(lineage).rows
    lineage = lineage.join(graph.hops(lineage), "hash_id", "left")
    lineage = lineage.selectExpr(
        "hash_hex", "original_url", "coalesce(hops, 0) AS hops", "distance"
    )
    return lookup(
        current.rows.select("url", "hash_hex"),
        lineage,
        ["hash_hex"],
        largest=current.n_rows,
    ).drop("hash_hex")
