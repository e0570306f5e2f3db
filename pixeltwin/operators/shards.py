"""Operators for the sharded index: rounded decimal hashes, grouped by their MinHash signature.

Shards are a logical grouping that determines which hits are kept. About two thirds of all hashes share one
signature, so no stage is ever partitioned by shard alone, and searches are never pruned by shard.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.functions.decimals import (
    bucket_key,
    decimal_to_hex,
    nonzero_digit_positions,
    hex_to_rounded_decimal,
    is_decimal_hash,
    minhash_values,
    nonzero_digits,
)
from pixeltwin.functions.hashes import DEFAULT_RADIUS, round_hex_to_float_precision
from pixeltwin.operators.hamming_join import prefilter_corpus
from pixeltwin.operators.hash_keys import Hashes
from pixeltwin.operators.hash_tiles import find_top_k_candidates, with_row_numbers
from pixeltwin.operators.ordering import with_row_number
from pixeltwin.operators.relational import aggregate, top_k_per_group
from pixeltwin.operators.skew import fan_out, lookup
from pixeltwin.runtime import CountedRows, run_in_parallel, materialize

# The shard that pools all singleton buckets, and the number of hits a search keeps per shard.
POOL_SHARD = "0"
HITS_PER_SHARD = 2

# Maximum number of singleton row keys to broadcast. There are few buckets, so only contrived hashes exceed this.
BROADCAST_LONE_ROWS = 50_000


def filter_valid_decimals(df: DataFrame) -> DataFrame:
    return df.filter(is_decimal_hash("dhash"))


def validate_decimals(df: DataFrame) -> DataFrame:
    """Add ``reason``, which is null where ``dhash`` is a well-formed decimal hash."""
    return df.selectExpr(
        "*", f"if({is_decimal_hash('dhash')}, NULL, 'invalid_hash') AS reason"
    )


def with_rounded_decimal(fingerprints: DataFrame) -> DataFrame:
    """Add ``dhash``, the hash rounded to 53 significant bits in decimal. It is null where rounding overflows."""
    return fingerprints.withColumn("dhash", hex_to_rounded_decimal("hash_hex"))


def round_probes(requests: DataFrame) -> DataFrame:
    """Round each row's ``hash_hex`` and drop the rows that overflow."""
    return requests.withColumn(
        "hash_hex", F.expr(round_hex_to_float_precision("hash_hex"))
    ).filter("hash_hex IS NOT NULL")


def with_digit_vector(df: DataFrame) -> DataFrame:
    """Add the sparse vector of the decimal hash's non-zero digits: ``n_digits``, ``positions`` and ``digits``."""
    return df.selectExpr(
        "*",
        "length(dhash) AS n_digits",
        f"{nonzero_digit_positions('dhash')} AS positions",
        f"{nonzero_digits('dhash')} AS digits",
    )


def with_minhash_signature(df: DataFrame) -> DataFrame:
    """Add the MinHash values ``h1`` to ``h4`` and the ``bucket`` key derived from them."""
    minhash_exprs = {
        f"h{i}": expr for i, expr in enumerate(minhash_values("dhash"), start=1)
    }
    signatures = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in minhash_exprs.items())
    )
    return signatures.selectExpr(
        "*", f"{bucket_key('dhash', list(minhash_exprs))} AS bucket"
    )


def with_bucket(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{bucket_key('dhash')} AS bucket")


def compute_bucket_totals(df: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, buckets, singleton buckets and shards."""
    return aggregate(with_bucket(df), ["bucket"], "count(*) AS n").selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "count(*) AS n_buckets",
        "count_if(n = 1) AS n_singletons",
        "count_if(n > 1) + least(count_if(n = 1), 1) AS n_shards",
    )


def compute_bucket_sizes(df: DataFrame) -> DataFrame:
    """Return each bucket's row count, distinct hash count and share of all rows."""
    hash_counts = aggregate(df, ["dhash"], "count(*) AS n")
    sizes = aggregate(
        with_bucket(hash_counts), ["bucket"], "sum(n) AS n_rows", "count(*) AS n_hashes"
    )
    return sizes.withColumn(
        "share", F.expr("n_rows") / hash_counts.selectExpr("sum(n)").scalar()
    )


def with_shard(entries: DataFrame, key_cols: Sequence[str] = ("seq",)) -> DataFrame:
    """Add ``shard`` to rows with a ``bucket``: the bucket itself, or ``POOL_SHARD`` for singleton buckets.

    Singletons are joined on their row key, so the one huge bucket never skews a join. They are counted first,
    because Spark would otherwise shuffle all entries before it learns how few singletons there are.
    """
    row_key = f"struct({', '.join(key_cols)})"
    singletons = aggregate(
        entries, ["bucket"], "count(*) AS n", f"min({row_key}) AS lone_row"
    ).filter("n = 1")
    singletons, n_singletons = materialize(singletons.select("lone_row"))
    singletons = singletons.hint(
        "broadcast" if n_singletons <= BROADCAST_LONE_ROWS else "merge"
    )
    joined = entries.join(singletons, F.expr(f"{row_key} = lone_row"), "left")
    return joined.selectExpr(
        *entries.columns, f"if(lone_row IS NULL, bucket, '{POOL_SHARD}') AS shard"
    )


def dictionary(entries: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Map each decimal hash to the URL of its last entry, and count its entries."""
    return aggregate(
        entries,
        ["dhash"],
        f"max_by(url, struct({', '.join(order)})) AS url",
        "count(*) AS n_rows",
    )


def shard_hashes(sharded: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return each shard's distinct hashes in decimal and hex, with ``n_entries`` and any extra aggregates."""
    hashes = aggregate(sharded, ["dhash", "shard"], "count(*) AS n_entries", *agg_exprs)
    return hashes.withColumn("hash_hex", decimal_to_hex("dhash"))


class ShardHits(NamedTuple):
    """Hits as rows of ``(probe_row_no, row_no, distance, place)``, with the probe and entry tables they reference.

    Hits outnumber the rows of both tables, so hashes and URLs, at hundreds of characters each, are joined last.
    """

    hits: DataFrame
    probes: DataFrame
    entries: CountedRows

    def hand_out(self, requests: DataFrame, largest: int | None = None) -> DataFrame:
        """Join each request to the hits for its ``hash_hex``, including the columns of the matched entries."""
        probes = self.probes.selectExpr("hash_hex", "row_no AS probe_row_no")
        requests = lookup(
            requests, probes, ["hash_hex"], largest=largest, hint="merge"
        ).drop("hash_hex")
        hits = fan_out(requests, materialize(self.hits).rows, ["probe_row_no"])
        return lookup(
            hits, self.entries.rows, ["row_no"], largest=largest, hint="merge"
        )


def find_shard_hits(
    probes: Hashes,
    shards: Hashes,
    radius: int = DEFAULT_RADIUS,
    per_shard: int = HITS_PER_SHARD,
) -> ShardHits:
    """Return each shard's nearest entries for each probe, with their rank within the shard as ``place``.

    Ties are broken by the decimal hash as a string, and entries with the same hash are ranked separately.
    """
    numbered_probes, entries = run_in_parallel(
        probes.rows.sparkSession,
        lambda: with_row_numbers(probes),
        lambda: with_row_numbers(prefilter_corpus(probes, shards, radius), "dhash"),
    )
    explode_expr = f"explode(sequence(1L, least(weight, {per_shard}))) AS copy"
    candidates = find_top_k_candidates(
        numbered_probes, entries, radius, per_shard, "shard", "n_entries"
    )
    # Partitioning by probe alone lets ``merge_shard_hits`` rank the top hits without another shuffle.
    candidates = candidates.repartition("probe_row_no").selectExpr("*", explode_expr)
    top_hits = top_k_per_group(
        candidates,
        ["probe_row_no", "contest"],
        ["distance", "row_no", "copy"],
        per_shard,
        "place",
    )
    top_hits = top_hits.select("probe_row_no", "row_no", "distance", "place")
    return ShardHits(
        top_hits,
        numbered_probes.rows,
        CountedRows(entries.rows.drop("hash_hex", "words", "hash_id"), entries.n_rows),
    )


def merge_shard_hits(
    shard_hits: ShardHits, largest: int | None = None, total: str | None = None
) -> ShardHits:
    """Add each probe's ``rank`` across shards, ordered as within a shard. ``total`` optionally names a count column."""
    ranked = with_row_number(
        shard_hits.hits,
        ["probe_row_no"],
        ["distance", "row_no", "place"],
        "rank",
        total,
        largest,
    )
    return shard_hits._replace(
        hits=ranked.selectExpr("int(rank) AS rank", "* EXCEPT (rank)")
    )
