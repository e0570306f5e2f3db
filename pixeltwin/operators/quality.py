"""Quality metrics for tuning the search radius, hash size and precision."""

from functools import partial

from pyspark.sql import DataFrame

from pixeltwin.functions.hashes import (
    DEFAULT_RADIUS,
    FULL_SIZE,
    HASH_SIZES,
    hex_hamming_distance,
    parse_hex_words,
    round_hex_to_float_precision,
)
from pixeltwin.operators.archive import searchable_hashes, filter_valid_hashes
from pixeltwin.operators.hamming_join import pairs, within
from pixeltwin.operators.hash_keys import Hashes, HashFormat
from pixeltwin.operators.hash_tiles import sum_hit_weights, with_row_numbers
from pixeltwin.operators.relational import aggregate, union_all
from pixeltwin.operators.search import (
    count_requests_per_probe,
    hand_out,
    get_request_hashes,
)
from pixeltwin.operators.shards import with_bucket, with_rounded_decimal
from pixeltwin.operators.skew import lookup
from pixeltwin.runtime import run_in_parallel


def radius_sweep(
    requests: DataFrame, archive: DataFrame, max_radius: int = 32
) -> DataFrame:
    """Count hits and matched requests at every radius up to ``max_radius``, using a single search."""
    spark = requests.sparkSession
    probes, corpus = run_in_parallel(
        spark,
        lambda: count_requests_per_probe(requests),
        lambda: searchable_hashes(archive),
    )
    hits = within(probes, corpus, max_radius)
    increments = aggregate(
        hits, ["probe_hash_id", "probe_n_requests", "distance"], "count(*) AS n"
    ).selectExpr(
        "distance",
        "n * probe_n_requests AS n_hits",
        "if(distance = min(distance) OVER (PARTITION BY probe_hash_id), probe_n_requests, 0) AS n_found",
    )
    request_total = probes.rows.selectExpr(
        "0 AS distance",
        "0L AS n_hits",
        "0L AS n_found",
        "sum(n_requests) AS n_requests",
    )
    sum_exprs = [
        f"sum({name}) AS {name}" for name in ("n_hits", "n_found", "n_requests")
    ]
    histogram = aggregate(
        union_all([increments, request_total]), ["distance"], *sum_exprs
    )
    by_radius = histogram.selectExpr(
        "*", f"explode(sequence(distance, {max_radius})) AS radius"
    )
    return aggregate(
        by_radius,
        ["radius"],
        *sum_exprs[:2],
        "sum(n_found) / sum(n_requests) AS found_share",
    )


def compute_precision_recall(claims: DataFrame, max_radius: int = 64) -> DataFrame:
    """Compute precision and recall per hash size and radius threshold, from the labelled rows of ``score_claims``."""
    labelled = claims.filter("status = 'scored' AND is_copy IS NOT NULL")
    histogram = aggregate(
        labelled, ["hash_size", "distance", "is_copy"], "count(*) AS n"
    )
    confusion_counts = aggregate(
        histogram.selectExpr("*", f"explode(sequence(0, {max_radius})) AS radius"),
        ["hash_size", "radius"],
        "sum(if(distance <= radius AND is_copy, n, 0)) AS true_hits",
        "sum(if(distance <= radius AND NOT is_copy, n, 0)) AS false_hits",
        "sum(if(distance > radius AND is_copy, n, 0)) AS missed",
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(true_hits, true_hits + false_hits) AS hit_precision",
        "try_divide(true_hits, true_hits + missed) AS hit_recall",
    )


def _get_exact_and_rounded_hashes(rows: DataFrame) -> tuple[Hashes, Hashes]:
    """Return the distinct hashes that round without overflow, and their rounded values with a hash count for each."""
    hashes = filter_valid_hashes(rows, [FULL_SIZE]).select("hash_hex").distinct()
    exact = Hashes.of(
        hashes.selectExpr(
            "*", f"{round_hex_to_float_precision('hash_hex')} AS rounded"
        ).filter("rounded IS NOT NULL")
    )
    rounded_counts = aggregate(
        exact.rows.selectExpr("rounded AS hash_hex"),
        ["hash_hex"],
        "count(*) AS n_hashes",
    )
    return exact, with_row_numbers(Hashes.of(rounded_counts, HashFormat(rounded=True)))


def count_rounding_errors(
    requests: DataFrame, archive: DataFrame, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Count each request's matches with and without rounding, and the resulting false positives and negatives."""
    (probes, rounded_probes), (corpus, rounded_corpus) = run_in_parallel(
        requests.sparkSession,
        partial(_get_exact_and_rounded_hashes, requests),
        partial(_get_exact_and_rounded_hashes, archive),
    )
    rounded_distance = hex_hamming_distance("probe_rounded", "rounded", FULL_SIZE)
    exact_counts = aggregate(
        within(probes, corpus, radius),
        ["probe_hash_id"],
        "count(*) AS n_full",
        f"count_if({rounded_distance} <= {radius}) AS n_both",
    )
    totals = sum_hit_weights(rounded_probes, rounded_corpus, radius, "n_hashes").toDF(
        "row_no", "n_rounded"
    )
    rounded_counts = rounded_probes.rows.join(totals.hint("merge"), "row_no").select(
        "hash_hex", "n_rounded"
    )
    counts = probes.rows.selectExpr(
        "hash_id AS probe_hash_id", "hash_hex AS probe_hash_hex", "rounded"
    )
    counts = lookup(
        counts,
        rounded_counts.toDF("rounded", "n_rounded"),
        ["rounded"],
        "left",
        probes.n_rows,
        "merge",
    )
    counts = counts.join(exact_counts, "probe_hash_id", "left").fillna(0)
    return hand_out(get_request_hashes(requests), counts).selectExpr(
        "request_id",
        "n_full",
        "n_rounded",
        "n_rounded - n_both AS n_false",
        "n_full - n_both AS n_lost",
    )


def bucket_recall(archive: DataFrame, radius: int = DEFAULT_RADIUS) -> DataFrame:
    """Return, per distance, the share of near-duplicate pairs whose rounded hashes fall into the same bucket."""
    hashes = with_bucket(
        with_rounded_decimal(
            filter_valid_hashes(archive, [FULL_SIZE]).select("hash_hex").distinct()
        )
    )
    hashes = Hashes.of(
        hashes.selectExpr("hash_hex", "if(dhash IS NULL, NULL, bucket) AS bucket")
    )
    pair_counts = aggregate(
        pairs(hashes, radius).filter("bucket IS NOT NULL AND probe_bucket IS NOT NULL"),
        ["distance"],
        "count(*) AS n_pairs",
        "count_if(bucket = probe_bucket) AS n_same_bucket",
    )
    return pair_counts.selectExpr("*", "n_same_bucket / n_pairs AS share")


def compute_bit_balance(archive: DataFrame) -> DataFrame:
    """Count the distinct hashes that have each bit set. Bits with a share far from 0.5 carry little information."""
    word_cases = " ".join(
        f"WHEN {n} THEN array({', '.join(reversed(parse_hex_words('hash_hex', n)))})"
        for n in HASH_SIZES
    )
    hashes = filter_valid_hashes(archive).select("hash_size", "hash_hex").distinct()
    bit_sums_sql = ", ".join(f"sum(getbit(word, {bit}))" for bit in range(64))
    word_counts = aggregate(
        hashes.selectExpr(
            "hash_size",
            f"posexplode(CASE hash_size {word_cases} END) AS (word_no, word)",
        ),
        ["hash_size", "word_no"],
        "count(*) AS n_hashes",
        f"array({bit_sums_sql}) AS ones",
    )
    bit_counts = word_counts.selectExpr(
        "hash_size", "word_no", "n_hashes", "posexplode(ones) AS (bit, n_set)"
    )
    return bit_counts.selectExpr(
        "hash_size",
        "64 * word_no + bit AS bit_no",
        "n_set",
        "n_set / n_hashes AS share",
    )
