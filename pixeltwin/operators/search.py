"""Run search requests ``(request_id, hash_size, hash_hex, radius)`` against an archive of fingerprints.

Both sides are deduplicated by hash before the join, and the results are joined back to the requests
afterwards. An image that makes up a third of either table is therefore searched only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixeltwin.functions.hashes import (
    DEFAULT_RADIUS,
    FULL_SIZE,
    HASH_SIZES,
    hex_hamming_distance,
    words_to_hex,
)
from pixeltwin.operators.archive import (
    checked_hashes,
    get_current_hashes,
    get_hash_url_history,
    searchable_catalog,
    searchable_hashes,
    summarize_urls,
    filter_valid_hashes,
)
from pixeltwin.operators.crowds import TopKSpec
from pixeltwin.operators.hamming_join import nearest, find_weighted_hits, within
from pixeltwin.operators.hash_keys import (
    Hashes,
    HashFormat,
    hex_encode_hashes,
    unhex_hashes,
)
from pixeltwin.operators.ordering import with_row_number
from pixeltwin.operators.relational import (
    aggregate,
    first_per_group,
    top_k_per_group,
    union_all,
)
from pixeltwin.operators.skew import fan_out, lookup
from pixeltwin.runtime import CountedRows, run_in_parallel

# A request's radius: the default if null, -1 if negative, and capped at the number of bits in the hash.
_EFFECTIVE_RADIUS_SQL = f"int(greatest(-1, least(coalesce(radius, {DEFAULT_RADIUS}), bigint(hash_size) * hash_size))) AS radius"


def get_request_hashes(requests: DataFrame, hash_size: int = FULL_SIZE) -> DataFrame:
    """Return the distinct ``(request_id, hash_hex)`` pairs of requests with a valid hash of the given size."""
    request_hashes = filter_valid_hashes(requests, [hash_size]).select(
        "request_id", "hash_hex"
    )
    return hex_encode_hashes(unhex_hashes(request_hashes).distinct(), hash_size)


def count_requests_per_probe(requests: DataFrame, hash_size: int = FULL_SIZE) -> Hashes:
    """Return the distinct requested hashes, each with its request count ``n_requests``."""
    request_counts = aggregate(
        get_request_hashes(requests, hash_size), ["hash_hex"], "count(*) AS n_requests"
    )
    return Hashes.of(request_counts, HashFormat(hash_size))


def validate_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each request's id, hash and effective radius, with a ``reason`` if its hash is invalid."""
    return checked_hashes(requests).selectExpr(
        "request_id", *keep, "hash_size", "hash_hex", _EFFECTIVE_RADIUS_SQL, "reason"
    )


def _get_probes_with_radius(asked: DataFrame, hash_size: int) -> Hashes:
    eligible = asked.filter(f"hash_size = {hash_size} AND radius >= 0")
    return Hashes.of(
        aggregate(eligible, ["hash_hex", "radius"], "count(*) AS n_requests"),
        HashFormat(hash_size),
    )


def _search_per_hash_size(
    asked: DataFrame,
    get_corpus: Callable[[int], Hashes],
    search_fn: Callable[[Hashes, Hashes], DataFrame],
) -> DataFrame:
    """Run one search per hash size in parallel, and union the results with a ``hash_size`` column."""
    spark = asked.sparkSession

    def search_size(hash_size: int) -> DataFrame:
        probes, corpus = run_in_parallel(
            spark,
            partial(_get_probes_with_radius, asked, hash_size),
            partial(get_corpus, hash_size),
        )
        return search_fn(probes, corpus).withColumn("hash_size", F.lit(hash_size))

    return union_all(
        run_in_parallel(spark, *(partial(search_size, size) for size in HASH_SIZES))
    )


def hand_out(
    requests: DataFrame,
    results: DataFrame,
    how: str = "inner",
    largest: int | None = None,
) -> DataFrame:
    """Join per-probe results back to the requests, matching ``hash_hex`` to ``probe_hash_hex``."""
    return lookup(
        requests.withColumnRenamed("hash_hex", "probe_hash_hex"),
        results,
        ["probe_hash_hex"],
        how,
        largest,
    )


def join_unbounded_hits(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Join like ``hand_out``, but allow any number of hits per probe. The probe hash column is dropped."""
    join_keys = ["probe_hash_hex"]
    return fan_out(
        unhex_hashes(requests).withColumnRenamed("hash_hex", *join_keys),
        unhex_hashes(hits, join_keys),
        join_keys,
    ).drop(*join_keys)


def _join_hits_by_radius(
    asked: DataFrame,
    hits: DataFrame,
    how: str,
    join_fn: Callable[..., DataFrame] = fan_out,
) -> DataFrame:
    asked = asked.withColumnsRenamed(
        {"hash_hex": "probe_hash_hex", "radius": "probe_radius"}
    )
    return join_fn(asked, hits, ["probe_hash_hex", "probe_radius", "hash_size"], how)


def find_ranked_hits(
    probes: Hashes, catalog: Hashes, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Return all catalog hashes within the radius of each probe, ranked by distance and then by hash.

    The joins need each hash's words anyway, so the hex string is dropped beforehand and rebuilt only for the hits.
    """
    size = catalog.form.stored_size
    hash_cols = ["probe_hash_hex", "hash_hex"]
    probes, catalog = (
        replace(side, rows=side.rows.drop("hash_hex")) for side in (probes, catalog)
    )
    hits = within(probes, catalog, radius).selectExpr(
        f"{words_to_hex('probe_words', size)} AS probe_hash_hex",
        "distance",
        f"{words_to_hex('words', size)} AS hash_hex",
        "n_urls",
        "last_url",
    )
    hits = unhex_hashes(hits, hash_cols)
    ranked = with_row_number(
        hits,
        ["probe_hash_hex"],
        ["distance", "hash_hex"],
        "rank",
        largest=catalog.n_rows,
    )
    return hex_encode_hashes(ranked, size, hash_cols).selectExpr(
        "int(rank) AS rank", "* EXCEPT (rank)"
    )


def find_nearest_hits(
    asked: CountedRows,
    catalog: Hashes,
    radius: int = DEFAULT_RADIUS,
    how: str = "inner",
    url: str = "last_url",
) -> DataFrame:
    """Join each row's ``hash_hex`` to the nearest catalog hash within the radius, and one of that hash's URLs."""
    hits = within(
        Hashes.distinct(asked.rows, catalog.form), catalog, radius, TopKSpec()
    )
    hits = hits.select("probe_hash_hex", "distance", "hash_hex", url)
    return hand_out(
        asked.rows,
        first_per_group(hits, ["probe_hash_hex"], ["distance", "hash_hex"]),
        how,
        asked.n_rows,
    )


def find_range_hits(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return ``(request_id, hash_hex, distance)`` for every archived hash within each request's own radius."""
    valid_requests = validate_requests(requests).filter("reason IS NULL").distinct()
    hits = _search_per_hash_size(
        valid_requests, partial(searchable_hashes, archive), within
    )
    hits = hits.select(
        "probe_hash_hex", "probe_radius", "hash_size", "hash_hex", "distance"
    )
    return _join_hits_by_radius(valid_requests, hits, "inner").select(
        "request_id", "hash_hex", "distance"
    )


def find_ranked_range_hits(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Rank the rows of ``find_range_hits`` by distance and then by hash, and add each hash's latest URL."""

    def rank_hits(probes: Hashes, catalog: Hashes) -> DataFrame:
        probe_keys = ["probe_hash_hex", "probe_radius"]
        hits = within(probes, catalog).selectExpr(
            *probe_keys, "distance", "hash_hex", "last_url AS url"
        )
        return with_row_number(
            hits, probe_keys, ["distance", "hash_hex"], "rank", largest=catalog.n_rows
        )

    valid_requests = validate_requests(requests).filter("reason IS NULL").distinct()
    hits = _join_hits_by_radius(
        valid_requests,
        _search_per_hash_size(
            valid_requests, partial(searchable_catalog, archive), rank_hits
        ),
        "inner",
    )
    return hits.select("request_id", "rank", "distance", "hash_hex", "url")


def verdicts(asked: DataFrame, get_catalog: Callable[[int], Hashes]) -> DataFrame:
    """Add ``status`` and the best hit's ``url`` and ``distance`` to deduplicated rows of ``validate_requests``."""
    best_hits = _search_per_hash_size(
        asked.filter("reason IS NULL"), get_catalog, nearest
    )
    status_expr = "CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN distance IS NULL THEN 'not_found' ELSE 'found' END"
    keep_cols = [
        column
        for column in asked.columns
        if column not in ("hash_size", "hash_hex", "radius", "reason")
    ]
    joined = _join_hits_by_radius(asked, best_hits, "left", lookup)
    return joined.selectExpr(
        *keep_cols, f"{status_expr} AS status", "last_url AS url", "distance"
    )


def find_best_matches(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return one result per request: its nearest archived image, or the status 'not_found' or 'invalid'."""
    return verdicts(
        validate_requests(requests).distinct(), partial(searchable_catalog, archive)
    )


def summarize_searches(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return, per hash size, the counts of searched hashes, requests, matched requests and hits, and URLs per hit."""
    valid_requests = validate_requests(requests).filter("reason IS NULL").distinct()
    hash_counts: dict[int, int] = {}

    def aggregate_hits(probes: Hashes, catalog: Hashes) -> DataFrame:
        hash_counts[catalog.form.hash_size] = catalog.n_rows
        probes = replace(
            probes, rows=probes.rows.withColumnRenamed("n_requests", "weight")
        )
        catalog = replace(
            catalog, rows=catalog.rows.withColumnRenamed("n_urls", "weight")
        )
        return aggregate(
            find_weighted_hits(probes, catalog),
            ["probe_hash_id", "probe_radius"],
            "max(probe_weight) AS n_found",
            "sum(probe_weight) AS n_hits",
            "sum(double(probe_weight) * weight) AS n_urls",
        )

    hit_counts = _search_per_hash_size(
        valid_requests, partial(searchable_catalog, archive), aggregate_hits
    )
    counts = union_all(
        [
            hit_counts,
            valid_requests.selectExpr("hash_size", "1L AS n_requests"),
            _hash_counts_to_df(valid_requests, hash_counts),
        ]
    )
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("n_hashes", "n_requests", "n_found", "n_hits")
    )
    return aggregate(
        counts, ["hash_size"], *sum_exprs, "sum(n_urls) / sum(n_hits) AS urls_per_hit"
    )


def _hash_counts_to_df(df: DataFrame, hash_counts: Mapping[int, int]) -> DataFrame:
    values = ", ".join(
        f"({hash_size}, {count}L)" for hash_size, count in hash_counts.items()
    )
    return df.sparkSession.sql(f"VALUES {values} AS sizes(hash_size, n_hashes)")


def find_exact_matches(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return, per valid request, the number of archived URLs with an identical hash, and the latest of them."""
    request_hashes = (
        filter_valid_hashes(requests).select("request_id", "hash_hex").distinct()
    )
    catalog = summarize_urls(get_hash_url_history(filter_valid_hashes(archive))).select(
        "hash_hex", "n_urls", "last_url"
    )
    joined = lookup(request_hashes, catalog, ["hash_hex"], "left")
    return joined.selectExpr(
        "request_id", "coalesce(n_urls, 0) AS n_urls", "last_url AS url"
    )


def find_nearest_urls(
    requests: DataFrame, archive: DataFrame, k: int = 10, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Return each request's k nearest URLs within the radius, by their current hash. Ties are broken by URL.

    A hash can contribute at most k results, so only its first k URLs are searched.
    """
    request_hashes = get_request_hashes(requests)
    candidates = top_k_per_group(
        get_current_hashes(archive, [FULL_SIZE]), ["hash_hex"], ["url"], k
    )
    probes, corpus = run_in_parallel(
        request_hashes.sparkSession,
        lambda: Hashes.distinct(request_hashes),
        lambda: Hashes.of(
            aggregate(candidates, ["hash_hex"], "collect_list(url) AS urls")
        ),
    )
    hits = within(probes, corpus, radius, TopKSpec(k, "array_min(urls)"))
    hits = hits.selectExpr("probe_hash_hex", "distance", "explode(urls) AS url")
    top_hits = top_k_per_group(hits, ["probe_hash_hex"], ["distance", "url"], k)
    return hand_out(request_hashes, top_hits).select(
        "request_id", "rank", "url", "distance"
    )


def rank_most_matched(
    requests: DataFrame, archive: DataFrame, k: int = 100, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Rank the top k archived hashes by number of matching requests."""
    probes, catalog = run_in_parallel(
        requests.sparkSession,
        lambda: count_requests_per_probe(requests),
        lambda: searchable_catalog(archive),
    )
    match_counts = aggregate(
        within(probes, catalog, radius),
        ["hash_hex", "last_url"],
        "sum(probe_n_requests) AS n_requests",
        "sum(if(distance = 0, probe_n_requests, 0)) AS n_identical",
    )
    top_hashes = match_counts.orderBy(F.desc("n_requests"), "hash_hex").limit(k)
    return top_hashes.selectExpr(
        "row_number() OVER (ORDER BY n_requests DESC, hash_hex) AS rank", "*"
    )


def score_claims(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute each request's Hamming distance to the current hash of ``compare_url``, its claimed original."""
    claims = checked_hashes(requests.filter("compare_url IS NOT NULL"))
    claims = claims.select(
        "request_id", "compare_url", "is_copy", "hash_size", "hash_hex", "reason"
    ).distinct()
    references = get_current_hashes(archive).selectExpr(
        "url AS compare_url", "hash_size AS their_size", "hash_hex AS theirs"
    )
    status_expr = (
        "CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN theirs IS NULL THEN 'unknown_url' "
        "WHEN their_size != hash_size THEN 'size_mismatch' ELSE 'scored' END AS status"
    )
    distance_cases = (
        f"WHEN status = 'scored' AND hash_size = {n} THEN {hex_hamming_distance('hash_hex', 'theirs', n)}"
        for n in HASH_SIZES
    )
    joined = lookup(claims, references, ["compare_url"], "left").selectExpr(
        "*", status_expr
    )
    return joined.selectExpr(
        "request_id",
        "compare_url",
        "is_copy",
        "hash_size",
        "status",
        f"CASE {' '.join(distance_cases)} END AS distance",
    )
