"""Streaming queries over search requests that are already hashed.

Results that later micro-batches can change are stored as small deltas, which are merged on read by the readers
in this module and consolidated by compaction.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE
from pixeltwin.operators.archive import checked_hashes
from pixeltwin.operators.hamming_join import within
from pixeltwin.operators.hash_keys import (
    Hashes,
    HashFormat,
    choose_index_tier,
    generate_mask_keys,
    with_search_columns,
)
from pixeltwin.operators.ownership import first_claims
from pixeltwin.operators.relational import aggregate, first_per_group, union_all
from pixeltwin.operators.search import validate_requests, join_unbounded_hits, verdicts
from pixeltwin.operators.skew import lookup
from pixeltwin.plans.full_index import load_index
from pixeltwin.runtime import CountedRows, materialize
from pixeltwin.sources.snapshots import Draft, Snapshot
from pixeltwin.sources.upserts import filter_by_keys
from pixeltwin.streaming.runner import start

_REQUEST_KEY_COLUMNS = ("request_id", "requested_at", "hash_size", "hash_hex")
_REQUEST_ORDER = ("requested_at", "request_id")

# Keys for the incremental request index are generated only once, so their masks are sized for this many hashes.
EXPECTED_HASHES = 10**11

VERDICTS_SCHEMA = "request_id bigint, status string, url string, distance int"
HOURLY_STATS_SCHEMA = (
    "hour_start timestamp, n_requests bigint, n_invalid bigint, n_found bigint"
)
ALERTS_SCHEMA = "request_id bigint, hash_hex string, distance int, image_uid string, owner_id string"
ANSWERS_SCHEMA = (
    "request_id bigint, distance int, earlier_at timestamp, earlier_id bigint"
)


def _validate_any_size(batch: DataFrame) -> DataFrame:
    return validate_requests(batch, keep=["requested_at"])


def _validate_full_size(batch: DataFrame) -> DataFrame:
    return checked_hashes(batch.select(*_REQUEST_KEY_COLUMNS), [FULL_SIZE])


def _compute_verdicts(
    accepted: CountedRows, rejected: DataFrame, index: str
) -> DataFrame:
    """Search a stored index of both hash sizes. It is reloaded on each call, so it can be rebuilt between batches."""
    return verdicts(
        union_all([accepted.rows, rejected]),
        partial(load_index, rejected.sparkSession, index),
    )


def start_verdicts(
    requests: DataFrame, index: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append one row per request to ``verdicts``: its nearest archived image, 'not_found' or 'invalid'."""

    def process_batch(draft: Draft, accepted: CountedRows, rejected: DataFrame) -> None:
        draft.append(
            verdicts=_compute_verdicts(accepted, rejected, index).drop("requested_at")
        )

    return start(
        requests,
        output,
        _validate_any_size,
        _REQUEST_KEY_COLUMNS,
        process_batch,
        interval,
    )


def read_verdicts(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("verdicts", or_empty=VERDICTS_SCHEMA)


def _aggregate_hourly_stats(hourly_counts: DataFrame) -> DataFrame:
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("n_requests", "n_invalid", "n_found")
    )
    return aggregate(hourly_counts, ["hour_start"], *sum_exprs)


def start_match_rate(
    requests: DataFrame, index: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hours``: the total, invalid and matched request counts per UTC hour."""

    def process_batch(draft: Draft, accepted: CountedRows, rejected: DataFrame) -> None:
        counts = _compute_verdicts(accepted, rejected, index).selectExpr(
            "timestamp_seconds(unix_seconds(requested_at) - pmod(unix_seconds(requested_at), 3600)) AS hour_start",
            "1L AS n_requests",
            "bigint(status = 'invalid') AS n_invalid",
            "bigint(status = 'found') AS n_found",
        )
        draft.write(
            hours=_aggregate_hourly_stats(
                counts.union(draft.read("hours", or_empty=HOURLY_STATS_SCHEMA))
            )
        )

    return start(
        requests,
        output,
        _validate_any_size,
        _REQUEST_KEY_COLUMNS,
        process_batch,
        interval,
    )


def read_match_rate(snapshot: Snapshot) -> DataFrame:
    hourly_stats = snapshot.read("hours", or_empty=HOURLY_STATS_SCHEMA)
    return hourly_stats.selectExpr(
        "*", "try_divide(n_found, n_requests - n_invalid) AS match_rate"
    )


def start_owner_alerts(
    requests: DataFrame,
    archive: DataFrame,
    owners: DataFrame,
    output: str,
    radius: int = DEFAULT_RADIUS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a row to ``alerts`` whenever a request matches a registered image, with its earliest registered owner."""
    registered_hashes = Hashes.of(first_claims(archive, owners)).keyed(radius)

    def process_batch(draft: Draft, accepted: CountedRows, _: DataFrame) -> None:
        hits = within(Hashes.distinct(accepted.rows), registered_hashes, radius)
        hits = hits.select(
            "probe_hash_hex", "hash_hex", "distance", "image_uid", "owner_id"
        )
        alerts = join_unbounded_hits(
            accepted.rows.select("request_id", "hash_hex"), hits
        )
        draft.append(
            alerts=alerts.select(
                "request_id", "hash_hex", "distance", "image_uid", "owner_id"
            )
        )

    return start(
        requests,
        output,
        _validate_full_size,
        _REQUEST_KEY_COLUMNS,
        process_batch,
        interval,
    )


def read_owner_alerts(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("alerts", or_empty=ALERTS_SCHEMA)


def _select_best_candidates(offers: DataFrame) -> DataFrame:
    return first_per_group(
        offers,
        ["request_id"],
        ["distance IS NULL", "distance", "earlier_at", "earlier_id"],
    )


def _first_per_hash(requests: DataFrame) -> DataFrame:
    return first_per_group(requests, ["hash_hex"], _REQUEST_ORDER)


def _find_exact_candidates(requests: DataFrame, earliest: DataFrame) -> DataFrame:
    """Match each request to the earliest request with the same hash. The earliest itself gets a null match."""
    earliest = earliest.selectExpr(
        "hash_hex", "requested_at AS first_at", "request_id AS first_id"
    )
    return lookup(requests, earliest, ["hash_hex"]).selectExpr(
        "request_id",
        "if(request_id = first_id, NULL, 0) AS distance",
        "first_at AS earlier_at",
        "nullif(first_id, request_id) AS earlier_id",
    )


def _find_similar_candidates(
    new_hashes: Hashes, indexed_hashes: Hashes, radius: int
) -> DataFrame:
    """For each near-duplicate pair, match the later request to the earlier one, regardless of arrival order."""
    probe_struct = (
        "struct(probe_requested_at AS requested_at, probe_request_id AS request_id)"
    )
    pair_structs = f"struct(requested_at, request_id), {probe_struct}"
    similar_pairs = within(new_hashes, indexed_hashes, radius).filter("distance > 0")
    return similar_pairs.selectExpr(
        f"greatest({pair_structs}).request_id AS request_id",
        "distance",
        f"least({pair_structs}).requested_at AS earlier_at",
        f"least({pair_structs}).request_id AS earlier_id",
    )


def _search_then_index(
    radius: int, draft: Draft, accepted: CountedRows, _: DataFrame
) -> None:
    columns = ["hash_hex", *_REQUEST_ORDER]
    n_existing = draft.n_rows("firsts")
    requests = accepted.rows.select(*columns)
    combined = requests.selectExpr("*", "true AS is_new")
    if n_existing:
        existing = filter_by_keys(draft.counted("firsts"), accepted, "hash_hex")
        existing = materialize(existing.selectExpr(*columns, "false AS is_new")).rows
        combined = combined.union(existing)
    earliest = _first_per_hash(combined)
    new_earliest = draft.add(
        "firsts",
        with_search_columns(earliest.filter("is_new").select(*columns), HashFormat()),
    )

    if n_existing:
        # Only scan the stored requests if a late-arriving request supersedes the earliest one for its hash.
        superseded = (
            existing.join(new_earliest, "hash_hex", "left_semi")
            .select("hash_hex")
            .distinct()
        )
        if not superseded.isEmpty():
            requests = requests.union(
                lookup(
                    draft.read("arrivals").select(*columns), superseded, ["hash_hex"]
                )
            )
    new_hashes = Hashes.stored(
        new_earliest, draft.n_rows("firsts") - n_existing, HashFormat()
    )
    tier = choose_index_tier(new_hashes.form, radius, EXPECTED_HASHES)
    draft.append(
        keys=generate_mask_keys(
            new_hashes.rows, new_hashes.form, [tier]
        ).sortWithinPartitions("key")
    )
    index = replace(
        Hashes.stored(*draft.counted("firsts"), new_hashes.form),
        keys=draft.read("keys"),
        tier=tier,
    )
    similar = _find_similar_candidates(new_hashes, index, radius)
    draft.properties.update(radius=radius)
    draft.append(
        answers=_select_best_candidates(
            _find_exact_candidates(requests, earliest).union(similar)
        )
    )


def start_seen_before(
    requests: DataFrame,
    output: str,
    radius: int = DEFAULT_RADIUS,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each request against all earlier requests, then add it to the incremental index.

    Only the earliest request per hash can be returned as a match, so the ``firsts`` index stores only those.
    Every other request matches the earliest request with the same hash. Late-arriving requests can only improve
    a match, so ``answers`` accumulates candidates and the best one is selected on read.
    """
    Snapshot.latest(requests.sparkSession, output).require(radius=radius)
    handler = partial(_search_then_index, radius)
    merge_fns = {"answers": _select_best_candidates, "firsts": _first_per_hash}
    return start(
        requests,
        output,
        _validate_full_size,
        _REQUEST_KEY_COLUMNS,
        handler,
        interval,
        merge_fns,
    )


def read_seen_before(snapshot: Snapshot) -> DataFrame:
    return _select_best_candidates(
        snapshot.read("answers", or_empty=ANSWERS_SCHEMA)
    ).select("request_id", "earlier_id", "distance")
