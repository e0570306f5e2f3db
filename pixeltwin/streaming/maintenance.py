"""Streaming upserts and deletes for snapshot tables. Each micro-batch rewrites only the affected files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pixeltwin.operators.archive import checked_hashes, get_latest_per_url
from pixeltwin.operators.ownership import get_deleted_images, get_rejected_requests
from pixeltwin.operators.pruning import pruned, should_prune
from pixeltwin.runtime import CountedRows, materialize
from pixeltwin.sources.snapshots import Draft, Snapshot, publish
from pixeltwin.sources.tables import SCHEMAS
from pixeltwin.sources.upserts import replace_rows, filter_by_keys
from pixeltwin.streaming.runner import start

_FINGERPRINT_COLUMNS = ("seq", "url", "hash_size", "hash_hex", "indexed_at")
_DELETE_REQUEST_COLUMNS = (
    "delete_id",
    "requested_at",
    "requester",
    "target_kind",
    "target_id",
)


def start_fingerprint_upserts(
    fingerprints: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream into ``fingerprints`` by URL, keeping the highest ``seq`` regardless of arrival order."""

    def process_batch(draft: Draft, accepted: CountedRows, _: DataFrame) -> None:
        updates = get_latest_per_url(accepted.rows)
        if "fingerprints" in draft:
            stored_df = filter_by_keys(
                draft.counted("fingerprints"), accepted, "url"
            ).selectExpr("url", "seq AS stored_seq")
            updates = (
                updates.join(stored_df, "url", "left")
                .filter("(seq > stored_seq) IS NOT FALSE")
                .drop("stored_seq")
            )
        updates = materialize(updates)
        replace_rows(draft, "fingerprints", updates, "url", updates.rows)

    return start(
        fingerprints,
        output,
        checked_hashes,
        _FINGERPRINT_COLUMNS,
        process_batch,
        interval,
    )


def read_fingerprints(snapshot: Snapshot) -> DataFrame:
    stored_df = snapshot.read("fingerprints", or_empty=SCHEMAS["archive_hashes"])
    return stored_df.select("url", "seq", "hash_size", "hash_hex", "indexed_at")


def _prune_owner_records(owners: CountedRows, requests: CountedRows) -> DataFrame:
    """Prune a large ownership table to the records that could match a micro-batch of requests."""
    if not should_prune(owners.n_rows, requests.n_rows):
        return owners.rows
    targets = CountedRows(
        requests.rows.selectExpr("target_id AS image_uid", "target_id AS owner_id"),
        requests.n_rows,
    )
    return materialize(
        pruned(owners, targets, "image_uid")
        .union(pruned(owners, targets, "owner_id"))
        .distinct()
    ).rows


def start_deletions(
    requests: DataFrame, owners: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Apply delete requests to ``owners``, a stored copy of the ownership table created on the first run.

    Authorized requests move records from ``owners`` to ``removed``; all others are appended to ``refused``.
    Authorization is checked against both ``owners`` and ``removed``, so arrival order does not matter.
    """
    if "owners" not in Snapshot.latest(requests.sparkSession, output):
        publish(output, {"owners": owners, "removed": owners.limit(0)})

    def validate_requests(batch_df: DataFrame) -> DataFrame:
        return batch_df.selectExpr(
            "*", "if(target_kind IN ('image', 'owner'), NULL, 'unknown_kind') AS reason"
        )

    def process_batch(
        draft: Draft, accepted: CountedRows, rejected_df: DataFrame
    ) -> None:
        active_df, deleted_df = (
            _prune_owner_records(draft.counted(name), accepted)
            for name in ("owners", "removed")
        )
        removed = materialize(
            active_df.join(get_deleted_images(accepted.rows, active_df), "image_uid")
        )
        refused_df = get_rejected_requests(
            accepted.rows, active_df.unionByName(deleted_df)
        ).unionByName(rejected_df)
        draft.append(removed=removed.rows, refused=refused_df)
        replace_rows(draft, "owners", removed, "image_uid", active_df.limit(0))

    return start(
        requests,
        output,
        validate_requests,
        _DELETE_REQUEST_COLUMNS,
        process_batch,
        interval,
    )


def read_remaining_owners(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("owners")
