"""Maintenance jobs for stored fingerprints and ownership records. They never modify their inputs."""

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import FULL_SIZE, HASH_SIZES
from pixeltwin.operators import ownership
from pixeltwin.operators.archive import (
    get_current_hashes,
    get_hash_url_history,
    invalid_hashes,
    summarize_urls,
    filter_valid_hashes,
)
from pixeltwin.operators.hash_keys import HashFormat
from pixeltwin.operators.pictures import compute_hex_fingerprints
from pixeltwin.operators.relational import aggregate
from pixeltwin.plans.full_index import add_index, to_index_entries, build_entry_catalog
from pixeltwin.plans.index_updates import require_compatible_index, upsert_entries
from pixeltwin.runtime import materialize
from pixeltwin.sources.objects import ObjectSource, open_object_store, read_manifest
from pixeltwin.sources.snapshots import Draft, Snapshot
from pixeltwin.sources.upserts import append_new_rows, replace_rows

# Target number of files per commit, and maximum number of commits per refresh.
FILES_PER_STEP = 20_000_000
MAX_STEPS = 100


def write_catalog(archive: DataFrame, output: str) -> Snapshot:
    """Write ``urls``, the URL history of each hash, and ``catalog``, one summary row per hash."""
    draft = Draft.fresh(archive.sparkSession, output)
    draft.write(
        urls=get_hash_url_history(filter_valid_hashes(archive)),
        quarantine=invalid_hashes(archive).distinct(),
    )
    draft.write(catalog=summarize_urls(draft.read("urls")))
    return draft.commit(rounded=False)


def merge_fingerprints(location: str, batch: DataFrame) -> Snapshot:
    """Upsert a batch into a lossless index, keeping the highest ``seq`` per URL. The first merge creates the index.

    Rows without a valid hash of one of the index's sizes are added to ``invalid_hashes``.
    """
    draft = Draft.latest(batch.sparkSession, location).require(averaged=False)
    sizes = draft.properties.get("hash_sizes", HASH_SIZES)
    require_compatible_index(draft, sizes)
    upsert_entries(
        draft, to_index_entries(filter_valid_hashes(batch, sizes), draft), sizes
    )
    append_new_rows(draft, "invalid_hashes", invalid_hashes(batch, sizes))
    draft.compact()
    return draft.commit()


def read_merged_fingerprints(index: Snapshot) -> DataFrame:
    """Return each URL's fingerprint and the ``action`` that the last merge applied to it."""
    action_expr = f"CASE {index.version} WHEN added_in THEN 'inserted' WHEN changed_in THEN 'updated' ELSE 'kept' END"
    return index.read("fingerprints").selectExpr(
        "url", "seq", "hash_size", "hash_hex", f"{action_expr} AS action"
    )


def _publish_deletions(
    draft: Draft, owners: DataFrame, removed: DataFrame, refused: DataFrame
) -> Snapshot:
    draft.write(
        owners=owners.join(removed, "image_uid", "left_anti"),
        files_to_remove=removed.filter("removed_url IS NOT NULL").selectExpr(
            "image_uid", "removed_url AS url"
        ),
        refused=refused,
    )
    return draft.commit()


def delete_images(
    requests: DataFrame, owners: DataFrame, archive: DataFrame, output: str
) -> Snapshot:
    """Process image deletion requests, accepting only those made by the image's owner.

    Writes each request's ``outcomes``, the remaining ``owners``, the ``files_to_remove`` and the ``refused`` requests.
    """
    draft = Draft.fresh(requests.sparkSession, output)
    outcomes = draft.add(
        "outcomes", ownership.image_deletions(requests, owners, archive)
    )
    refused = outcomes.filter("outcome = 'refused'").selectExpr(
        "delete_id", "image_uid", "'not_the_owner' AS reason"
    )
    return _publish_deletions(
        draft, owners, outcomes.filter("outcome = 'deleted'"), refused
    )


def delete_accounts(
    requests: DataFrame, owners: DataFrame, archive: DataFrame, output: str
) -> Snapshot:
    """Process account deletion requests, accepting only those made by the administrator.

    Writes the ``removed`` records, the remaining ``owners``, the ``files_to_remove`` and the ``refused`` requests.
    """
    draft = Draft.fresh(requests.sparkSession, output)
    removed = draft.add(
        "removed", ownership.account_deletions(requests, owners, archive)
    )
    refused = (
        ownership.validate_account_delete_requests(requests)
        .filter("reason IS NOT NULL")
        .distinct()
    )
    return _publish_deletions(draft, owners, removed, refused)


def purge_deleted(
    archive: DataFrame, owners: DataFrame, requests: DataFrame, output: str
) -> Snapshot:
    """Write ``fingerprints`` and a lossless index without the deleted pictures, plus per-hash ``changes``.

    A hash remains searchable as long as at least one URL still references it.
    """
    flagged = ownership.with_removed_flag(
        get_current_hashes(archive), ownership.get_deleted_images(requests, owners)
    )
    flagged = materialize(flagged).rows
    draft = Draft.fresh(archive.sparkSession, output)
    remaining = to_index_entries(flagged.filter("NOT removed"), draft)
    changes = aggregate(
        flagged,
        ["hash_hex"],
        "count_if(removed) AS n_removed",
        "count_if(NOT removed) AS n_left",
        "max_by(url, if(removed, NULL, seq)) AS last_url",
    )
    catalogs = {
        size: build_entry_catalog(remaining.filter(f"hash_size = {size}"))
        for size in HASH_SIZES
    }
    add_index(draft, catalogs, fingerprints=remaining, changes=changes)
    return draft.commit()


def read_refreshed_fingerprints(snapshot: Snapshot) -> DataFrame:
    """Return ``(url, modified_at, hash_hex, run_no)`` for the readable files stored by ``refresh_fingerprints``."""
    return (
        snapshot.read("files")
        .filter("hash_hex IS NOT NULL")
        .select("url", "modified_at", "hash_hex", "run_no")
    )


def _split_time_ranges(changed: DataFrame, n_steps: int) -> list[tuple[int, int]]:
    """Split the modification times into inclusive microsecond ranges with roughly equal file counts."""
    quantiles = ", ".join(f"{step / n_steps}D" for step in range(n_steps + 1))
    bounds = changed.selectExpr(
        f"percentile_approx(unix_micros(modified_at), array({quantiles}))"
    ).collect()[0][0]
    return (
        [
            (lower + 1, upper)
            for lower, upper in pairwise([bounds[0] - 1, *sorted(set(bounds[1:]))])
        ]
        if bounds
        else []
    )


def refresh_fingerprints(
    spark: SparkSession,
    manifest: DataFrame | str,
    objects: ObjectSource,
    location: str,
    hash_size: int = FULL_SIZE,
    files_per_step: int = FILES_PER_STEP,
) -> Snapshot:
    """Incrementally refresh a lossless index: hash only new or modified manifest files, and drop removed ones.

    Unreadable files are tracked too, so they are not decoded again. Work is committed in steps, and an
    interrupted run resumes from the last commit. If nothing has changed, no new version is committed.
    """
    draft = Draft.latest(spark, location).require(hash_size=hash_size)
    store = open_object_store(spark, objects)
    finished_runs = draft.properties.get("finished_runs", 0)
    changed = store.stat(read_manifest(spark, manifest))
    if "files" in draft:
        changed = changed.join(
            draft.read("files").selectExpr("url", "modified_at AS known_at"),
            "url",
            "full",
        )
        changed = changed.filter("modified_at IS DISTINCT FROM known_at").drop(
            "known_at"
        )
    changed, n_changed = materialize(changed)
    if draft.version and not n_changed:
        return Snapshot.load(spark, location)

    time_ranges = _split_time_ranges(
        changed, min(MAX_STEPS, ceil(max(n_changed, 1) / files_per_step))
    ) or [(0, -1)]
    for time_range in time_ranges:
        is_last = time_range == time_ranges[-1]
        keys = changed.filter(
            f"unix_micros(modified_at) BETWEEN {time_range[0]} AND {time_range[1]}"
        )
        pictures = store.written_between(*time_range).pictures(keys, n_changed)
        hashed = compute_hex_fingerprints(pictures, HashFormat(hash_size), ["url"])
        step_changes = (
            keys.union(changed.filter("modified_at IS NULL")) if is_last else keys
        )
        files = materialize(
            step_changes.join(hashed, "url", "left").selectExpr(
                "*", f"{finished_runs + 1} AS run_no"
            )
        )
        replace_rows(
            draft, "files", files, "url", files.rows.filter("modified_at IS NOT NULL")
        )
        entries = files.rows.selectExpr(
            "*", f"{hash_size} AS hash_size", "unix_micros(modified_at) AS seq"
        )
        upsert_entries(
            draft, to_index_entries(entries, draft), [hash_size], latest_wins=False
        )
        draft.append(
            quarantine=files.rows.filter("reason IS NOT NULL").select(
                "url", "modified_at", "run_no", "reason"
            )
        )
        draft.compact()
        snapshot = draft.commit(
            hash_size=hash_size, finished_runs=finished_runs + is_last
        )
    return snapshot
