"""Incrementally update a lossless index in place. Every commit is searchable; unaffected files are not rewritten."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from pixeltwin.functions.hashes import FULL_SIZE
from pixeltwin.functions.urls import UPLOAD_PREFIX
from pixeltwin.operators.hash_keys import (
    Hashes,
    HashFormat,
    generate_mask_keys,
    with_search_columns,
)
from pixeltwin.operators.pictures import compute_hex_fingerprints
from pixeltwin.operators.pruning import pruned
from pixeltwin.operators.relational import aggregate, last_per_group
from pixeltwin.plans.full_index import (
    ENTRY_ORDER,
    add_index,
    to_index_entries,
    build_entry_catalog,
    get_stored_tier,
)
from pixeltwin.runtime import (
    CountedRows,
    run_in_parallel,
    materialize,
    repartition_small_input,
)
from pixeltwin.sources.snapshots import Draft, IncompatibleSnapshot, Snapshot
from pixeltwin.sources.upserts import append_new_rows, replace_rows, filter_by_keys


def require_compatible_index(draft: Draft, sizes: Sequence[int]) -> None:
    """Raise unless the location is empty or holds a lossless index of these hash sizes with per-URL fingerprints."""
    draft.require(rounded=False, hash_sizes=list(sizes))
    if draft.version and "fingerprints" not in draft:
        raise IncompatibleSnapshot(
            f"{draft.location} keeps no fingerprint per url, so it can only be rebuilt"
        )


def _summarize_affected_hashes(draft: Draft, changes: CountedRows) -> CountedRows:
    """Recompute the catalog rows for the old and new hashes of changed entries, in one scan for all hash sizes.

    ``n_urls`` is null for a hash with no remaining URLs. ``is_new`` is true if the changes account for all its URLs.
    """
    key_cols = ["hash_hex", "hash_size"]
    stack_expr = "stack(2, hash_hex, hash_size, 1, earlier.hash_hex, earlier.hash_size, -1) AS (hash_hex, hash_size, gain)"
    deltas = CountedRows(
        changes.rows.selectExpr(stack_expr).dropna(), 2 * changes.n_rows
    )
    # Aggregate to one row per hash before joining, so a hash with many URLs does not skew the join.
    catalog = build_entry_catalog(
        pruned(draft.counted("fingerprints"), deltas, "hash_hex")
    )
    affected = aggregate(deltas.rows, key_cols, "sum(gain) AS gain").join(
        catalog.hint("merge"), key_cols, "left"
    )
    return materialize(
        affected.selectExpr("* EXCEPT (gain)", "n_urls = gain AS is_new")
    )


def _update_catalog(draft: Draft, hash_size: int, affected: CountedRows) -> None:
    """Apply the output of ``_summarize_affected_hashes`` to the catalog for one hash size.

    The join keys of deleted hashes are left in place and no longer match any catalog row.
    """
    hash_format = HashFormat(hash_size)
    table_name = f"catalog_{hash_size}"
    hashes = CountedRows(
        affected.rows.filter(f"hash_size = {hash_size}"), affected.n_rows
    )
    catalog, n_hashes = materialize(
        with_search_columns(hashes.rows.filter("n_urls IS NOT NULL"), hash_format)
    )
    if tier := get_stored_tier(draft, hash_size):
        keys = generate_mask_keys(
            Hashes.stored(catalog.filter("is_new"), n_hashes, hash_format).rows,
            hash_format,
            [tier],
        )
        draft.append(**{f"keys_{hash_size}": keys.orderBy("key", "hash_id")})
    replace_rows(
        draft,
        table_name,
        hashes,
        "hash_hex",
        catalog.drop("is_new"),
        order="hash_id",
        unique=True,
    )


def upsert_entries(
    draft: Draft, entries: DataFrame, sizes: Sequence[int], latest_wins: bool = True
) -> None:
    """Upsert ``to_index_entries`` rows into a draft's index, creating it if needed. A null hash deletes its URL.

    With ``latest_wins``, an entry replaces a stored one only if it sorts later by ``ENTRY_ORDER``, so batches can be
    replayed or applied out of order.
    """
    entries = last_per_group(entries, ["url"], ENTRY_ORDER)
    if "fingerprints" not in draft:
        # Cluster by hash size so that the scan for each catalog skips the rows of other sizes.
        stored = draft.add(
            "fingerprints",
            entries.filter("hash_hex IS NOT NULL").orderBy("hash_size", "url"),
        )
        return add_index(
            draft,
            {
                size: build_entry_catalog(stored.filter(f"hash_size = {size}"))
                for size in sizes
            },
        )

    batch = materialize(entries)
    existing = filter_by_keys(draft.counted("fingerprints"), batch, "url", unique=True)
    changes = batch.rows.join(
        existing.selectExpr("url", "struct(*) AS earlier"), "url", "left"
    )
    if latest_wins:
        incoming, stored = (
            f"struct({', '.join(prefix + column for column in ENTRY_ORDER)})"
            for prefix in ("", "earlier.")
        )
        changes = changes.filter(f"earlier IS NULL OR {incoming} > {stored}")
    changes = materialize(changes)
    if not changes.n_rows:
        return

    added_in_expr = "coalesce(earlier.added_in, added_in) AS added_in"
    updates = changes.rows.selectExpr("* EXCEPT (added_in, earlier)", added_in_expr)
    replace_rows(
        draft,
        "fingerprints",
        changes,
        "url",
        updates.filter("hash_hex IS NOT NULL"),
        unique=True,
    )
    affected = _summarize_affected_hashes(draft, changes)
    run_in_parallel(
        draft.spark,
        *(partial(_update_catalog, draft, size, affected) for size in sizes),
    )


def append_pictures(
    index: str, uploads: DataFrame, hash_size: int = FULL_SIZE
) -> Snapshot:
    """Add uploads to a lossless index. The latest upload for a file name replaces any entry with the same URL.

    Only the uploads are decoded. Those without a name or a readable picture are added to ``skipped_uploads``.
    """
    draft = Draft.load(uploads.sparkSession, index)
    require_compatible_index(draft, [hash_size])
    hash_format = HashFormat(hash_size, averaged=draft.properties["averaged"])
    hashed = compute_hex_fingerprints(
        repartition_small_input(uploads),
        hash_format,
        ["upload_id", "uploaded_at", "file_name"],
    )
    reason_expr = "if(file_name != '', reason, 'no_name') AS reason"
    hashed = materialize(hashed.selectExpr("* EXCEPT (reason)", reason_expr)).rows
    valid_uploads = hashed.filter("reason IS NULL").selectExpr(
        "*",
        f"concat('{UPLOAD_PREFIX}', file_name) AS url",
        f"{hash_size} AS hash_size",
        "upload_id AS seq",
    )
    upsert_entries(draft, to_index_entries(valid_uploads, draft), [hash_size])
    skipped_uploads = hashed.filter("reason IS NOT NULL").select(
        "upload_id", "file_name", "reason"
    )
    append_new_rows(draft, "skipped_uploads", skipped_uploads)
    draft.compact()
    return draft.commit()
