"""Build and search the lossless index, which stores full hashes and all of their URLs.

For each hash size n, ``catalog_<n>`` holds one searchable row per distinct hash and ``keys_<n>`` holds the join
keys of those hashes for radii up to the recorded ``max_radius``. Keys for single-word hashes are cheaper to
compute than to read, so they are not stored. A picture index also has a ``fingerprints`` table with one entry per
URL, which lets ``plans.index_updates`` update it in place.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE
from pixeltwin.operators.archive import (
    get_hash_url_history,
    invalid_hashes,
    summarize_urls,
    filter_valid_hashes,
)
from pixeltwin.operators.hash_keys import (
    Hashes,
    HashFormat,
    MaskTier,
    choose_index_tier,
    generate_mask_keys,
    with_search_columns,
)
from pixeltwin.operators.logs import format_report_lines
from pixeltwin.operators.pictures import (
    compute_hex_fingerprints,
    compute_multi_size_fingerprints,
)
from pixeltwin.operators.pruning import sort_for_data_skipping
from pixeltwin.operators.relational import aggregate, first_per_group
from pixeltwin.operators.search import (
    find_nearest_hits,
    join_unbounded_hits,
    get_request_hashes,
    find_ranked_hits,
    summarize_searches,
)
from pixeltwin.plans.ingest import with_checksum
from pixeltwin.runtime import CountedRows, materialize, repartition_small_input
from pixeltwin.sources.objects import ObjectSource, open_object_store, read_manifest
from pixeltwin.sources.snapshots import (
    QUARANTINE,
    Draft,
    IncompatibleSnapshot,
    Snapshot,
    publish,
)

log = logging.getLogger(__name__)

# Uploads sort last, by upload time and then ID. All other entries sort by manifest line or ingestion order.
ENTRY_ORDER = ("uploaded_at", "seq")


def to_index_entries(df: DataFrame, draft: Draft, *extra_cols: str) -> DataFrame:
    """Convert ``(url, hash_size, hash_hex, seq)`` rows to the ``fingerprints`` schema, tagged with the next version."""
    defaults = {"uploaded_at": "timestamp(NULL)", "first_seq": "seq"}
    optional_cols = (
        name if name in df.columns else f"{default} AS {name}"
        for name, default in defaults.items()
    )
    version_cols = (
        f"{draft.version + 1} AS {name}" for name in ("added_in", "changed_in")
    )
    return df.selectExpr(
        "url",
        "hash_size",
        "hash_hex",
        "seq",
        *optional_cols,
        *version_cols,
        *extra_cols,
    )


def build_entry_catalog(entries: DataFrame) -> DataFrame:
    return summarize_urls(
        entries, "struct(uploaded_at, first_seq, url)", "struct(uploaded_at, seq, url)"
    )


def add_index(
    draft: Draft,
    catalogs: Mapping[int, DataFrame],
    max_radius: int = DEFAULT_RADIUS,
    averaged: bool = False,
    **tables: DataFrame,
) -> None:
    """Add an index with one catalog per hash size to a draft, along with any extra tables.

    The index tables are globally sorted for data skipping, so a search for a few pictures reads only a few pages.
    """
    for size, catalog in catalogs.items():
        tables[f"catalog_{size}"] = sort_for_data_skipping(
            with_search_columns(catalog, HashFormat(size)), "hash_id"
        )
    draft.write(**tables)
    masks = {}
    for size in (size for size in catalogs if not HashFormat(size).narrow):
        hashes = Hashes.stored(*draft.counted(f"catalog_{size}"), HashFormat(size))
        tier = choose_index_tier(hashes.form, max_radius, hashes.n_rows)
        keys = generate_mask_keys(hashes.rows, hashes.form, [tier])
        draft.write(**{f"keys_{size}": sort_for_data_skipping(keys, "key", "hash_id")})
        masks[str(size)] = [f"{mask:x}" for mask in tier.masks]
    draft.properties.update(
        hash_sizes=list(catalogs),
        rounded=False,
        averaged=averaged,
        max_radius=max_radius,
        masks=masks,
    )


def index_fingerprints(
    df: DataFrame,
    output: str,
    hash_format: HashFormat,
    max_radius: int = DEFAULT_RADIUS,
) -> Snapshot:
    """Index ``(url, seq, hash_hex, reason)`` rows, one per URL. Rows with a non-null ``reason`` are quarantined."""
    draft = Draft.fresh(df.sparkSession, output)
    entries = to_index_entries(
        df.selectExpr("*", f"{hash_format.hash_size} AS hash_size"), draft, "reason"
    )
    fingerprints, _ = draft.screen("fingerprints", entries, ["url"])
    add_index(
        draft,
        {hash_format.hash_size: build_entry_catalog(fingerprints.rows)},
        max_radius,
        hash_format.averaged,
    )
    return draft.commit()


def build_full_index(
    spark: SparkSession,
    manifest: DataFrame | str,
    objects: ObjectSource,
    output: str,
    hash_size: int = FULL_SIZE,
    max_radius: int = DEFAULT_RADIUS,
    averaged: bool = False,
) -> Snapshot:
    """Fingerprint and index each picture in the manifest once. Missing and unreadable files are quarantined.

    ``averaged`` thumbnails suit photographs, whose copies are often recompressed. Searches inherit this setting.
    """
    manifest = read_manifest(spark, manifest)
    hash_format = HashFormat(hash_size, averaged=averaged)
    urls, n_urls = materialize(
        aggregate(manifest, ["url"], "min(line_no) AS first_seq", "max(line_no) AS seq")
    )
    hashed = compute_hex_fingerprints(
        open_object_store(spark, objects).pictures(urls, n_urls), hash_format, ["url"]
    )
    fingerprints = urls.join(hashed, "url", "left").selectExpr(
        "* EXCEPT (reason)",
        "if(hash_hex IS NULL, coalesce(reason, 'missing'), NULL) AS reason",
    )
    return index_fingerprints(fingerprints, output, hash_format, max_radius)


def index_archive(
    archive: DataFrame,
    output: str,
    sizes: Sequence[int] = (FULL_SIZE,),
    max_radius: int = DEFAULT_RADIUS,
) -> Snapshot:
    """Index the hashes of the given sizes from a table of precomputed fingerprints."""
    catalogs = {
        size: summarize_urls(get_hash_url_history(filter_valid_hashes(archive, [size])))
        for size in sizes
    }
    add_index(draft := Draft.fresh(archive.sparkSession, output), catalogs, max_radius)
    return draft.commit()


def get_stored_tier(index: Snapshot, hash_size: int) -> MaskTier | None:
    """Return the mask tier used to generate the index's keys for a hash size, or None if no keys are stored."""
    masks = index.properties["masks"].get(str(hash_size))
    return masks and MaskTier(
        index.properties["max_radius"], [int(mask, 16) for mask in masks]
    )


def load_index(
    spark: SparkSession,
    location: str,
    hash_size: int = FULL_SIZE,
    radius: int | None = None,
) -> Hashes:
    """Load a stored index. Raises if its hash size or rounding differs, or if its keys do not cover ``radius``."""
    index = Snapshot.load(spark, location, rounded=False)
    if hash_size not in index.properties.get("hash_sizes", ()):
        raise IncompatibleSnapshot(
            f"{location} holds no index of hash size {hash_size}"
        )
    if radius is not None and radius > (max_radius := index.properties["max_radius"]):
        raise IncompatibleSnapshot(
            f"{location} serves radii up to {max_radius}, not {radius}"
        )
    hash_format = HashFormat(
        hash_size, averaged=index.properties.get("averaged", False)
    )
    hashes = Hashes.stored(*index.counted(f"catalog_{hash_size}"), hash_format)
    tier = get_stored_tier(index, hash_size)
    return (
        replace(hashes, keys=index.read(f"keys_{hash_size}"), tier=tier)
        if tier
        else hashes
    )


def compute_key_collision_histogram(
    spark: SparkSession, index: str, hash_size: int = FULL_SIZE
) -> DataFrame:
    """Return a histogram of hashes per join key. A search compares a probe with every hash that shares its key."""
    hashes = load_index(spark, index, hash_size)
    tier = hashes.tier or choose_index_tier(
        hashes.form, Snapshot.load(spark, index).properties["max_radius"], hashes.n_rows
    )
    key_counts = aggregate(
        generate_mask_keys(hashes.rows, hashes.form, [tier]),
        ["key"],
        "count(*) AS hashes_per_key",
    )
    return aggregate(key_counts, ["hashes_per_key"], "count(*) AS n_keys")


def hash_uploads(
    uploads: DataFrame, hash_format: HashFormat
) -> tuple[CountedRows, DataFrame]:
    """Return deduplicated ``(upload_id, hash_hex)`` for valid uploads and ``(upload_id, reason)`` for rejected ones."""
    hashed = compute_hex_fingerprints(
        repartition_small_input(uploads), hash_format, ["upload_id"]
    )
    hashed, n_uploads = materialize(hashed.distinct())
    valid = CountedRows(hashed.filter("reason IS NULL").drop("reason"), n_uploads)
    return valid, hashed.filter("reason IS NOT NULL").drop("hash_hex")


def search_full_index(
    index: str,
    uploads: DataFrame,
    output: str,
    radius: int = DEFAULT_RADIUS,
    hash_size: int = FULL_SIZE,
) -> Snapshot:
    """Write ``hits``: every indexed hash within the radius of each uploaded picture, nearest first."""
    catalog = load_index(uploads.sparkSession, index, hash_size, radius)
    (queries, _), rejected = hash_uploads(uploads, catalog.form)
    hits = join_unbounded_hits(
        queries,
        find_ranked_hits(Hashes.distinct(queries, catalog.form), catalog, radius),
    )
    return publish(output, {"hits": hits, QUARANTINE: rejected}, radius=radius)


def find_request_hits(
    requests: DataFrame, catalog: Hashes, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Rank the catalog's hashes within the radius of each request that has a valid hash of the catalog's size."""
    probes = Hashes.distinct(
        filter_valid_hashes(requests, [catalog.form.hash_size]), catalog.form
    )
    queries = get_request_hashes(requests, catalog.form.hash_size)
    return join_unbounded_hits(queries, find_ranked_hits(probes, catalog, radius))


def write_request_hits(
    index: str,
    requests: DataFrame,
    output: str,
    radius: int = DEFAULT_RADIUS,
    hash_size: int = FULL_SIZE,
) -> Snapshot:
    """Write ``hits`` for pre-hashed requests, and quarantine those without a valid hash of the given size."""
    hits = find_request_hits(
        requests, load_index(requests.sparkSession, index, hash_size, radius), radius
    )
    return publish(
        output,
        {"hits": hits, QUARANTINE: invalid_hashes(requests, [hash_size]).distinct()},
        radius=radius,
    )


def write_report(
    requests: DataFrame, catalog: Hashes, output: str, radius: int = DEFAULT_RADIUS
) -> Snapshot:
    """Write each request's ``hits`` as records, and as human-readable ``lines`` that end with its verdict."""
    draft = Draft.fresh(requests.sparkSession, output)
    hits = draft.add("hits", find_request_hits(requests, catalog, radius))
    request_ids = (
        filter_valid_hashes(requests, [catalog.form.hash_size])
        .select("request_id")
        .distinct()
    )
    draft.write(lines=format_report_lines(request_ids, hits))
    return draft.commit(radius=radius)


def write_search_summary(
    requests: DataFrame, archive: DataFrame, output: str
) -> Snapshot:
    """Write the ``summary`` of a batch of searches. The elapsed time is logged and stored as a snapshot property."""
    draft = Draft.fresh(requests.sparkSession, output)
    start_time = time.monotonic()
    draft.write(summary=summarize_searches(requests, archive))
    elapsed = time.monotonic() - start_time
    log.info("the batch of searches took %.3f seconds", elapsed)
    return draft.commit(elapsed_seconds=elapsed)


def export_matches(
    index: str,
    uploads: DataFrame,
    objects: ObjectSource,
    output: str,
    radius: int = DEFAULT_RADIUS,
    hash_size: int = FULL_SIZE,
) -> Snapshot:
    """Copy the stored picture that best matches each upload into the ``files`` table, deduplicated by URL."""
    spark = uploads.sparkSession
    catalog = load_index(spark, index, hash_size, radius)
    queries, rejected = hash_uploads(uploads, catalog.form)
    matched_urls = find_nearest_hits(queries, catalog, radius).selectExpr(
        "last_url AS url"
    )
    draft = Draft.fresh(spark, output)
    draft.write(
        matches=aggregate(matched_urls, ["url"], "count(*) AS n_uploads"),
        quarantine=rejected,
    )
    draft.write(
        files=with_checksum(
            open_object_store(spark, objects).fetch(*draft.counted("matches"))
        )
    )
    return draft.commit(radius=radius)


def search_mirrored(
    index: str,
    uploads: DataFrame,
    radius: int = DEFAULT_RADIUS,
    hash_size: int = FULL_SIZE,
) -> DataFrame:
    """Search for each upload and its horizontal mirror image, and return the nearest hit across both."""
    catalog = load_index(uploads.sparkSession, index, hash_size, radius)
    views = compute_multi_size_fingerprints(
        repartition_small_input(uploads),
        [hash_size],
        True,
        ["upload_id"],
        catalog.form.averaged,
    )
    queries = materialize(
        views.selectExpr(
            "upload_id", "posexplode(hashes) AS (view_no, hash_hex)"
        ).distinct()
    )
    hits = find_nearest_hits(queries, catalog, radius).drop(
        "probe_hash_hex", "hash_hex"
    )
    best_hits = first_per_group(hits, ["upload_id"], ["distance", "view_no"])
    return best_hits.selectExpr(
        "upload_id", "view_no = 1 AS mirrored", "distance", "last_url AS url"
    )
