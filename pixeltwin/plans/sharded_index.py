"""The sharded index: hashes rounded to 53 bits and stored in decimal, with one url per hash.

Its tables are ``shards``, one row per entry; ``shard_hashes``, the distinct hashes of each shard, used
for searching; and ``dictionary``, which maps each hash to the url of its latest entry. Rounded hashes cover only
the bottom rows of an image, so prefer ``plans.full_index`` for new collections.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.functions.decimals import decimal_to_hex
from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE
from pixeltwin.functions.urls import UPLOAD_PREFIX
from pixeltwin.operators import shards
from pixeltwin.operators.hash_keys import Hashes, HashFormat, with_search_columns
from pixeltwin.operators.pictures import compute_decimal_fingerprints
from pixeltwin.operators.pruning import pruned
from pixeltwin.operators.relational import aggregate, last_per_group
from pixeltwin.operators.search import get_request_hashes
from pixeltwin.operators.skew import lookup
from pixeltwin.plans.full_index import hash_uploads
from pixeltwin.runtime import (
    CountedRows,
    run_in_parallel,
    materialize,
    repartition_small_input,
)
from pixeltwin.sources.objects import ObjectSource, open_object_store, read_manifest
from pixeltwin.sources.snapshots import QUARANTINE, Draft, Snapshot, publish
from pixeltwin.sources.upserts import append_new_rows, replace_rows, filter_by_keys

# Manifest lines have no upload time and sort first, by line number; uploads follow by time, then id.
ENTRY_ORDER = ("uploaded_at", "seq")
ENTRY_COLUMNS = (*ENTRY_ORDER, "url", "dhash", "bucket")
_NULL_UPLOADED_AT_SQL = "cast(NULL AS timestamp) AS uploaded_at"


def _build_derived_tables(
    sharded_df: DataFrame, hash_size: int
) -> dict[str, DataFrame]:
    hashes_df = with_search_columns(
        shards.shard_hashes(sharded_df), HashFormat(hash_size, rounded=True)
    )
    return {
        "shard_hashes": hashes_df.drop("hash_hex"),
        "dictionary": shards.dictionary(sharded_df, ENTRY_ORDER),
    }


def _commit_index(
    draft: Draft, entries_df: DataFrame, hash_size: int, **extra_tables: DataFrame
) -> Snapshot:
    draft.write(
        shards=shards.with_shard(entries_df.select(*ENTRY_COLUMNS), ENTRY_ORDER),
        **extra_tables,
    )
    draft.write(**_build_derived_tables(draft.read("shards"), hash_size))
    return draft.commit(hash_size=hash_size, rounded=True)


def build_index(
    spark: SparkSession,
    manifest: DataFrame | str,
    objects: ObjectSource,
    output: str,
    hash_size: int = FULL_SIZE,
) -> Snapshot:
    """Index every manifest line, decoding each file once. Failed lines are quarantined with a reason."""
    manifest = read_manifest(spark, manifest)
    hashed_df = shards.with_bucket(
        compute_decimal_fingerprints(
            open_object_store(spark, objects).pictures(manifest), hash_size
        )
    )
    lines_df = lookup(manifest, hashed_df, ["url"], "left").selectExpr(
        "* EXCEPT (reason)",
        "if(dhash IS NULL, coalesce(reason, 'missing'), NULL) AS reason",
    )
    lines_df = materialize(lines_df).rows
    entries_df = lines_df.filter("reason IS NULL").selectExpr(
        "*", "line_no AS seq", _NULL_UPLOADED_AT_SQL
    )
    failed_df = lines_df.filter("reason IS NOT NULL").select("line_no", "url", "reason")
    return _commit_index(
        Draft.fresh(spark, output), entries_df, hash_size, quarantine=failed_df
    )


def index_hashes(
    hashed_df: DataFrame, output: str, hash_size: int = FULL_SIZE
) -> Snapshot:
    """Index ``(seq, url, dhash)`` rows with precomputed, rounded hashes."""
    entries_df = shards.with_bucket(shards.filter_valid_decimals(hashed_df)).selectExpr(
        "*", _NULL_UPLOADED_AT_SQL
    )
    invalid_df = shards.validate_decimals(hashed_df).filter("reason IS NOT NULL")
    return _commit_index(
        Draft.fresh(hashed_df.sparkSession, output),
        entries_df,
        hash_size,
        quarantine=invalid_df,
    )


def _replace_entries(draft: Draft, updates: CountedRows, hash_size: int) -> None:
    """Upsert entries by url, replacing all existing rows for each url. Only files with changed rows are rewritten."""
    existing = draft.counted("shards")
    count_deltas = updates.rows.selectExpr("dhash", "bucket", "1 AS change").union(
        filter_by_keys(existing, updates, "url").selectExpr("dhash", "bucket", "-1")
    )
    count_deltas = materialize(
        aggregate(count_deltas, ["dhash", "bucket"], "sum(change) AS change")
    )
    old_counts_df = aggregate(existing.rows, ["bucket"], "count(*) AS before")
    buckets_df = (
        aggregate(count_deltas.rows, ["bucket"], "sum(change) AS change")
        .join(old_counts_df, "bucket", "left")
        .fillna(0)
    )
    buckets_df = buckets_df.selectExpr(
        "bucket", "before = 1 AS was_alone", "before + change = 1 AS alone"
    )
    buckets_df, n_buckets = materialize(buckets_df)

    # A retained entry changes shard only if its bucket becomes, or stops being, a singleton.
    reshard_buckets = CountedRows(buckets_df.filter("alone != was_alone"), n_buckets)
    reshard_df = (
        filter_by_keys(existing, reshard_buckets, "bucket")
        .join(updates.rows, "url", "left_anti")
        .select(*ENTRY_COLUMNS)
    )
    changed = lookup(
        updates.rows.union(reshard_df),
        buckets_df,
        ["bucket"],
        largest=updates.n_rows + 1,
    )
    changed = materialize(
        changed.selectExpr(
            *ENTRY_COLUMNS, f"if(alone, '{shards.POOL_SHARD}', bucket) AS shard"
        )
    )
    replace_rows(draft, "shards", changed, "url", changed.rows)

    affected_hashes = materialize(
        count_deltas.rows.select("dhash").union(changed.rows.select("dhash")).distinct()
    )
    entries_df = materialize(
        filter_by_keys(draft.counted("shards"), affected_hashes, "dhash")
    ).rows
    derived_tables = _build_derived_tables(entries_df, hash_size).items()
    run_in_parallel(
        draft.spark,
        *(
            partial(replace_rows, draft, name, affected_hashes, "dhash", df)
            for name, df in derived_tables
        ),
    )


def append_uploads(
    index: str, uploads: DataFrame, hash_size: int = FULL_SIZE
) -> Snapshot:
    """Upsert uploads into an index. The latest upload for a file name replaces all other entries with that url.

    Entries store their upload time, so the operation is idempotent and independent of how uploads are batched.
    Uploads that cannot be indexed are appended to ``skipped_uploads``.
    """
    draft = Draft.load(uploads.sparkSession, index, hash_size=hash_size, rounded=True)
    hashed_df = compute_decimal_fingerprints(
        repartition_small_input(uploads),
        hash_size,
        ["upload_id", "uploaded_at", "file_name"],
    )
    hashed_df = shards.with_bucket(hashed_df).selectExpr(
        "* EXCEPT (reason)",
        "upload_id AS seq",
        f"concat('{UPLOAD_PREFIX}', file_name) AS url",
        "if(file_name != '', reason, 'no_name') AS reason",
    )
    hashed_df, n_uploads = materialize(hashed_df)
    valid_uploads = CountedRows(
        hashed_df.filter("reason IS NULL").select(*ENTRY_COLUMNS), n_uploads
    )
    existing_df = filter_by_keys(
        draft.counted("shards"), valid_uploads, "url"
    ).selectExpr(*ENTRY_COLUMNS, "true AS stored")
    latest_df = last_per_group(
        existing_df.union(valid_uploads.rows.selectExpr("*", "false")),
        ["url"],
        [*ENTRY_ORDER, "stored"],
    )
    updates = materialize(latest_df.filter("NOT stored").select(*ENTRY_COLUMNS))
    if updates.n_rows:
        _replace_entries(draft, updates, hash_size)
    skipped_df = hashed_df.filter("reason IS NOT NULL").select(
        "upload_id", "file_name", "reason"
    )
    append_new_rows(draft, "skipped_uploads", skipped_df)
    draft.compact()
    return draft.commit()


def load_shards(
    spark: SparkSession,
    index: str,
    hash_size: int = FULL_SIZE,
    dictionary: str | None = None,
) -> tuple[Hashes, DataFrame]:
    """Load an index's shards and its own or an external dictionary. Raises on a hash size or rounding mismatch."""
    snapshot = Snapshot.load(spark, index, hash_size=hash_size, rounded=True)
    dictionary_snapshot = (
        snapshot
        if dictionary is None
        else Snapshot.load(spark, dictionary, hash_size=hash_size, rounded=True)
    )
    return Hashes.stored(
        *snapshot.counted("shard_hashes"), HashFormat(hash_size, rounded=True)
    ), dictionary_snapshot.read("dictionary")


def _with_urls(entries: CountedRows, urls: CountedRows) -> CountedRows:
    """Add ``url`` from the dictionary. The join key is a SHA-256 digest, a tenth the length of a decimal hash."""
    digest_expr = "unhex(sha2(dhash, 256)) AS digest"
    lookup_df = pruned(urls, entries, "dhash").selectExpr(digest_expr, "url")
    matched_urls = materialize(
        entries.rows.selectExpr(digest_expr, "row_no")
        .join(lookup_df.hint("merge"), "digest")
        .drop("digest")
    )
    return entries._replace(
        rows=entries.rows.join(matched_urls.rows.hint("merge"), "row_no", "left")
    )


def find_upload_hits(
    queries: CountedRows,
    hashes: Hashes,
    dictionary_df: DataFrame,
    radius: int = DEFAULT_RADIUS,
    per_shard: int = shards.HITS_PER_SHARD,
    total: str | None = None,
) -> DataFrame:
    """Merge and rank the top hits of each shard for ``(upload_id, hash_hex)`` rows with rounded hashes.

    ``total`` names an optional extra column holding the hit count of each upload.
    """
    probes = Hashes.distinct(queries.rows, hashes.form)
    shard_hits = shards.find_shard_hits(probes, hashes, radius, per_shard)
    n_shards = shard_hits.entries.rows.select("shard").distinct().count()
    ranked_hits = shards.merge_shard_hits(shard_hits, per_shard * n_shards, total)
    entries_with_urls = _with_urls(
        shard_hits.entries, CountedRows(dictionary_df, hashes.n_rows)
    )
    hits_df = ranked_hits._replace(entries=entries_with_urls).hand_out(
        queries.rows, queries.n_rows
    )
    return hits_df.select(
        "upload_id",
        "rank",
        "distance",
        "dhash",
        "shard",
        "url",
        *([total] if total else []),
    )


def search_images(
    index: str,
    uploads: DataFrame,
    output: str,
    radius: int = DEFAULT_RADIUS,
    hash_size: int = FULL_SIZE,
    dictionary: str | None = None,
    per_shard: int = shards.HITS_PER_SHARD,
) -> Snapshot:
    """Write ``hits``: the nearest entries in each shard for every uploaded image, ranked across shards."""
    hashes, dictionary_df = load_shards(
        uploads.sparkSession, index, hash_size, dictionary
    )
    queries, rejected_df = hash_uploads(uploads, hashes.form)
    hits_df = find_upload_hits(queries, hashes, dictionary_df, radius, per_shard)
    return publish(output, {"hits": hits_df, QUARANTINE: rejected_df}, radius=radius)


def find_request_shard_hits(
    requests_df: DataFrame,
    hashed_df: DataFrame,
    radius: int = DEFAULT_RADIUS,
    per_shard: int = shards.HITS_PER_SHARD,
) -> DataFrame:
    """Shard ``(seq, url, dhash)`` rows on the fly and return each shard's nearest hits for every full-size request."""
    sharded_df = shards.with_shard(
        shards.with_bucket(shards.filter_valid_decimals(hashed_df))
    )
    (queries_df, n_queries), hash_format = materialize(
        shards.round_probes(get_request_hashes(requests_df))
    ), HashFormat(rounded=True)
    probes, hashes = run_in_parallel(
        requests_df.sparkSession,
        lambda: Hashes.distinct(queries_df, hash_format),
        lambda: Hashes.of(
            shards.shard_hashes(sharded_df, "max_by(url, seq) AS url"), hash_format
        ),
    )
    shard_hits = shards.find_shard_hits(probes, hashes, radius, per_shard)
    return shard_hits.hand_out(queries_df, n_queries).select(
        "request_id", "shard", "place", "distance", "dhash", "url"
    )


def save_dictionary(
    hashed_df: DataFrame, output: str, hash_size: int = FULL_SIZE
) -> Snapshot:
    """Write only the ``dictionary`` table for precomputed hashes, and quarantine invalid ones."""
    tables = {
        "dictionary": shards.dictionary(shards.filter_valid_decimals(hashed_df)),
        QUARANTINE: shards.validate_decimals(hashed_df).filter("reason IS NOT NULL"),
    }
    return publish(output, tables, hash_size=hash_size, rounded=True)


def import_decimal_hashes(hashed_df: DataFrame, output: str) -> Snapshot:
    """Convert decimal hashes to fixed-width hex ``fingerprints``, without fetching the images again."""
    validated_df = shards.validate_decimals(hashed_df).selectExpr(
        "*", f"{FULL_SIZE} AS hash_size", "true AS rounded"
    )
    converted_df = validated_df.withColumn(
        "hash_hex", decimal_to_hex("if(reason IS NULL, dhash, NULL)")
    )
    draft = Draft.fresh(hashed_df.sparkSession, output)
    draft.screen("fingerprints", converted_df, hashed_df.columns)
    return draft.commit(hash_size=FULL_SIZE, rounded=True)
