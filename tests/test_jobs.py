"""Tests for the side outputs of batch jobs and their behavior on rerun or interruption."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pixeltwin.operators import pruning
from pixeltwin.plans import (
    full_index,
    index_updates,
    ingest,
    maintenance,
    sharded_index,
    vectors,
)
from pixeltwin.queries import collection as collection_queries
from pixeltwin.queries.owners import (
    DELETE_IMAGES_SQL,
    DELETE_OWNER_IMAGES_SQL,
    INDEX_AFTER_DELETES_SQL,
)
from pixeltwin.queries.searches import INDEXED_RANGE_SEARCH_SQL
from pixeltwin.queries.updates import INDEX_APPEND_SQL
from pixeltwin.sources.snapshots import QUARANTINE, IncompatibleSnapshot, Snapshot
from pixeltwin.sources.tables import SCHEMAS, read_table
from tests.brute_force import BruteForce, apart, grey, picture_hash, rounded
from tests.support import (
    Stopped,
    assert_same_rows,
    explain_plan,
    run_sql,
    stop_at_commit,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def tables(spark, odd_data):
    return {name: read_table(spark, odd_data, name) for name in SCHEMAS}


@pytest.fixture(scope="module")
def expected(odd_data):
    return BruteForce(odd_data)


@pytest.fixture(scope="module")
def collection(spark, tables):
    return spark, tables["manifest_lines"], tables["image_files"]


def count_reasons(df) -> Counter:
    return Counter(reason for (reason,) in to_sorted_tuples(df.select("reason")))


def test_index_build_is_unaffected_by_task_retries(collection, expected, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")

    spark, *inputs = collection
    manifest, files = (
        df.repartition(3).mapInArrow(fail_first_attempt, df.schema) for df in inputs
    )
    index = full_index.build_full_index(spark, manifest, files, tmp_path)
    catalog = expected.build_full_index()
    assert_same_rows(
        index.read("catalog_32").select("hash_hex", "n_urls", "first_url", "last_url"),
        catalog,
    )
    assert index.n_rows("fingerprints") == sum(row[1] for row in catalog)


def test_search_rejects_index_with_incompatible_size_rounding_or_radius(
    tables, tmp_path
):
    full_path, sharded_path, output = (
        str(tmp_path / name) for name in ("full", "sharded", "hits")
    )
    full_index.index_archive(
        tables["archive_hashes"], full_path, sizes=[8], max_radius=4
    )
    sharded_index.index_hashes(tables["hashed_images"], sharded_path)
    for search, index_path, options in [
        (full_index.search_full_index, full_path, {"radius": 4}),
        (full_index.search_full_index, full_path, {"hash_size": 8, "radius": 5}),
        (full_index.search_full_index, sharded_path, {}),
        (sharded_index.search_images, full_path, {"hash_size": 8}),
        (sharded_index.search_images, sharded_path, {"hash_size": 8}),
    ]:
        with pytest.raises(IncompatibleSnapshot):
            search(index_path, tables["uploads"], output, **options)


def test_index_supports_smaller_radii_and_quarantines_invalid_requests(
    tables, odd_data, tmp_path
):
    full_index.index_archive(
        tables["archive_hashes"], tmp_path / "index", max_radius=20
    )
    result = full_index.write_request_hits(
        tmp_path / "index", tables["search_requests"], tmp_path / "hits"
    )
    assert_same_rows(result.read("hits"), run_sql(odd_data, INDEXED_RANGE_SEARCH_SQL))
    assert count_reasons(result.read(QUARANTINE)) == {
        "other_hash_size": 107,
        "invalid_hash": 11,
    }


def test_small_probe_set_is_pushed_down_to_large_index(
    spark, tables, odd_data, tmp_path, monkeypatch, checkpointed_plans
):
    monkeypatch.setattr(pruning, "LARGE_TABLE_ROWS", 0)
    full_index.index_archive(tables["archive_hashes"], tmp_path)
    requests = tables["search_requests"].filter("request_id > 990")
    hits = full_index.find_request_hits(
        requests, full_index.load_index(spark, tmp_path)
    )
    assert "EqualTo(key," in checkpointed_plans[
        -1
    ] and "EqualTo(hash_id," in explain_plan(hits)
    assert_same_rows(
        hits,
        run_sql(odd_data, f"FROM ({INDEXED_RANGE_SEARCH_SQL}) WHERE request_id > 990"),
    )


def test_sharded_index_supports_hash_size_8(collection, tables, expected, tmp_path):
    sharded_index.build_index(*collection, tmp_path / "index", hash_size=8)
    result = sharded_index.search_images(
        tmp_path / "index", tables["uploads"], tmp_path / "hits", 6, 8, per_shard=1000
    )
    entries = [rounded(picture_hash(grey(file.image), 8)) for file in expected.listed]
    probes = {
        u.upload_id: rounded(picture_hash(grey(u.image), 8))
        for u in expected.uploads
        if u.image is not None
    }
    expected_hits = [
        (upload_id, apart(probe, entry), str(entry))
        for upload_id, probe in probes.items()
        for entry in entries
        if apart(probe, entry) <= 6
    ]
    assert 2**64 in entries and count_reasons(result.read(QUARANTINE)) == {
        "unreadable": 7
    }
    assert_same_rows(
        result.read("hits").select("upload_id", "distance", "dhash"), expected_hits
    )


def test_incremental_appends_after_interruption_match_single_append(
    spark, collection, tables, expected, tmp_path
):
    initial = sharded_index.build_index(*collection, tmp_path)
    uploads = tables["uploads"]
    with stop_at_commit(2), pytest.raises(Stopped):
        sharded_index.append_uploads(tmp_path, uploads)
    assert Snapshot.load(spark, tmp_path).paths("shards") == initial.paths("shards")
    sharded_index.append_uploads(tmp_path, uploads.filter("upload_id < 90"))
    index = sharded_index.append_uploads(tmp_path, uploads.filter("upload_id > 50"))
    joined_df = index.read("shard_hashes").join(index.read("dictionary"), "dhash")
    assert_same_rows(
        joined_df.select("dhash", "n_entries", "url", "shard"),
        expected.upload_index_append(),
    )
    assert index.n_rows("skipped_uploads") == sum(
        u.image is None or not u.file_name for u in expected.uploads
    )


def test_images_appended_in_out_of_order_overlapping_batches_are_searchable(
    collection, tables, expected, tmp_path
):
    initial = full_index.build_full_index(*collection, tmp_path)
    uploads = tables["uploads"]
    with stop_at_commit(2), pytest.raises(Stopped):
        index_updates.append_pictures(tmp_path, uploads)
    assert_same_rows(
        collection_queries.search_upload_hits(tmp_path, uploads),
        expected.search_full_index(),
    )

    last_id = expected.uploads[-1].upload_id
    updated = index_updates.append_pictures(
        tmp_path, uploads.filter(f"upload_id = {last_id}")
    )
    assert all(
        set(initial.paths(name)) < set(updated.paths(name))
        for name in ("fingerprints", "catalog_32", "keys_32")
    )
    for batch_filter in ("upload_id > 50", "upload_id < 90"):
        updated = index_updates.append_pictures(tmp_path, uploads.filter(batch_filter))
    assert_same_rows(
        collection_queries.search_upload_hits(tmp_path, uploads),
        expected.full_index_append(),
    )
    assert updated.n_rows("skipped_uploads") == sum(
        u.image is None or not u.file_name for u in expected.uploads
    )
    with pytest.raises(IncompatibleSnapshot):
        index_updates.append_pictures(tmp_path, uploads, hash_size=8)


def test_extension_filter_preserves_file_bytes(tables, expected, tmp_path):
    snapshot = ingest.filter_by_extension(tables["uploads"], tmp_path)
    allowed_df, rejected_df = (
        snapshot.read(name).select("upload_id", "file_bytes")
        for name in ("allowed", QUARANTINE)
    )
    assert_same_rows(
        allowed_df.union(rejected_df),
        [(upload.upload_id, upload.file_bytes) for upload in expected.uploads],
    )


def test_large_index_files_are_range_partitioned_by_key(
    spark, odd_data, tmp_path, as_if_huge
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = full_index.index_archive(
        read_table(session, odd_data, "archive_hashes"), tmp_path
    ).read("keys_32")
    key_ranges = sorted(
        row[1:]
        for row in keys.groupBy("_metadata.file_name")
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    assert len(key_ranges) > 1 and all(
        previous[1] <= current[0] for previous, current in pairwise(key_ranges)
    )


def test_key_collision_histogram_supports_hash_size_8(spark, tables, tmp_path):
    index = full_index.index_archive(
        tables["archive_hashes"], tmp_path, sizes=[8], max_radius=0
    )
    assert to_sorted_tuples(
        full_index.compute_key_collision_histogram(spark, tmp_path, 8)
    ) == [(1, index.n_rows("catalog_8"))]


def test_merge_fingerprints_is_idempotent(tables, odd_data, tmp_path):
    archive = tables["archive_hashes"]
    maintenance.merge_fingerprints(tmp_path, archive.filter("seq % 3 = 0"))
    merged = maintenance.merge_fingerprints(tmp_path, archive)
    replayed = maintenance.merge_fingerprints(tmp_path, archive.filter("seq < 900"))
    expected_rows = [
        row[:4] for row in to_sorted_tuples(run_sql(odd_data, INDEX_APPEND_SQL))
    ]
    assert_same_rows(
        maintenance.read_merged_fingerprints(replayed),
        [(*row, "kept") for row in expected_rows],
    )
    assert all(
        replayed.paths(name) == merged.paths(name) for name in replayed.row_counts()
    )
    assert merged.n_rows("invalid_hashes") == 11
    for hash_size in (8, 32):
        index = full_index.load_index(archive.sparkSession, tmp_path, hash_size)
        hits = full_index.find_request_hits(
            archive.withColumnRenamed("seq", "request_id"), index, radius=0
        )
        url_counts = Counter(row[3] for row in expected_rows if row[2] == hash_size)
        assert_same_rows(
            hits.select("hash_hex", "n_urls").distinct(), url_counts.items()
        )


def test_refresh_resumes_and_reprocesses_only_changed_files(
    collection, expected, tmp_path
):
    spark, manifest, files = collection
    with stop_at_commit(2), pytest.raises(Stopped):
        maintenance.refresh_fingerprints(*collection, tmp_path, files_per_step=40)
    committed_paths = Snapshot.load(spark, tmp_path).paths("files")
    first = maintenance.refresh_fingerprints(*collection, tmp_path)
    hashes = {file.url: (f"{file.hash:0256x}", 1) for file in expected.listed}
    assert first.paths("files")[:1] == committed_paths and first.n_rows("files") == len(
        hashes
    ) + first.n_rows(QUARANTINE)
    assert (
        maintenance.refresh_fingerprints(*collection, tmp_path).version == first.version
    )

    replaced, corrupted, removed, source = sorted(hashes)[:4]
    url = F.col("url")
    content = F.when(url == replaced, expected.files[source].file_bytes).when(
        url != corrupted, F.col("file_bytes")
    )
    modified_at = F.when(
        url.isin(replaced, corrupted), F.expr("TIMESTAMP '2020-01-01'")
    ).otherwise(F.col("modified_at"))
    updated_files = files.filter(url != removed).withColumns(
        {"file_bytes": content, "modified_at": modified_at}
    )
    second = maintenance.refresh_fingerprints(spark, manifest, updated_files, tmp_path)
    hashes[replaced] = hashes[source][0], 2
    fingerprints = maintenance.read_refreshed_fingerprints(second).drop("modified_at")
    assert_same_rows(
        fingerprints,
        [
            (key, *value)
            for key, value in hashes.items()
            if key not in (corrupted, removed)
        ],
    )
    assert second.read("files").filter("run_no = 2").count() == 2
    requests = first.read("fingerprints").selectExpr(
        "xxhash64(url) AS request_id", "hash_size", "hash_hex"
    )
    hits = full_index.find_request_hits(
        requests, full_index.load_index(spark, tmp_path), radius=0
    )
    assert_same_rows(
        hits.select("hash_hex", "n_urls").distinct(),
        fingerprints.groupBy("hash_hex").count(),
    )


@pytest.mark.parametrize(
    "job, removals, refusals",
    [
        (
            maintenance.delete_images,
            f"FROM ({DELETE_IMAGES_SQL}) WHERE outcome = 'deleted'",
            {"not_the_owner"},
        ),
        (
            maintenance.delete_accounts,
            DELETE_OWNER_IMAGES_SQL,
            {"not_the_administrator", "no_target", "protected_account"},
        ),
    ],
    ids=["images", "accounts"],
)
def test_delete_jobs_write_remaining_records_files_to_remove_and_rejected_requests(
    tables, odd_data, tmp_path, job, removals, refusals
):
    snapshot = job(
        tables["delete_requests"],
        tables["image_owners"],
        tables["archive_hashes"],
        tmp_path,
    )
    removed = dict(
        to_sorted_tuples(
            run_sql(odd_data, f"SELECT image_uid, removed_url FROM ({removals})")
        )
    )
    assert_same_rows(
        snapshot.read("owners"),
        [
            row
            for row in to_sorted_tuples(tables["image_owners"])
            if row[0] not in removed
        ],
    )
    assert_same_rows(
        snapshot.read("files_to_remove"), [item for item in removed.items() if item[1]]
    )
    assert count_reasons(snapshot.read("refused")).keys() == refusals


def test_purged_images_are_excluded_from_search(spark, tables, odd_data, tmp_path):
    snapshot = maintenance.purge_deleted(
        tables["archive_hashes"],
        tables["image_owners"],
        tables["delete_requests"],
        tmp_path,
    )
    remaining = to_sorted_tuples(
        run_sql(
            odd_data,
            f"SELECT hash_hex, n_left, last_url FROM ({INDEX_AFTER_DELETES_SQL}) WHERE n_left > 0",
        )
    )
    assert len(remaining) < snapshot.n_rows("changes") and snapshot.n_rows(
        "fingerprints"
    ) == sum(row[1] for row in remaining)
    for hash_size in (8, 32):
        requests = tables["archive_hashes"].withColumnRenamed("seq", "request_id")
        hits = full_index.find_request_hits(
            requests, full_index.load_index(spark, tmp_path, hash_size), radius=0
        )
        expected_hits = [row for row in remaining if 4 * len(row[0]) == hash_size**2]
        assert_same_rows(
            hits.select("hash_hex", "n_urls", "last_url").distinct(), expected_hits
        )


def test_upload_vectors_are_deduplicated_across_batches(
    collection, tables, expected, tmp_path
):
    weights = tables["model_weights"]
    uploads = tables["uploads"]
    table = vectors.build_vector_table(*collection, weights, tmp_path / "table")
    assert count_reasons(table.read(QUARANTINE)) == {"missing": 4, "unreadable": 6}
    for batch_filter in ("upload_id < 90", "upload_id > 50"):
        result = vectors.search_uploads(
            uploads.filter(batch_filter), weights, table.location, tmp_path / "out", k=1
        )
    assert_same_rows(
        result.read("upload_vectors").select("upload_id"),
        [(u.upload_id,) for u in expected.uploads if u.image is not None],
    )
    with pytest.raises(IncompatibleSnapshot):
        vectors.search_uploads(
            uploads, weights.filter("layer_no = 1"), table.location, tmp_path / "out"
        )
