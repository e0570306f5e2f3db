"""Test that each stream matches its batch equivalent despite out-of-order input and failures around commits."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pixeltwin.plans.full_index import index_archive
from pixeltwin.plans.photos import index_photos
from pixeltwin.queries import streams
from pixeltwin.queries.sharded import index_collection
from pixeltwin.sources import snapshots
from pixeltwin.sources.snapshots import QUARANTINE
from pixeltwin.sources.tables import read_tables
from pixeltwin.streaming import maintenance, requests, uploads
from pixeltwin.streaming.runner import await_snapshot, read_landing
from tests.brute_force import BruteForce
from tests.support import assert_same_rows, run_sql, stop_at_commit

N_BATCHES = 4

# Stream name -> (source table, result reader, expected number of quarantined rows in the edge-case dataset).
STREAMS = {
    "upload_stream_match": ("uploads", uploads.read_upload_answers, 8),
    "photo_landing_match": (
        "photo_uploads",
        lambda snap: uploads.read_photo_answers(snap).drop("file_name"),
        7,
    ),
    "stream_request_verdicts": ("search_requests", requests.read_verdicts, 11),
    "stream_match_rate": ("search_requests", requests.read_match_rate, 11),
    "stream_seen_before": ("search_requests", requests.read_seen_before, 118),
    "stream_owner_alerts": ("search_requests", requests.read_owner_alerts, 118),
    "stream_repeat_uploads": ("uploads", uploads.read_repeats, 7),
    "stream_index_upsert": ("archive_hashes", maintenance.read_fingerprints, None),
    "stream_deletes": ("delete_requests", maintenance.read_remaining_owners, None),
}


@pytest.fixture(scope="module")
def finished(spark, odd_data, tmp_path_factory):
    """Run all streams concurrently and return a future of each final snapshot, keyed by stream name."""
    archive_df, owners_df, files_df = read_tables(
        spark, odd_data, "archive_hashes", "image_owners", "image_files"
    )
    sharded_index_path = index_collection(spark, odd_data).location
    index_path = index_archive(
        archive_df, tmp_path_factory.mktemp("index"), sizes=[8, 32]
    ).location
    (photos_df,) = read_tables(spark, odd_data, "photo_files")
    photo_index_path = index_photos(
        spark, photos_df, tmp_path_factory.mktemp("photos")
    ).location
    start_specs = {
        "photo_landing_match": (
            uploads.start_photo_matching,
            photo_index_path,
            photos_df,
        ),
        "upload_stream_match": (
            uploads.start_upload_matching,
            sharded_index_path,
            files_df,
        ),
        "stream_request_verdicts": (requests.start_verdicts, index_path),
        "stream_match_rate": (requests.start_match_rate, index_path),
        "stream_seen_before": (requests.start_seen_before,),
        "stream_owner_alerts": (requests.start_owner_alerts, archive_df, owners_df),
        "stream_repeat_uploads": (uploads.start_repeat_tracking,),
        "stream_index_upsert": (maintenance.start_fingerprint_upserts,),
        "stream_deletes": (maintenance.start_deletions, owners_df),
    }

    def run_stream(name: str, base_dir):
        table, (start_stream, *start_args) = STREAMS[name][0], start_specs[name]
        landing_dir = base_dir / "landing"
        output_path = str(base_dir / "output")
        landing_dir.mkdir()

        def process_available():
            stream_df = read_landing(spark, landing_dir, table, files_per_batch=1)
            return await_snapshot(
                spark, start_stream(stream_df, *start_args, output_path), output_path
            )

        assert STREAMS[name][1](process_available()).count() == (
            owners_df.count() if name == "stream_deletes" else 0
        )
        rows = pq.read_table(f"{odd_data}/{table}.parquet")
        for batch_id, indices in enumerate(
            np.array_split(np.random.default_rng(1).permutation(len(rows)), N_BATCHES)
        ):
            pq.write_table(rows.take(indices), landing_dir / f"{batch_id}.parquet")
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                process_available()
        return process_available()

    with (
        pytest.MonkeyPatch.context() as patch,
        stop_at_commit(2),
        stop_at_commit(3, after=True),
        ThreadPoolExecutor(4) as pool,
    ):
        patch.setattr(snapshots, "MAX_FOLDERS", 2)
        return {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_input_order_batching_and_restarts(
    finished, odd_data, name
):
    snapshot, (_, read_result, n_rejected) = finished[name].result(), STREAMS[name]
    sql = getattr(streams, f"{name.upper()}_SQL", None)
    assert_same_rows(
        read_result(snapshot),
        run_sql(odd_data, sql) if sql else getattr(BruteForce(odd_data), name)(),
    )
    assert (
        snapshot.properties["batch_id"] == N_BATCHES - 1
        and not Path(snapshot.location, "stream/state").exists()
    )
    assert (
        snapshot.n_rows(QUARANTINE) == n_rejected
        if n_rejected
        else snapshot.n_rows(QUARANTINE) > 0
    )


def test_upload_stream_writes_hits_and_matched_files_exactly_once(finished, odd_data):
    snapshot = finished["upload_stream_match"].result()
    oracle = BruteForce(odd_data)
    urls = {
        url for _, status, url, *_ in oracle.upload_stream_match() if status == "found"
    }
    assert_same_rows(snapshot.read("hits"), oracle.search_images())
    assert_same_rows(
        snapshot.read("matched_files").select("url", "file_bytes"),
        [(u, oracle.files[u].file_bytes) for u in urls],
    )


def test_delete_stream_refuses_unauthorized_requests_exactly_once(finished, odd_data):
    refused_sql = """
        SELECT DISTINCT delete_id FROM delete_requests LEFT JOIN image_owners ON target_id = image_uid
        WHERE (target_kind = 'image' AND requester = owner_id
               OR target_kind = 'owner' AND requester = 'ADMIN' AND target_id != 'ADMIN') IS NOT TRUE"""
    assert_same_rows(
        finished["stream_deletes"].result().read("refused").select("delete_id"),
        run_sql(odd_data, refused_sql),
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_deletes", "owners"), ("stream_index_upsert", "fingerprints")],
)
def test_deletes_and_upserts_are_applied_to_parquet_files(
    spark, finished, odd_data, name, table
):
    expected = run_sql(odd_data, getattr(streams, f"{name.upper()}_SQL"))
    assert_same_rows(
        spark.read.parquet(*finished[name].result().paths(table)).select(
            expected.column_names
        ),
        expected,
    )
