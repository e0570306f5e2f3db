"""Test what an upload stream micro-batch scans and shuffles to produce one answer per upload."""

import re
from collections import defaultdict

import pytest

from pixeltwin.operators.logs import NOT_FOUND
from pixeltwin.queries.sharded import index_collection
from pixeltwin.sources.tables import read_table, table_path
from pixeltwin.streaming.runner import await_snapshot, read_landing
from pixeltwin.streaming.uploads import read_upload_answers, start_upload_matching
from tests.brute_force import BruteForce
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def index(spark, odd_data) -> str:
    return index_collection(spark, odd_data).location


@pytest.mark.parametrize(("pick", "choose"), [("last", max), ("best", min)])
def test_answers_avoid_scanning_hits_and_shuffling_on_decimal_hashes(
    spark, odd_data, index, tmp_path, checkpointed_plans, pick, choose
):
    stream_df = read_landing(spark, table_path(odd_data, "uploads"), "uploads")
    output_path = str(tmp_path / "output")
    query = start_upload_matching(
        stream_df,
        index,
        read_table(spark, odd_data, "image_files"),
        output_path,
        pick=pick,
    )
    answers_df = read_upload_answers(await_snapshot(spark, query, output_path))

    hits_by_upload, expected = defaultdict(list), []
    for upload_id, rank, *_, url in BruteForce(odd_data).search_images():
        hits_by_upload[upload_id].append((rank, url))
    for upload_id, hits in hits_by_upload.items():
        _, url = choose(hits)
        expected.append(
            (
                upload_id,
                url if "JPEG" in url and "not_found" not in url else NOT_FOUND,
                len(hits),
            )
        )
    assert_same_rows(
        answers_df.filter("n_hits > 0").select("upload_id", "answer", "n_hits"),
        expected,
    )

    plans = "\n".join(checkpointed_plans)
    assert not re.findall(r"ReadSchema: .*rank:int", plans)
    assert not re.findall(r"hashpartitioning\(dhash", plans)
