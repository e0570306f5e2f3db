"""Test how many times an upsert scans the target table and how it handles null and duplicate keys."""

from functools import partial

import pytest

from pixeltwin.operators import pruning, skew
from pixeltwin.plans.maintenance import merge_fingerprints, read_merged_fingerprints
from pixeltwin.runtime import CountedRows
from pixeltwin.sources.snapshots import Draft
from pixeltwin.sources.upserts import replace_rows
from tests.support import assert_same_rows, sum_stage_metric, create_df


@pytest.fixture(params=[0, pruning.LARGE_TABLE_ROWS], ids=["pruned", "shuffled"])
def draft(request, spark, tmp_path, monkeypatch) -> Draft:
    monkeypatch.setattr(pruning, "LARGE_TABLE_ROWS", request.param)
    monkeypatch.setattr(skew, "GROUP_ROWS", 16)
    return Draft.fresh(spark, tmp_path)


def test_unique_key_upsert_scans_once_to_find_files_and_once_to_rewrite(spark, draft):
    draft.write(
        rows=spark.range(0, 500, numPartitions=1).selectExpr(
            "string(id) AS key", "'old' AS value"
        )
    )
    updates = CountedRows(create_df(spark, key=["7"], value=["new"]), 1)
    upsert = partial(
        replace_rows, draft, "rows", updates, "key", updates.rows, unique=True
    )
    assert sum_stage_metric(spark, upsert, "inputRecords") == 2 * 500
    assert_same_rows(
        draft.read("rows"), [(str(n), "new" if n == 7 else "old") for n in range(500)]
    )


def test_null_keys_rewrite_no_files_and_duplicate_keys_are_all_replaced(spark, draft):
    for keys in ([None, "a"], ["hot"] * 60 + [None, "b"]):
        draft.append(
            rows=create_df(spark, key=keys, value=["old"] * len(keys)).coalesce(1)
        )
    untouched_path = draft.paths("rows")[0]
    updates_df = create_df(spark, key=["hot", "hot", None], value=["new"] * 3)
    replace_rows(draft, "rows", CountedRows(updates_df, 3), "key", updates_df)
    expected = [(key, "old") for key in (None, None, "a", "b")] + [
        (key, "new") for key in ("hot", "hot", None)
    ]
    assert_same_rows(draft.read("rows"), expected)
    assert untouched_path in draft.paths("rows") and draft.n_rows("rows") == len(
        expected
    )


def fingerprints(spark, rows: list[tuple]):
    hashes_df = spark.createDataFrame(rows, "seq bigint, url string, hash_hex string")
    return hashes_df.selectExpr("*", "if(length(hash_hex) = 16, 8, 32) AS hash_size")


def test_merge_scans_fingerprints_at_most_four_times_and_catalog_at_most_twice(
    spark, draft
):
    merge_fingerprints(
        draft.location,
        fingerprints(spark, [(n, str(n), f"{n:0256x}") for n in range(500)]),
    )
    batch_df = fingerprints(spark, [(500, "7", "f" * 256), (501, "8", "f" * 16)])
    assert (
        sum_stage_metric(
            spark, partial(merge_fingerprints, draft.location, batch_df), "inputRecords"
        )
        <= 6 * 500
    )


def test_merge_adds_index_keys_only_for_hashes_not_in_catalog(spark, draft):
    hash_a, hash_b, shared, stale, new, short = (
        *(digit * 256 for digit in "12345"),
        "6" * 16,
    )
    first_batch = [
        (1, "a", hash_a),
        (2, "b", hash_b),
        (3, "c", shared),
        (4, "d", stale),
        (5, None, shared),
    ]
    swapped = [(6, "a", hash_b), (7, "b", hash_a)]
    duplicates = [(8, "c", shared), (9, "e", new), (9, "e", new)]
    second_batch = [
        *swapped,
        *duplicates,
        (10, "d", short),
        (11, "f", shared),
        (12, None, new),
        (13, "g", None),
    ]
    n_masks = (
        merge_fingerprints(draft.location, fingerprints(spark, first_batch)).n_rows(
            "keys_32"
        )
        // 4
    )
    merged = merge_fingerprints(draft.location, fingerprints(spark, second_batch))
    actions = [
        *((url, "updated") for url in "abcd"),
        *((url, "inserted") for url in ("e", "f", None)),
        (None, "kept"),
    ]
    assert_same_rows(read_merged_fingerprints(merged).select("url", "action"), actions)
    assert_same_rows(
        merged.read("catalog_32").select("hash_hex", "n_urls", "first_url", "last_url"),
        [
            (hash_a, 1, "b", "b"),
            (hash_b, 1, "a", "a"),
            (shared, 3, None, "f"),
            (new, 2, "e", None),
        ],
    )
    assert_same_rows(
        merged.read("catalog_8").select("hash_hex", "last_url"), [(short, "d")]
    )
    assert (
        merged.n_rows("keys_32")
        == merged.read("keys_32").distinct().count()
        == 5 * n_masks
    )
    assert merged.n_rows("invalid_hashes") == 1
    assert (
        merge_fingerprints(draft.location, fingerprints(spark, [])).row_counts()
        == merged.row_counts()
    )
