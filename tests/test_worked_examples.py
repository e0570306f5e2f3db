"""Test queries against a small synthetic dataset with hand-computed expected results."""

import pytest

from pixeltwin.queries import discover_queries
from tests import datasets
from tests.datasets import timestamp_at
from tests.support import assert_same_rows


def full(value: int) -> str:
    return f"{value:0256x}"


# The Hamming distance between consecutive hashes is 10, except for the last pair, where it is 11.
NONE, TEN, TWENTY, THIRTY_ONE = (full(2**n_bits - 1) for n_bits in (0, 10, 20, 31))
EARLY, LATE = timestamp_at(-1), timestamp_at(1)
CAT = "pool/u1-cat"

INPUT_TABLES = {
    "archive_hashes": [
        (1, "b", 32, NONE, EARLY),
        (2, CAT, 32, NONE, EARLY),
        (3, "c", 32, TEN.upper(), EARLY),
        (4, "d", 32, TWENTY, LATE),
        (5, "c", 32, THIRTY_ONE, LATE),
        (6, "short", 8, "f" * 16, LATE),
        (7, "cut", 32, "ff", LATE),
    ],
    "search_requests": [
        (1, LATE, 32, NONE, None, None, None),
        (2, LATE, 32, full(2**15 - 1), 5, None, None),
        (3, LATE, 32, NONE, -1, None, None),
        (4, LATE, 8, "xyz", 10, None, None),
    ],
    "image_owners": [
        ("u1", "ANA", "cat", EARLY),
        ("u2", "BO", "dog", EARLY),
        ("u3", "ADMIN", "owl", EARLY),
    ],
    "delete_requests": [
        (1, LATE, "ANA", "image", "u1"),
        (2, EARLY, "ANA", "image", "u1"),
        (3, EARLY, "ADMIN", "image", "u2"),
        (4, EARLY, "ADMIN", "owner", "BO"),
        (5, EARLY, "ADMIN", "owner", "ADMIN"),
    ],
    "manifest_lines": [(1, "a"), (2, "A"), (3, "a"), (4, "blank")],
    "image_files": [("a", EARLY, b"x"), ("blank", EARLY, b""), ("z", EARLY, None)],
    "uploads": [
        (n, EARLY, None, name, b"x")
        for n, name in enumerate(["a.PNG", "png", "a.png.exe", "a.", None])
    ],
}

EXPECTED_RESULTS = {
    "match_verdict": [
        (1, "found", CAT, 0),
        (2, "found", "c", 5),
        (3, "not_found", None, None),
        (4, "invalid", None, None),
    ],
    "top_k_matches": [
        (1, 1, "b", 0),
        (1, 2, CAT, 0),
        (2, 1, "d", 5),
        (3, 1, "b", 0),
        (3, 2, CAT, 0),
    ],
    "search_stats": [(8, 1, 0, 0, 0, None), (32, 4, 3, 2, 4, 1.25)],
    "hash_round53": [
        (seq, str(n), False)
        for seq, n in enumerate([0, 0, 1023, 1048575, 2147483647, 2**64], 1)
    ],
    "near_duplicate_clusters": [
        (NONE, NONE, 3),
        (TEN, NONE, 3),
        (TWENTY, NONE, 3),
        (THIRTY_ONE, THIRTY_ONE, 1),
    ],
    "index_append": [
        ("b", 1, 32, NONE, "kept"),
        (CAT, 2, 32, NONE, "kept"),
        ("d", 4, 32, TWENTY, "inserted"),
        ("c", 5, 32, THIRTY_ONE, "updated"),
        ("short", 6, 8, "f" * 16, "inserted"),
    ],
    "delete_images": [
        (1, "u1", "already_deleted", None),
        (2, "u1", "deleted", CAT),
        (3, "u2", "refused", None),
    ],
    "stream_deletes": [("u3", "ADMIN", "owl", EARLY)],
    "manifest_audit": [
        ("a", 2, 1, "ok"),
        ("A", 1, 2, "missing"),
        ("blank", 1, 4, "empty"),
        ("z", 0, None, "unlisted"),
    ],
    "extension_filter": [
        (0, "png", True),
        (1, None, False),
        (2, "exe", False),
        (3, "", False),
        (4, None, False),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_worked_example(spark, tmp_path, query):
    assert_same_rows(
        discover_queries()[query](spark, datasets.write(tmp_path, INPUT_TABLES)),
        EXPECTED_RESULTS[query],
    )
