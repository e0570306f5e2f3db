"""Duplicate detection within an archive: near-duplicate pairs and overlap between folders."""

from pyspark.sql import DataFrame

from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE
from pixeltwin.functions.urls import extract_folder
from pixeltwin.operators.archive import filter_valid_hashes
from pixeltwin.operators.hamming_join import BUCKET_ROWS, pairs
from pixeltwin.operators.hash_keys import Hashes
from pixeltwin.operators.relational import aggregate
from pixeltwin.operators.skew import hot_groups, salt_hot_keys
from pixeltwin.runtime import materialize

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14


def near_pairs(
    hashes: Hashes, radius: int = DEFAULT_RADIUS, recall: float = 1.0
) -> DataFrame:
    """Return ``(hash_a, hash_b, distance)`` with the smaller hash first, plus each side's ``n_urls`` if available."""
    columns = {
        "hash": "hash_hex",
        **({"n_urls": "n_urls"} if "n_urls" in hashes.rows.columns else {}),
    }
    pair_exprs = [
        f"if(probe_hash_hex {comparison} hash_hex, probe_{column}, {column}) AS {name}_{side}"
        for name, column in columns.items()
        for side, comparison in (("a", "<"), ("b", ">"))
    ]
    return pairs(hashes, radius, recall).selectExpr(
        *pair_exprs[:2], "distance", *pair_exprs[2:]
    )


def folder_overlap(archive: DataFrame, hash_size: int = FULL_SIZE) -> DataFrame:
    """Return the shared hash count and Jaccard similarity for each pair of folders with a hash in common."""
    hash_folders = filter_valid_hashes(archive, [hash_size]).selectExpr(
        "unhex(hash_hex) AS hash", f"{extract_folder('url')} AS folder"
    )
    hash_folders, n_rows = materialize(hash_folders.distinct())
    sizes = aggregate(hash_folders, ["folder"], "count(*) AS n")

    # An image found in many folders skews the self-join, so salt both sides to spread its pairs across tasks.
    salt_counts = (
        hot_groups(hash_folders, ["hash"], BUCKET_ROWS)
        if n_rows > 2 * BUCKET_ROWS
        else {}
    )
    sides = hash_folders.toDF("hash", "folder_a"), hash_folders.toDF("hash", "folder_b")
    left, right, join_keys = salt_hot_keys(*sides, ["hash"], salt_counts, salt_counts)
    folder_pairs = left.join(right, join_keys).filter("folder_a < folder_b")
    overlap = aggregate(folder_pairs, ["folder_a", "folder_b"], "count(*) AS n_shared")
    overlap = overlap.join(sizes.toDF("folder_a", "n_a"), "folder_a").join(
        sizes.toDF("folder_b", "n_b"), "folder_b"
    )
    return overlap.selectExpr(
        "folder_a",
        "folder_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS jaccard",
    )


def estimate_distinct_hashes_per_folder(archive: DataFrame) -> DataFrame:
    """Count each folder's valid rows and estimate its distinct hashes. Only fixed-size sketches are shuffled."""
    return aggregate(
        filter_valid_hashes(archive).selectExpr(
            f"{extract_folder('url')} AS folder", "hash_hex"
        ),
        ["folder"],
        "count(*) AS n_rows",
        f"hll_sketch_estimate(hll_sketch_agg(hash_hex, {SKETCH_PRECISION})) AS approx_hashes",
    )
