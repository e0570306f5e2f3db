"""Operators on fingerprint tables ``(seq, url, hash_size, hash_hex)``, where ``seq`` is the ingestion order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pixeltwin.functions.hashes import (
    DEFAULT_RADIUS,
    FULL_SIZE,
    HASH_SIZES,
    hex_hamming_distance,
    is_valid_hash,
)
from pixeltwin.operators.hash_keys import (
    Hashes,
    HashFormat,
    hex_encode_hashes,
    unhex_hashes,
)
from pixeltwin.operators.ordering import with_previous_row
from pixeltwin.operators.relational import aggregate, last_per_group


def filter_valid_hashes(
    rows: DataFrame, sizes: Sequence[int] = HASH_SIZES
) -> DataFrame:
    """Keep rows with a well-formed hash of one of the given sizes, and lowercase ``hash_hex``."""
    return rows.filter(is_valid_hash(sizes)).selectExpr(
        "* EXCEPT (hash_hex)", "lower(hash_hex) AS hash_hex"
    )


def checked_hashes(rows: DataFrame, sizes: Sequence[int] = HASH_SIZES) -> DataFrame:
    """Add a rejection ``reason``, null for valid hashes. Valid hashes are lowercased; the rest are left unchanged."""
    reason_expr = (
        f"CASE WHEN {is_valid_hash(sizes)} THEN NULL WHEN {is_valid_hash()} THEN 'other_hash_size' "
        "ELSE 'invalid_hash' END AS reason"
    )
    lowercase_expr = "if(reason IS NULL, lower(hash_hex), hash_hex) AS hash_hex"
    return rows.selectExpr("*", reason_expr).selectExpr(
        "* EXCEPT (hash_hex)", lowercase_expr
    )


def invalid_hashes(rows: DataFrame, sizes: Sequence[int] = HASH_SIZES) -> DataFrame:
    """Return the rows rejected by ``filter_valid_hashes``, with the rejection reason."""
    return checked_hashes(rows, sizes).filter("reason IS NOT NULL")


def get_latest_per_url(fingerprints: DataFrame) -> DataFrame:
    return last_per_group(fingerprints, ["url"], ["seq"])


def get_current_hashes(
    archive: DataFrame, sizes: Sequence[int] = HASH_SIZES
) -> DataFrame:
    """Return the latest valid fingerprint for each URL, by ``seq``."""
    return get_latest_per_url(
        filter_valid_hashes(archive, sizes).select(
            "url", "seq", "hash_size", "hash_hex"
        )
    )


def get_hash_url_history(fingerprints: DataFrame) -> DataFrame:
    """Return one row per hash and URL, with the first and last ``seq``.

    URLs are not collected into an array per hash, since a placeholder image can have billions of them.
    """
    return aggregate(
        fingerprints,
        ["hash_hex", "hash_size", "url"],
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
    )


def summarize_urls(
    urls: DataFrame, first_seq_col: str = "first_seq", last_seq_col: str = "last_seq"
) -> DataFrame:
    """Return ``n_urls``, ``first_url`` and ``last_url`` per hash. The input must have one row per hash and URL."""
    return aggregate(
        urls,
        ["hash_hex", "hash_size"],
        "count(*) AS n_urls",
        f"min_by(url, {first_seq_col}) AS first_url",
        f"max_by(url, {last_seq_col}) AS last_url",
    )


def searchable_catalog(archive: DataFrame, hash_size: int = FULL_SIZE) -> Hashes:
    """Return the archive's distinct hashes of the given size, with ``n_urls`` and ``last_url``, prepared for search."""
    catalog = summarize_urls(
        get_hash_url_history(unhex_hashes(filter_valid_hashes(archive, [hash_size])))
    )
    return Hashes.of(
        hex_encode_hashes(catalog, hash_size).select("hash_hex", "n_urls", "last_url"),
        HashFormat(hash_size),
    )


def searchable_hashes(archive: DataFrame, hash_size: int = FULL_SIZE) -> Hashes:
    """Return the distinct hashes of the given size, without URL metadata, prepared for search."""
    return Hashes.distinct(
        filter_valid_hashes(archive, [hash_size]), HashFormat(hash_size)
    )


def detect_hash_changes(
    archive: DataFrame, hash_size: int = FULL_SIZE, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Return rows whose hash differs from the URL's previous hash: 'edited' if within ``radius``, else 'replaced'."""
    versions = (
        filter_valid_hashes(archive, [hash_size])
        .select("seq", "url", "hash_hex")
        .distinct()
    )
    changed = with_previous_row(versions, ["url"], ["seq"], ["seq", "hash_hex"]).filter(
        "hash_hex != previous.hash_hex"
    )
    distance_expr = hex_hamming_distance("hash_hex", "previous.hash_hex", hash_size)
    changed = changed.selectExpr(
        "seq", "url", "previous.seq AS previous_seq", f"{distance_expr} AS distance"
    )
    return changed.selectExpr(
        "*", f"if(distance <= {radius}, 'edited', 'replaced') AS verdict"
    )
