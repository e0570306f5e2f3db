"""Image ownership, delete request authorization and copy detection.

An ownership record ``(image_uid, owner_id, image_name, uploaded_at)`` refers to archived pool files, whose
keys are ``pool/<image_uid>-<name>``. All ids and names are compared exactly, and nulls never match.
"""

from pyspark.sql import DataFrame

from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE
from pixeltwin.functions.urls import is_pool_file, extract_pool_image_id
from pixeltwin.operators.archive import get_current_hashes
from pixeltwin.operators.hamming_join import within
from pixeltwin.operators.hash_keys import Hashes
from pixeltwin.operators.ordering import with_row_number
from pixeltwin.operators.relational import aggregate, first_per_group
from pixeltwin.operators.search import hand_out
from pixeltwin.operators.skew import (
    fan_out,
    find_skewed_join_keys,
    lookup,
    with_salt_counts,
)
from pixeltwin.runtime import run_in_parallel, materialize

# The account that may delete other accounts, and that cannot be deleted itself.
ADMINISTRATOR = "ADMIN"

# Oldest first, null timestamps last.
REGISTRATION_ORDER = ("uploaded_at IS NULL", "uploaded_at", "image_uid")
REQUEST_ORDER = ("requested_at", "delete_id")

# Single-bit masks of a bigint. Each can represent one hot hash shared by many owners.
_FLAGS = [1 << bit for bit in range(63)]


def list_owner_images(owners: DataFrame) -> DataFrame:
    """Number each owner's records in registration order, and add the owner's record count."""
    owned_df = owners.filter("owner_id IS NOT NULL")
    numbered_df = with_row_number(
        owned_df, ["owner_id"], REGISTRATION_ORDER, "list_no", total="n_owned"
    )
    return numbered_df.select(
        "image_uid", "owner_id", "list_no", "n_owned", "image_name", "uploaded_at"
    )


def filter_pool_files(archive: DataFrame) -> DataFrame:
    """Keep the archive rows that are pool files, and add their ``image_uid``."""
    return archive.filter(is_pool_file("url")).selectExpr(
        "*", f"{extract_pool_image_id('url')} AS image_uid"
    )


def count_pool_files(owners: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each ownership record's pool file count and the URL of its first file by ``seq``."""
    files_df = aggregate(
        filter_pool_files(archive), ["image_uid", "url"], "min(seq) AS seq"
    )
    files_df = aggregate(
        files_df, ["image_uid"], "count(*) AS n_files", "min_by(url, seq) AS url"
    )
    return owners.join(files_df, "image_uid", "left").selectExpr(
        "image_uid", "coalesce(n_files, 0) AS n_files", "url"
    )


def _with_removed_url(images_df: DataFrame, archive: DataFrame) -> DataFrame:
    first_files_df = aggregate(
        filter_pool_files(archive), ["image_uid"], "min_by(url, seq) AS removed_url"
    )
    return images_df.join(first_files_df, "image_uid", "left")


def validate_image_delete_requests(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the distinct image delete requests, with a rejection ``reason`` for those not made by the owner."""
    image_requests_df = requests.filter("target_kind = 'image'").distinct()
    image_requests_df = lookup(
        image_requests_df,
        owners.selectExpr("image_uid AS target_id", "owner_id"),
        ["target_id"],
        "left",
    )
    return image_requests_df.selectExpr(
        *requests.columns, "if(requester = owner_id, NULL, 'not_the_owner') AS reason"
    )


def validate_account_delete_requests(requests: DataFrame) -> DataFrame:
    """Return the account delete requests, with a ``reason`` for those that are rejected."""
    reason_sql = (
        f"CASE WHEN requester IS DISTINCT FROM '{ADMINISTRATOR}' THEN 'not_the_administrator' "
        f"WHEN target_id IS NULL THEN 'no_target' WHEN target_id = '{ADMINISTRATOR}' THEN 'protected_account' END"
    )
    return requests.filter("target_kind = 'owner'").selectExpr(
        "*", f"{reason_sql} AS reason"
    )


def _get_earliest_approved(validated_df: DataFrame, target_column: str) -> DataFrame:
    approved_df = validated_df.filter("reason IS NULL").selectExpr(
        f"target_id AS {target_column}", *REQUEST_ORDER
    )
    return first_per_group(approved_df, [target_column], REQUEST_ORDER).select(
        target_column, "delete_id"
    )


def image_deletions(
    requests: DataFrame, owners: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each image delete request: 'deleted', 'already_deleted' or 'refused'."""
    validated_df = validate_image_delete_requests(requests, owners)
    deleted_df = _with_removed_url(
        _get_earliest_approved(validated_df, "image_uid"), archive
    )
    outcome_sql = "if(reason IS NULL, if(image_uid IS NULL, 'already_deleted', 'deleted'), 'refused')"
    return validated_df.join(deleted_df, "delete_id", "left").selectExpr(
        "delete_id",
        "target_id AS image_uid",
        f"{outcome_sql} AS outcome",
        "removed_url",
    )


def _get_deleted_account_images(requests: DataFrame, owners: DataFrame) -> DataFrame:
    deleted_accounts_df = _get_earliest_approved(
        validate_account_delete_requests(requests), "owner_id"
    )
    return lookup(
        owners.select("image_uid", "owner_id"), deleted_accounts_df, ["owner_id"]
    )


def account_deletions(
    requests: DataFrame, owners: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the records of deleted accounts, each with the earliest approved request and its first pool file."""
    removed_df = _with_removed_url(
        _get_deleted_account_images(requests, owners), archive
    )
    return removed_df.select("image_uid", "owner_id", "delete_id", "removed_url")


def get_deleted_images(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the ``image_uid`` of every image deleted by its owner or through an account deletion."""
    owner_deleted_df = (
        validate_image_delete_requests(requests, owners)
        .filter("reason IS NULL")
        .selectExpr("target_id AS image_uid")
    )
    return owner_deleted_df.union(
        _get_deleted_account_images(requests, owners).select("image_uid")
    ).distinct()


def get_rejected_requests(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the rejected image and account delete requests, with the reason."""
    validated_df = validate_image_delete_requests(requests, owners).unionByName(
        validate_account_delete_requests(requests)
    )
    return validated_df.filter("reason IS NOT NULL")


def with_removed_flag(fingerprints: DataFrame, deleted_df: DataFrame) -> DataFrame:
    """Add ``removed``, which is true for every pool file of a deleted image."""
    pool_df = lookup(
        filter_pool_files(fingerprints),
        deleted_df.selectExpr("image_uid", "true AS gone"),
        ["image_uid"],
        "left",
    )
    non_pool_df = fingerprints.filter(f"NOT {is_pool_file('url')}").selectExpr(
        "*", "false AS removed"
    )
    return non_pool_df.unionByName(
        pool_df.selectExpr(*fingerprints.columns, "gone IS NOT NULL AS removed")
    )


def get_ownership_claims(archive: DataFrame, owners: DataFrame) -> DataFrame:
    """Return one row per owned record and current ``hash_hex`` of its pool files, with ``n_files``."""
    files_df = filter_pool_files(get_current_hashes(archive, [FULL_SIZE]))
    files_df = aggregate(files_df, ["image_uid", "hash_hex"], "count(*) AS n_files")
    return lookup(
        files_df,
        owners.filter("owner_id IS NOT NULL").drop("image_name"),
        ["image_uid"],
    )


def first_claims(archive: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the ``image_uid`` and ``owner_id`` of the earliest claim on each hash."""
    earliest_df = first_per_group(
        get_ownership_claims(archive, owners), ["hash_hex"], REGISTRATION_ORDER
    )
    return earliest_df.select("hash_hex", "image_uid", "owner_id")


def find_ownership_conflicts(archive: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the hashes claimed by multiple owners, each with its earliest claim."""
    owner_claims_df = aggregate(
        get_ownership_claims(archive, owners),
        ["hash_hex", "owner_id"],
        "count(*) AS n_images",
        f"min(struct({', '.join(REGISTRATION_ORDER)})) AS first_claim",
    )
    return aggregate(
        owner_claims_df,
        ["hash_hex"],
        "count(*) AS n_owners",
        "sum(n_images) AS n_images",
        "min(first_claim).image_uid AS first_uid",
        "min_by(owner_id, first_claim) AS first_owner",
    ).filter("n_owners > 1")


def _explode_flags_sql(mask_column: str) -> str:
    all_flags_sql = (
        f"transform(sequence(0, {len(_FLAGS) - 1}), bit -> shiftleft(1L, bit))"
    )
    return (
        f"explode(filter({all_flags_sql}, flag -> {mask_column} & flag != 0)) AS flag"
    )


def _count_matched_urls(owned_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``(owner_id, n_urls)`` partial counts that sum to the distinct URLs matching any of an owner's hashes.

    A placeholder image has many owners and many near-duplicates. To avoid enumerating those pairs, the most skewed
    hashes each get a bit flag, and their URLs are counted once per bitmask. All other hashes are joined.
    """
    join_keys = ["probe_hash_id"]
    if not (
        flags := dict(
            zip(find_skewed_join_keys(owned_df, matches_df, join_keys), _FLAGS)
        )
    ):
        joined_df = owned_df.join(matches_df.hint("merge"), join_keys)
        return (
            joined_df.select("owner_id", "hash_id", "n_urls").distinct().drop("hash_id")
        )
    owned_df, matches_df = (
        with_salt_counts(side, join_keys, flag=flags) for side in (owned_df, matches_df)
    )
    owner_masks = materialize(
        aggregate(owned_df.filter("flag > 0"), ["owner_id"], "bit_or(flag) AS holds")
    )
    match_masks_df = materialize(
        aggregate(
            matches_df.filter("flag > 0"),
            ["hash_id", "n_urls"],
            "bit_or(flag) AS near_to",
        )
    ).rows

    owner_flags_df = (
        owner_masks.rows.select("holds")
        .distinct()
        .selectExpr("*", _explode_flags_sql("holds"))
    )
    match_flags_df = aggregate(
        match_masks_df, ["near_to"], "sum(n_urls) AS n_urls"
    ).selectExpr("*", _explode_flags_sql("near_to"))
    unique_mask_pairs_df = fan_out(owner_flags_df, match_flags_df, ["flag"]).filter(
        "holds & near_to & (flag - 1) = 0"
    )
    mask_counts_df = aggregate(unique_mask_pairs_df, ["holds"], "sum(n_urls) AS n_urls")
    hot_counts_df = lookup(
        owner_masks.rows, mask_counts_df, ["holds"], largest=owner_masks.n_rows
    )

    owned_df = lookup(
        owned_df.filter("flag IS NULL").select("owner_id", *join_keys),
        owner_masks.rows,
        ["owner_id"],
        "left",
    )
    matches_df = (
        matches_df.filter("flag IS NULL")
        .drop("flag")
        .join(match_masks_df.drop("n_urls"), "hash_id", "left")
    )
    remaining_df = fan_out(owned_df, matches_df, join_keys).filter(
        "coalesce(holds & near_to, 0) = 0"
    )
    remaining_df = remaining_df.select("owner_id", "hash_id", "n_urls").distinct()
    return hot_counts_df.select("owner_id", "n_urls").union(
        remaining_df.drop("hash_id")
    )


def build_copy_report(
    archive: DataFrame, owners: DataFrame, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Count, per owner, their own URLs and the other URLs that are near or exact duplicates of them.

    URL counts are pre-aggregated per hash. An owner's own URLs match at distance 0, so they are subtracted.
    """
    url_counts_df = aggregate(
        get_current_hashes(archive, [FULL_SIZE]), ["hash_hex"], "count(*) AS n_urls"
    )

    def get_owned_hashes() -> tuple[DataFrame, int, Hashes]:
        owned_hashes = materialize(
            aggregate(
                get_ownership_claims(archive, owners),
                ["owner_id", "hash_hex"],
                "sum(n_files) AS n_owned",
            )
        )
        return *owned_hashes, Hashes.distinct(owned_hashes.rows)

    (owned_df, n_owned, probes), corpus = run_in_parallel(
        archive.sparkSession, get_owned_hashes, lambda: Hashes.of(url_counts_df)
    )
    matches_df = materialize(
        within(probes, corpus, radius).select(
            "probe_hash_id", "hash_id", "n_urls", "distance"
        )
    ).rows
    self_matches_df = probes.rows.selectExpr(
        "hash_hex AS probe_hash_hex", "hash_id AS probe_hash_id"
    )
    self_matches_df = self_matches_df.join(
        matches_df.filter("distance = 0").hint("merge"), "probe_hash_id"
    )
    owner_hashes_df = hand_out(owned_df, self_matches_df, largest=n_owned).select(
        "owner_id", "probe_hash_id", "n_owned", "n_urls"
    )
    owner_hashes_df = materialize(owner_hashes_df).rows
    owner_totals_df = aggregate(
        owner_hashes_df,
        ["owner_id"],
        "sum(n_owned) AS n_owned",
        "sum(n_urls - n_owned) AS n_identical",
    )
    match_counts_df = _count_matched_urls(
        owner_hashes_df.select("owner_id", "probe_hash_id"), matches_df.drop("distance")
    )
    return owner_totals_df.join(
        aggregate(match_counts_df, ["owner_id"], "sum(n_urls) AS n_reached"), "owner_id"
    ).selectExpr(
        "owner_id", "n_owned", "n_reached - n_owned AS n_copies", "n_identical"
    )
