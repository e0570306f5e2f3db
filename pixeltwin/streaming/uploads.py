"""Streaming queries over uploaded images. Images are hashed in the read stage, so their bytes are never shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE, SHORT_SIZE
from pixeltwin.operators.hash_keys import HashFormat
from pixeltwin.operators.logs import NOT_FOUND, is_displayed_result
from pixeltwin.operators.pictures import compute_hex_fingerprints
from pixeltwin.operators.pruning import pruned
from pixeltwin.operators.relational import aggregate, last_per_group, union_all
from pixeltwin.operators.search import find_nearest_hits
from pixeltwin.operators.skew import lookup
from pixeltwin.plans.full_index import load_index
from pixeltwin.plans.ingest import with_checksum
from pixeltwin.plans.sharded_index import load_shards, find_upload_hits
from pixeltwin.runtime import CountedRows, materialize
from pixeltwin.sources.objects import ObjectSource, ObjectStore, open_object_store
from pixeltwin.sources.snapshots import Draft, Snapshot
from pixeltwin.streaming.runner import StreamSource, start

ANSWERS_SCHEMA = (
    "upload_id bigint, status string, answer string, n_hits bigint, match_sha256 string"
)
PHOTO_ANSWERS_SCHEMA = (
    "upload_id bigint, file_name string, readable boolean, hash_hex string, found boolean, url string, distance int, "
    "match_sha256 string"
)
REPEATS_SCHEMA = "hash_hex string, n_uploads bigint, n_owners bigint, first_upload_id bigint, first_owner string, last_at timestamp"

# Predicates that select which of an upload's ranked hits is displayed.
HIT_SELECTION_FILTERS = {"last": "rank = n_hits", "best": "rank = 1"}


def _copy_matches(draft: Draft, store: ObjectStore, matches: CountedRows) -> DataFrame:
    """Copy matched images that are missing from ``matched_files``, and return the matches with their ``sha256``."""
    urls_to_fetch = matches.rows.filter("url IS NOT NULL").select("url").distinct()
    if "matched_files" in draft:
        urls_to_fetch = urls_to_fetch.join(
            pruned(draft.counted("matched_files"), matches, "url"), "url", "left_anti"
        )
    draft.append(
        matched_files=with_checksum(store.fetch(urls_to_fetch, matches.n_rows))
    )
    checksums = pruned(draft.counted("matched_files"), matches, "url").select(
        "url", "sha256"
    )
    return lookup(matches.rows, checksums, ["url"], "left", matches.n_rows)


def start_upload_matching(
    uploads: StreamSource,
    index: str,
    objects: ObjectSource,
    output: str,
    radius: int = DEFAULT_RADIUS,
    hash_size: int = FULL_SIZE,
    pick: str = "last",
    interval: str | None = None,
) -> StreamingQuery:
    """Search a sharded index for each upload, and append to ``hits``, ``answers`` and ``matched_files``.

    The upload page has always displayed the last (farthest) hit; ``pick="best"`` selects the nearest instead.
    The index is reloaded for each micro-batch, so images added while the query is running are searchable.
    """
    spark = uploads.sparkSession
    hit_filter = HIT_SELECTION_FILTERS[pick]
    store = open_object_store(spark, objects)
    Snapshot.load(spark, index, hash_size=hash_size, rounded=True)

    def process_batch(draft: Draft, accepted: CountedRows, rejected: DataFrame) -> None:
        hits = find_upload_hits(
            accepted, *load_shards(spark, index, hash_size), radius, total="n_hits"
        )
        draft.append(hits=hits.drop("n_hits"))
        # Spark pushes this filter below the joins, so only one hit per upload is shuffled to build the answers.
        matches = hits.filter(hit_filter).selectExpr(
            "upload_id", "n_hits", f"if({is_displayed_result('url')}, url, NULL) AS url"
        )
        matches = _copy_matches(draft, store, materialize(matches))
        answers = union_all([accepted.rows, rejected]).join(
            matches, "upload_id", "left"
        )
        answers = answers.selectExpr(
            "upload_id",
            "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN url IS NULL THEN 'not_found' ELSE 'found' END AS status",
            f"coalesce(url, '{NOT_FOUND}') AS answer",
            "coalesce(n_hits, 0) AS n_hits",
            "sha256 AS match_sha256",
        )
        draft.append(answers=answers)

    def hash_and_validate(batch: DataFrame) -> DataFrame:
        return compute_hex_fingerprints(
            batch, HashFormat(hash_size, rounded=True), ["upload_id"]
        )

    return start(
        uploads, output, hash_and_validate, ["upload_id"], process_batch, interval
    )


def read_upload_answers(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("answers", or_empty=ANSWERS_SCHEMA)


def start_photo_matching(
    uploads: StreamSource,
    index: str,
    photos: ObjectSource,
    output: str,
    radius: int = DEFAULT_RADIUS,
    hash_size: int = SHORT_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Search a photo index for each upload, and append to ``answers`` and ``matched_files``.

    The match is the first URL of the nearest hash. An index built with a different hash size, rounding or
    thumbnail method is rejected.
    """
    spark = uploads.sparkSession
    hash_format = HashFormat(hash_size, averaged=True)
    store = open_object_store(spark, photos)
    Snapshot.load(spark, index, averaged=True)
    load_index(spark, index, hash_size, radius)

    def process_batch(draft: Draft, accepted: CountedRows, rejected: DataFrame) -> None:
        matches = find_nearest_hits(
            accepted,
            load_index(spark, index, hash_size, radius),
            radius,
            url="first_url",
        )
        matches = _copy_matches(
            draft,
            store,
            materialize(
                matches.selectExpr("upload_id", "first_url AS url", "distance")
            ),
        )
        answers = union_all([accepted.rows, rejected]).join(
            matches, "upload_id", "left"
        )
        answers = answers.selectExpr(
            "upload_id",
            "file_name",
            "reason IS NULL AS readable",
            "hash_hex",
            "url IS NOT NULL AS found",
            "url",
            "distance",
            "sha256 AS match_sha256",
        )
        draft.append(answers=answers)

    key_columns = ["upload_id", "file_name"]
    return start(
        uploads,
        output,
        lambda batch: compute_hex_fingerprints(batch, hash_format, key_columns),
        key_columns,
        process_batch,
        interval,
    )


def read_photo_answers(snapshot: Snapshot) -> DataFrame:
    return snapshot.read("answers", or_empty=PHOTO_ANSWERS_SCHEMA)


def _aggregate_upload_counts(tallies: DataFrame) -> DataFrame:
    return aggregate(
        tallies,
        ["hash_hex", "owner_id"],
        "sum(n_uploads) AS n_uploads",
        "min(first) AS first",
        "max(last_at) AS last_at",
    )


def _get_latest_repeats(repeats: DataFrame) -> DataFrame:
    return last_per_group(repeats, ["hash_hex"], ["n_uploads"])


def start_repeat_tracking(
    uploads: StreamSource,
    output: str,
    hash_size: int = FULL_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``repeats``: images uploaded more than once, with their distinct owner count and first uploader.

    ``tallies`` stores counts per image and owner, which avoids collecting an image's owners into a single set.
    Each micro-batch recomputes ``repeats`` only for the images it contains.
    """

    def process_batch(draft: Draft, accepted: CountedRows, _: DataFrame) -> None:
        has_history = "tallies" in draft
        upload_events = accepted.rows.selectExpr(
            "hash_hex",
            "owner_id",
            "1L AS n_uploads",
            "struct(uploaded_at, upload_id) AS first",
            "uploaded_at AS last_at",
        )
        upload_counts = draft.add("tallies", _aggregate_upload_counts(upload_events))
        if has_history:
            affected_hashes = upload_counts.select("hash_hex").distinct()
            upload_counts = _aggregate_upload_counts(
                lookup(draft.read("tallies"), affected_hashes, ["hash_hex"])
            )
        repeats = aggregate(
            upload_counts,
            ["hash_hex"],
            "sum(n_uploads) AS n_uploads",
            "count(owner_id) AS n_owners",
            "min(first).upload_id AS first_upload_id",
            "min_by(owner_id, first) AS first_owner",
            "max(last_at) AS last_at",
        )
        draft.append(repeats=repeats.filter("n_uploads > 1"))

    def hash_and_validate(batch: DataFrame) -> DataFrame:
        return compute_hex_fingerprints(
            batch, HashFormat(hash_size), ["upload_id", "uploaded_at", "owner_id"]
        )

    merge_fns = {"tallies": _aggregate_upload_counts, "repeats": _get_latest_repeats}
    return start(
        uploads,
        output,
        hash_and_validate,
        ["upload_id"],
        process_batch,
        interval,
        merge_fns,
    )


def read_repeats(snapshot: Snapshot) -> DataFrame:
    return _get_latest_repeats(snapshot.read("repeats", or_empty=REPEATS_SCHEMA))
