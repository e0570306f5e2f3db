"""Jobs that compute, store and search image embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE
from pixeltwin.functions.vectors import is_finite_vector
from pixeltwin.operators import neighbours
from pixeltwin.operators.pictures import embeddings, compute_hashes_and_embeddings
from pixeltwin.operators.points import Points
from pixeltwin.operators.relational import last_per_group
from pixeltwin.operators.search import find_nearest_hits
from pixeltwin.plans.full_index import load_index
from pixeltwin.runtime import (
    CountedRows,
    run_in_parallel,
    materialize,
    repartition_small_input,
)
from pixeltwin.sources.database import VectorDatabase
from pixeltwin.sources.models import (
    Network,
    NetworkSource,
    load_network,
    matrix_to_df,
    read_matrix,
)
from pixeltwin.sources.objects import ObjectSource, open_object_store, read_manifest
from pixeltwin.sources.snapshots import (
    QUARANTINE,
    Draft,
    IncompatibleSnapshot,
    Snapshot,
)
from pixeltwin.sources.upserts import append_new_rows, replace_rows, filter_by_keys

VECTOR_LENGTH = 64
DEFAULT_K = 10

# Maximum squared Euclidean distance between the embeddings of near-duplicate images.
NEAR_DUPLICATE_DISTANCE = 0.1

CALIBRATION_PROBES = 300


def filter_valid_vectors(
    vectors_df: DataFrame, length: int = VECTOR_LENGTH
) -> DataFrame:
    return vectors_df.filter(is_finite_vector("embedding", length))


def embed_pictures(images_df: DataFrame, model: NetworkSource, output: str) -> Snapshot:
    """Write ``vectors``, one embedding per distinct url, and quarantine malformed images."""
    network = load_network(images_df.sparkSession, model)
    embeddings_df = embeddings(
        repartition_small_input(images_df), network
    ).dropDuplicates(["url"])
    draft = Draft.fresh(images_df.sparkSession, output)
    reason_expr = "if(readable, NULL, 'malformed') AS reason"
    draft.screen(
        "vectors", embeddings_df.selectExpr("url", "embedding", reason_expr), ["url"]
    )
    return draft.commit(length=network.length, network=network.digest)


def _read_from_database(
    spark: SparkSession,
    database: VectorDatabase,
    table: str,
    schema: StructType,
    network: Network,
) -> CountedRows:
    """Read and materialize a vector table. Raises if any vector was produced by a different network."""
    stored_df, n_rows = materialize(
        database.read(spark, table, StructType([*schema]).add("network", "string"))
    )
    if not stored_df.filter(stored_df.network != network.digest).isEmpty():
        raise IncompatibleSnapshot(
            f"{database.prefix}{table} holds the vectors of another network"
        )
    return CountedRows(stored_df.drop("network"), n_rows)


def _upsert_to_database(
    database: VectorDatabase, table: str, vectors_df: DataFrame, network: Network
) -> None:
    """Upsert vectors keyed on their first column. Raises if the table holds vectors from a different network."""
    tagged_df = vectors_df.withColumn("network", F.lit(network.digest))
    database.prepare(table, tagged_df)
    existing_row = (
        database.read(vectors_df.sparkSession, table, tagged_df.schema)
        .select("network")
        .first()
    )
    if existing_row and existing_row.network != network.digest:
        raise IncompatibleSnapshot(
            f"{database.prefix}{table} holds the vectors of another network"
        )
    database.upsert(table, tagged_df, vectors_df.columns[0])


def build_vector_table(
    spark: SparkSession,
    manifest: DataFrame | str,
    objects: ObjectSource,
    model: NetworkSource,
    output: str,
    database: VectorDatabase | None = None,
    upsert: bool = False,
) -> Snapshot:
    """Write ``vectors``, one embedding per image in the manifest, and quarantine missing and unreadable files.

    Overwrites the table at ``output`` by default. With ``upsert``, merges by url instead, and raises if a different
    network produced that table. If a database is given, the vectors are also upserted there.
    """
    network = load_network(spark, model)
    manifest = read_manifest(spark, manifest)
    draft = (
        Draft.latest(spark, output).require(network=network.digest)
        if upsert
        else Draft.fresh(spark, output)
    )
    urls_df, n_urls = materialize(manifest.select("url").distinct())
    embeddings_df = embeddings(
        open_object_store(spark, objects).pictures(urls_df, n_urls), network
    )
    reason_expr = "CASE WHEN readable THEN NULL WHEN NOT readable THEN 'unreadable' ELSE 'missing' END AS reason"
    validated_df = urls_df.join(embeddings_df, "url", "left").selectExpr(
        "url", "embedding", reason_expr
    )
    if "vectors" in draft:
        validated_df = materialize(validated_df).rows
        vectors = CountedRows(
            validated_df.filter("reason IS NULL").drop("reason"), n_urls
        )
        replace_rows(draft, "vectors", vectors, "url", vectors.rows)
        append_new_rows(
            draft,
            QUARANTINE,
            validated_df.filter("reason IS NOT NULL").drop("embedding"),
        )
    else:
        vectors, _ = draft.screen("vectors", validated_df, ["url"])
    if database:
        _upsert_to_database(database, "collection_vectors", vectors.rows, network)
    return draft.commit(length=network.length, network=network.digest)


def _load_vector_table(
    spark: SparkSession,
    location: str,
    network: Network,
    database: VectorDatabase | None = None,
) -> Points:
    vectors = Snapshot.load(spark, location, network=network.digest).counted("vectors")
    if database:
        vectors = _read_from_database(
            spark, database, "collection_vectors", vectors.rows.schema, network
        )
    return Points(vectors.rows.selectExpr("url AS id", "embedding"), vectors.n_rows)


def search_uploads(
    uploads: DataFrame,
    model: NetworkSource,
    vector_table: str,
    output: str,
    k: int = DEFAULT_K,
    database: VectorDatabase | None = None,
) -> Snapshot:
    """Upsert each upload into ``upload_vectors``, and write its k nearest stored images to ``neighbours``.

    The search uses the persisted vectors, read back from the database if one is given, otherwise from
    ``vector_table`` and ``output``. Raises if they were produced by a different network.
    """
    spark = uploads.sparkSession
    network = load_network(spark, model)
    corpus = _load_vector_table(spark, vector_table, network, database)
    draft = Draft.latest(spark, output).require(network=network.digest)
    embeddings_df, n_uploads = materialize(
        embeddings(
            repartition_small_input(uploads), network, ["upload_id"]
        ).dropDuplicates(["upload_id"])
    )
    vectors = CountedRows(embeddings_df.filter("readable").drop("readable"), n_uploads)
    if database:
        _upsert_to_database(database, "upload_vectors", vectors.rows, network)
        stored_vectors = _read_from_database(
            spark, database, "upload_vectors", vectors.rows.schema, network
        )
    else:
        replace_rows(draft, "upload_vectors", vectors, "upload_id", vectors.rows)
        stored_vectors = draft.counted("upload_vectors")
    probes = Points(
        filter_by_keys(stored_vectors, vectors, "upload_id").toDF("id", "embedding"),
        n_uploads,
    )
    neighbours_df = neighbours.find_exact_neighbours(probes, corpus, k)
    unreadable_df = embeddings_df.filter("NOT readable").selectExpr(
        "upload_id", "'unreadable' AS reason"
    )
    neighbours_df = neighbours_df.selectExpr(
        "probe_id AS upload_id", "rank", "match_id AS url", "distance"
    )
    run_in_parallel(
        spark,
        lambda: draft.write(neighbours=neighbours_df),
        lambda: append_new_rows(draft, QUARANTINE, unreadable_df),
    )
    draft.compact()
    return draft.commit(length=network.length, network=network.digest, k=k)


def embed_and_search(
    manifest: DataFrame | str,
    objects: ObjectSource,
    uploads: DataFrame,
    model: NetworkSource,
    base_path: str,
    k: int = DEFAULT_K,
    database: VectorDatabase | None = None,
) -> Snapshot:
    """Upsert a collection's vectors into ``<base_path>/collection``, then write search results to ``<base_path>/uploads``."""
    spark = uploads.sparkSession
    network = load_network(spark, model)
    collection = build_vector_table(
        spark,
        manifest,
        objects,
        network,
        f"{base_path}/collection",
        database,
        upsert=True,
    )
    return search_uploads(
        uploads, network, collection.location, f"{base_path}/uploads", k, database
    )


def hybrid_search(
    uploads: DataFrame,
    index: str,
    model: NetworkSource,
    vector_table: str,
    radius: int = DEFAULT_RADIUS,
    max_distance: float = NEAR_DUPLICATE_DISTANCE,
    hash_size: int = FULL_SIZE,
) -> DataFrame:
    """Match each upload by fingerprint, falling back to the more expensive vector search for unmatched uploads."""
    spark = uploads.sparkSession
    network = load_network(spark, model)
    catalog = load_index(spark, index, hash_size, radius)
    corpus = _load_vector_table(spark, vector_table, network)
    features_df = compute_hashes_and_embeddings(
        repartition_small_input(uploads), catalog.form, network, ["upload_id"]
    )
    features_df, n_uploads = materialize(features_df.dropDuplicates(["upload_id"]))
    hashed_df = features_df.filter("readable").select("upload_id", "hash_hex")
    hash_matches_df = find_nearest_hits(
        CountedRows(hashed_df, n_uploads), catalog, radius
    )
    hash_matches_df, n_matched = materialize(
        hash_matches_df.selectExpr("upload_id", "last_url", "distance AS hash_distance")
    )
    results_df = features_df.join(hash_matches_df, "upload_id", "left")
    unmatched_df = results_df.filter("readable AND last_url IS NULL").selectExpr(
        "upload_id AS id", "embedding"
    )
    vector_matches_df = neighbours.find_exact_neighbours(
        Points(unmatched_df, n_uploads - n_matched), corpus, k=1, limit=max_distance
    )
    found_by_expr = (
        "CASE WHEN NOT readable THEN 'unreadable' WHEN last_url IS NOT NULL THEN 'hash' "
        "WHEN match_id IS NOT NULL THEN 'vector' ELSE 'none' END AS found_by"
    )
    return results_df.join(
        vector_matches_df.withColumnRenamed("probe_id", "upload_id"),
        "upload_id",
        "left",
    ).selectExpr(
        "upload_id",
        found_by_expr,
        "coalesce(last_url, match_id) AS url",
        "hash_distance",
        "distance AS vector_distance",
    )


def upsert_vectors(
    vectors_df: DataFrame,
    location: str,
    database: VectorDatabase | None = None,
    length: int = VECTOR_LENGTH,
) -> DataFrame:
    """Upsert valid vectors by url, keeping the latest by ``saved_at``, and return the full updated table.

    The table is stored in the database if one is given, otherwise at ``location``. Invalid vectors are always
    quarantined at ``location``.
    """
    spark = vectors_df.sparkSession
    draft = Draft.latest(spark, location).require(length=length)
    order_cols = ["saved_at", "vector_id"]
    invalid_df = vectors_df.filter(
        f"{is_finite_vector('embedding', length)} IS NOT TRUE"
    )
    append_new_rows(
        draft, QUARANTINE, invalid_df.selectExpr("*", "'invalid_vector' AS reason")
    )
    batch = materialize(
        last_per_group(filter_valid_vectors(vectors_df, length), ["url"], order_cols)
    )
    if database:
        database.upsert("vectors", batch.rows, "url", order_cols)
        draft.commit(length=length)
        return database.read(spark, "vectors", batch.rows.schema)
    latest_df = batch.rows
    if "vectors" in draft:
        latest_df = last_per_group(
            latest_df.unionByName(
                filter_by_keys(draft.counted("vectors"), batch, "url")
            ),
            ["url"],
            order_cols,
        )
    replace_rows(draft, "vectors", batch, "url", latest_df)
    draft.compact()
    return draft.commit(length=length).read("vectors")


def build_vector_index(
    corpus: Points,
    output: str,
    typical_probes: Points | None = None,
    k: int = DEFAULT_K,
    recall: float = 0.97,
) -> Snapshot:
    """Build an IVF index of ``(id, embedding)`` rows, and record the nprobe (``visits``) needed for the target recall.

    nprobe is calibrated on a sample of ``typical_probes`` if given, otherwise on a sample of the corpus.
    """
    spark = corpus.rows.sparkSession
    centroids, calibration_probes = run_in_parallel(
        spark,
        lambda: neighbours.fit_ivf_centroids(corpus),
        lambda: (typical_probes or corpus).sample(CALIBRATION_PROBES, seed=1),
    )
    draft = Draft.fresh(spark, output)
    assigned_df = neighbours.assign_nearest_cell(
        corpus.rows.select("id", "embedding"), centroids
    )
    draft.write(
        vectors=assigned_df.orderBy("cell", "id"),
        centres=matrix_to_df(spark, centroids, "cell"),
    )
    nprobe = neighbours.estimate_nprobe(
        draft.read("vectors"), centroids, calibration_probes, k, recall
    )
    return draft.commit(model="vector_index", visits=nprobe)


def search_vector_index(
    index: str, probes: Points, k: int = DEFAULT_K, visits: int | None = None
) -> DataFrame:
    """Return approximate nearest neighbours from an IVF index. Increase ``visits`` (nprobe) for higher recall."""
    snapshot = Snapshot.load(probes.rows.sparkSession, index, model="vector_index")
    corpus = Points(*snapshot.counted("vectors"))
    _, centroids = read_matrix(snapshot, "centres")
    return neighbours.search_cells(
        probes, corpus, centroids, k, visits=visits or snapshot.properties["visits"]
    )
