"""Read a landing directory as a stream and apply each micro-batch to a snapshot exactly once.

Rows can arrive days late and must still be counted once, so no watermark is used. The queries keep no Spark state:
each micro-batch is first reduced to narrow rows, then deduplicated against the ids already stored in the snapshot.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixeltwin.operators.pruning import pruned
from pixeltwin.operators.relational import union_all
from pixeltwin.runtime import CountedRows, materialize
from pixeltwin.sources.files import Folder
from pixeltwin.sources.objects import ObjectFolder
from pixeltwin.sources.snapshots import QUARANTINE, Draft, Snapshot
from pixeltwin.sources.tables import SCHEMAS

# Cap the micro-batch size so that little progress is lost if the query stops while processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20

# Callback that writes a micro-batch's accepted and rejected rows to the draft of the next commit.
BatchHandler = Callable[[Draft, CountedRows, DataFrame], None]


def read_landing(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from a landing directory or a single file, using the given table's schema."""
    path = str(path)
    if Folder(spark, path).is_single_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return spark.readStream.schema(SCHEMAS[table]).options(**rate_limit).parquet(path)


class PictureLanding:
    """A landing directory that image files are moved into, exposed as a stream of uploads.

    Spark's file source skips names starting with ``_`` or ``.``, which many cameras produce, so each trigger
    lists the directory in Spark tasks instead. A file's ``upload_id`` is a hash of its name and content.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.sparkSession = spark
        self._folder = ObjectFolder(spark, location)

    def triggers(self) -> DataFrame:
        return (
            self.sparkSession.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def new_uploads(self, draft: Draft) -> DataFrame | None:
        """Record new or modified files in the ``landed`` table and return them, or None if there are none."""
        listing = self._folder.listing(self.sparkSession)
        processed_files = draft.read("landed", or_empty=listing.schema.toDDL())
        new_files, n_files = materialize(
            listing.join(processed_files, listing.columns, "left_anti")
        )
        if not n_files:
            return None
        draft.append(landed=new_files)
        return self._folder.fetch(new_files).selectExpr(
            "xxhash64(url, file_bytes) AS upload_id",
            "modified_at AS uploaded_at",
            "string(NULL) AS owner_id",
            "url AS file_name",
            "file_bytes",
        )


StreamSource = DataFrame | PictureLanding


def _deduplicate_across_batches(draft: Draft, df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and drop keys from earlier micro-batches. A key range filter enables Parquet data skipping."""
    df = df.dropDuplicates([key])
    tables = [name for name in ("arrivals", QUARANTINE) if draft.n_rows(name)]
    if not tables:
        return df
    batch = materialize(df)
    min_key, max_key = batch.rows.select(F.min(key), F.max(key)).first()
    seen_keys = union_all(draft.read(name).select(key) for name in tables).filter(
        F.col(key).between(min_key, max_key)
    )
    return batch.rows.join(
        pruned(CountedRows(seen_keys, sum(map(draft.n_rows, tables))), batch, key),
        key,
        "left_anti",
    )


def start(
    source: StreamSource,
    output: str,
    validate: Callable[[DataFrame], DataFrame],
    key_columns: Sequence[str],
    handler: BatchHandler,
    interval: str | None = None,
    merge_fns: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits one snapshot per micro-batch.

    ``validate`` sets a ``reason`` on invalid rows, which are quarantined with their ``key_columns``. The first of
    those columns is the deduplication key. Valid rows are appended to ``arrivals``, and ``handler`` then writes any
    derived tables. Each commit records its batch id, so a batch that Spark replays after a restart is not applied
    twice. Without an interval, the query stops once all available data is processed.
    """
    draft = Draft.latest(source.sparkSession, output)
    is_landing_zone = isinstance(source, PictureLanding)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if is_landing_zone:
            batch = source.new_uploads(draft)
        if (
            batch is None
            or not is_landing_zone
            and batch_id <= draft.properties.get("batch_id", -1)
        ):
            return
        handler(
            draft,
            *draft.screen(
                "arrivals",
                _deduplicate_across_batches(draft, validate(batch), key_columns[0]),
                key_columns,
            ),
        )
        draft.compact(**(merge_fns or {}))
        draft.commit(batch_id=batch_id)

    writer = (
        source.triggers() if is_landing_zone else source
    ).writeStream.foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", f"{output}/stream")
    return writer.trigger(
        **({"processingTime": interval} if interval else {"availableNow": True})
    ).start()


def await_snapshot(spark: SparkSession, query: StreamingQuery, output: str) -> Snapshot:
    """Wait for a query started without an interval to terminate, and return the latest committed snapshot."""
    query.awaitTermination()
    return Snapshot.latest(spark, output)
