"""Run the main jobs from a shell or through ``spark-submit``. Each prints the row counts of the tables it committed."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pixeltwin.functions.hashes import DEFAULT_RADIUS, FULL_SIZE
from pixeltwin.plans import (
    full_index,
    index_updates,
    maintenance,
    photos,
    sharded_index,
    training,
    vectors,
)
from pixeltwin.queries import discover_queries
from pixeltwin.session import start_session
from pixeltwin.sources.database import VectorDatabase
from pixeltwin.sources.objects import open_object_store, read_probes
from pixeltwin.sources.snapshots import Snapshot, publish
from pixeltwin.sources.tables import read_with_schema
from pixeltwin.streaming.runner import (
    StreamSource,
    PictureLanding,
    await_snapshot,
    read_landing,
)
from pixeltwin.streaming.uploads import (
    HIT_SELECTION_FILTERS,
    start_photo_matching,
    start_upload_matching,
)

Job = Callable[[SparkSession, argparse.Namespace], Snapshot]

OPTIONS = {
    "manifest": {
        "required": True,
        "help": "text with one object key per line, or a .parquet table",
    },
    "objects": {
        "required": True,
        "help": "a folder of files, or a .parquet table of them",
    },
    "probes": {
        "required": True,
        "help": "a picture, a folder of pictures, or a .parquet table of uploads",
    },
    "averaged": {
        "action": "store_true",
        "help": "hash thumbnails that average areas, as suits JPEG photographs",
    },
    "uploads": {"required": True, "help": "Parquet files of uploads"},
    "picture-files": {
        "action": "store_true",
        "help": "the folder of uploads receives picture files, not Parquet",
    },
    "jdbc-url": {"help": "keep the vectors in this SQL database"},
    "requests": {"required": True, "help": "Parquet files of delete requests"},
    "owners": {"required": True, "help": "Parquet files of ownership records"},
    "archive": {"required": True, "help": "Parquet files of archived hashes"},
    "index": {
        "required": True,
        "help": "the output location of the job that built the index or vector table",
    },
    "model": {
        "required": True,
        "help": "an .onnx file, a .parquet table of those or of weights, or a trained one",
    },
    "output": {"required": True, "help": "where to commit the results"},
    "name": {
        "required": True,
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"required": True, "help": "a dataset folder"},
    "hash-size": {
        "type": int,
        "default": FULL_SIZE,
        "help": "a hash has the square of this many bits",
    },
    "radius": {
        "type": int,
        "default": DEFAULT_RADIUS,
        "help": "the most bits in which a match may differ",
    },
    "k": {"type": int, "default": vectors.DEFAULT_K, "help": "neighbours per probe"},
    "epochs": {"type": int, "default": training.EPOCHS},
    "pick": {
        "choices": list(HIT_SELECTION_FILTERS),
        "default": "last",
        "help": "which hit is the answer",
    },
    "interval": {
        "help": "keep running with this trigger, such as '10 seconds'; by default stop when caught up"
    },
}

JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        JOBS[job.__name__.replace("_", "-")] = job, options
        return job

    return register


def _get_database(args: argparse.Namespace) -> VectorDatabase | None:
    return VectorDatabase(args.jdbc_url) if args.jdbc_url else None


def _read_uploads(spark: SparkSession, args: argparse.Namespace) -> StreamSource:
    return (
        PictureLanding(spark, args.uploads)
        if args.picture_files
        else read_landing(spark, args.uploads, "uploads")
    )


def _read_deletion_tables(spark: SparkSession, args: argparse.Namespace) -> list:
    paths = {
        "delete_requests": args.requests,
        "image_owners": args.owners,
        "archive_hashes": args.archive,
    }
    return [read_with_schema(spark, path, table) for table, path in paths.items()]


@_register_job("manifest", "objects", "output", "hash-size", "radius", "averaged")
def build_index(spark, args):
    """Build a lossless index of the images in a manifest, supporting searches up to the given radius."""
    settings = args.hash_size, args.radius, args.averaged
    return full_index.build_full_index(
        spark, args.manifest, args.objects, args.output, *settings
    )


@_register_job("index", "uploads", "hash-size")
def append(spark, args):
    """Append uploads to a lossless index."""
    return index_updates.append_pictures(
        args.index, read_with_schema(spark, args.uploads, "uploads"), args.hash_size
    )


@_register_job("objects", "output", "radius")
def index_photos(spark, args):
    """Index every photo in an object store at hash size 8, so that recompressed copies still match."""
    return photos.index_photos(spark, args.objects, args.output, max_radius=args.radius)


@_register_job(
    "uploads", "picture-files", "index", "objects", "output", "radius", "interval"
)
def match_photos(spark, args):
    """Match a stream of photos against a photo index and retrieve the matched files."""
    locations = args.index, args.objects, args.output
    stream = start_photo_matching(
        _read_uploads(spark, args), *locations, args.radius, interval=args.interval
    )
    return await_snapshot(spark, stream, args.output)


@_register_job("index", "probes", "output", "hash-size", "radius")
def search(spark, args):
    """Search a lossless index for all images within the Hamming radius of each probe."""
    probes = read_probes(spark, args.probes)
    return full_index.search_full_index(
        args.index, probes, args.output, args.radius, args.hash_size
    )


@_register_job("manifest", "objects", "output", "hash-size")
def build_shards(spark, args):
    """Build the sharded index of rounded decimal hashes."""
    return sharded_index.build_index(
        spark, args.manifest, args.objects, args.output, args.hash_size
    )


@_register_job("index", "probes", "output", "hash-size", "radius")
def search_shards(spark, args):
    """Search a sharded index, keeping two hits per shard."""
    probes = read_probes(spark, args.probes)
    return sharded_index.search_images(
        args.index, probes, args.output, args.radius, args.hash_size
    )


@_register_job("index", "uploads", "hash-size")
def append_uploads(spark, args):
    """Append uploads to a sharded index."""
    return sharded_index.append_uploads(
        args.index, read_with_schema(spark, args.uploads, "uploads"), args.hash_size
    )


@_register_job(
    "uploads",
    "picture-files",
    "index",
    "objects",
    "output",
    "hash-size",
    "radius",
    "pick",
    "interval",
)
def match_uploads(spark, args):
    """Match a stream of uploads against a sharded index and retrieve the matched files."""
    settings = args.radius, args.hash_size, args.pick, args.interval
    stream = start_upload_matching(
        _read_uploads(spark, args), args.index, args.objects, args.output, *settings
    )
    return await_snapshot(spark, stream, args.output)


@_register_job("manifest", "objects", "output", "hash-size")
def refresh(spark, args):
    """Incrementally refresh a lossless index, hashing only new and modified files."""
    return maintenance.refresh_fingerprints(
        spark, args.manifest, args.objects, args.output, args.hash_size
    )


@_register_job("objects", "output", "epochs")
def train(spark, args):
    """Train the ranking network on the images in an object store."""
    images_df = open_object_store(spark, args.objects).all_pictures(spark)
    return training.train_ranking_network(images_df, args.output, args.epochs)


@_register_job("manifest", "objects", "model", "output", "jdbc-url")
def build_vectors(spark, args):
    """Compute embeddings for the images in a manifest."""
    return vectors.build_vector_table(
        spark, args.manifest, args.objects, args.model, args.output, _get_database(args)
    )


@_register_job("index", "probes", "model", "output", "k", "jdbc-url")
def search_vectors(spark, args):
    """Search a vector table for the nearest neighbours of each probe."""
    probes = read_probes(spark, args.probes)
    return vectors.search_uploads(
        probes, args.model, args.index, args.output, args.k, _get_database(args)
    )


@_register_job("requests", "owners", "archive", "output")
def delete_images(spark, args):
    """Apply image deletion requests made by the images' owners."""
    return maintenance.delete_images(*_read_deletion_tables(spark, args), args.output)


@_register_job("requests", "owners", "archive", "output")
def delete_accounts(spark, args):
    """Apply account deletion requests made by the administrator."""
    return maintenance.delete_accounts(*_read_deletion_tables(spark, args), args.output)


@_register_job("name", "data", "output")
def query(spark, args):
    """Run a named query on a dataset folder and commit its rows as the table 'result'."""
    return publish(
        args.output, {"result": discover_queries()[args.name](spark, args.data)}
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pixeltwin", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    snapshot = JOBS[args.job][0](start_session(f"pixeltwin {args.job}"), args)
    tables = {
        name: {"rows": n_rows, "paths": snapshot.paths(name)}
        for name, n_rows in snapshot.row_counts().items()
    }
    print(
        json.dumps(
            {
                "location": snapshot.location,
                "version": snapshot.version,
                "tables": tables,
            },
            indent=2,
        )
    )
