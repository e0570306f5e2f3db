import json
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from pixeltwin.cli import main
from pixeltwin.plans.full_index import build_full_index, search_full_index
from pixeltwin.plans.ingest import decode_objects, stage_objects
from pixeltwin.plans.photos import index_photos
from pixeltwin.plans.vectors import embed_and_search, upsert_vectors
from pixeltwin.queries.vectors import VECTOR_STORE_SQL
from pixeltwin.sources import objects
from pixeltwin.sources.database import VectorDatabase
from pixeltwin.sources.objects import ObjectTable, read_manifest, read_probes
from pixeltwin.sources.snapshots import QUARANTINE, IncompatibleSnapshot, Snapshot
from pixeltwin.sources.tables import read_table, read_tables
from pixeltwin.streaming.runner import PictureLanding, await_snapshot
from pixeltwin.streaming.uploads import read_photo_answers, start_photo_matching
from tests import guarantees
from tests.brute_force import Dataset
from tests.datasets import make_random_image
from tests.encoders import bmp, png, transcode
from tests.support import (
    assert_same_rows,
    create_df,
    explain_plan,
    run_sql,
    stop_at_commit,
    to_sorted_tuples,
)


def write_files(folder, files: dict[str, bytes]) -> str:
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
    return str(folder)


def test_text_manifest_preserves_line_order_across_files_and_splits(
    spark, tmp_path, as_if_huge
):
    lines = [["", " a ", 'é,"b"', "a"][i % 4] * (i % 7) for i in range(400)]
    write_files(
        tmp_path,
        {
            "1.txt": "\n".join([*lines[:150], ""]).encode(),
            "2.txt": "\r\n".join([*lines[150:], ""]).encode(),
        },
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert_same_rows(read_manifest(session, str(tmp_path)), enumerate(lines, 1))


def test_stage_objects_fetches_only_manifest_files(spark, tmp_path):
    files = {
        "a/b c+%20é.JPEG": b"1",
        "_hidden": b"2",
        "a/x:[1]*.gz": b"3",
        "empty": b"",
    }
    folder = write_files(
        tmp_path / "store", {**files, "unlisted": b"4", "../outside": b"5"}
    )
    invalid_urls = [
        "",
        "a",
        "../outside",
        str(tmp_path / "outside"),
        "./empty",
        "empty/x",
        "EMPTY",
        "n" * 400,
    ]
    manifest = create_df(spark, url=[*files, *files, *invalid_urls]).selectExpr(
        "1L AS line_no", "url"
    )
    staged = stage_objects(spark, manifest, folder, tmp_path / "staged")
    assert_same_rows(staged.read("files").select("url", "file_bytes"), files.items())
    assert_same_rows(staged.read("unfetched"), zip(invalid_urls))


def test_decode_objects_reads_folder_recursively(spark, tmp_path):
    image = make_random_image(1)[:9, :20]
    folder = write_files(
        tmp_path / "store",
        {"x/y/.one": png(image[..., ::-1]), "two.png": bmp(image), "x/empty": b""},
    )
    snapshot = decode_objects(spark, folder, tmp_path / "decoded")
    expected = [(url, 9, 20, image.tobytes()) for url in ("x/y/.one", "two.png")]
    assert_same_rows(
        snapshot.read("pictures").select("url", "height", "width", "pixels"), expected
    )
    assert to_sorted_tuples(snapshot.read(QUARANTINE)) == [("x/empty", "unreadable")]


@pytest.mark.parametrize(
    ("n_wanted", "shuffles"), [(3, False), (10, True), (17, False)]
)
def test_object_table_fetches_only_requested_files(
    spark, monkeypatch, n_wanted, shuffles
):
    monkeypatch.setattr(objects, "BROADCAST_KEYS", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = ObjectTable(
        session.range(20).selectExpr("string(id) AS url", "binary('x') AS file_bytes")
    )
    fetched_df = store.fetch(
        session.range(1000).selectExpr(f"string(id % {n_wanted}) AS url")
    )
    assert ("hashpartitioning" in explain_plan(fetched_df)) == shuffles
    assert_same_rows(fetched_df, [(str(key), b"x") for key in range(n_wanted)])


def test_stored_index_matches_recompressed_photos(spark, tmp_path):
    originals = {
        f"_DSC000{seed}.JPG": transcode(bmp(make_random_image(seed)), "jpg")
        for seed in range(3)
    }
    index = index_photos(
        spark,
        write_files(tmp_path / "my photos", originals),
        tmp_path / "index",
        hash_size=32,
    )
    copies = {
        f"a b/é+%41.{ext}": transcode(originals["_DSC0001.JPG"], ext)
        for ext in ("jpg", "png")
    }
    probes = read_probes(
        spark,
        write_files(
            tmp_path / "probes", {**copies, "cut": originals["_DSC0001.JPG"][:-99]}
        ),
    )
    result = search_full_index(index.location, probes, tmp_path / "hits")
    assert_same_rows(
        result.read("hits").select("upload_id", "last_url"),
        [(name, "_DSC0001.JPG") for name in copies],
    )
    assert to_sorted_tuples(result.read(QUARANTINE)) == [("cut", "unreadable")]


def test_landing_zone_photos_are_processed_exactly_once_regardless_of_file_name(
    spark, tmp_path
):
    originals = {
        f"{seed}.jpg": transcode(bmp(make_random_image(seed)), "jpg")
        for seed in range(2)
    }
    store = write_files(tmp_path / "store", originals)
    output = str(tmp_path / "answers")
    index = index_photos(spark, store, tmp_path / "index").location

    def ingest_files(files: dict[str, bytes], index: str = index) -> Snapshot:
        landing_zone = PictureLanding(spark, write_files(tmp_path / "landing", files))
        return await_snapshot(
            spark, start_photo_matching(landing_zone, index, store, output), output
        )

    first_batch = {
        "_DSC0042.JPG": transcode(originals["1.jpg"], "jpg"),
        "in/.empty": b"",
    }
    with stop_at_commit(1), pytest.raises(StreamingQueryException):
        ingest_files(first_batch)
    ingest_files({})
    result = ingest_files(
        {
            **first_batch,
            "[a]*.gif": transcode(originals["0.jpg"], "gif"),
            "new": bmp(make_random_image(5)),
        }
    )
    assert_same_rows(
        read_photo_answers(result).select("file_name", "readable", "url"),
        [
            ("_DSC0042.JPG", True, "1.jpg"),
            ("in/.empty", False, None),
            ("[a]*.gif", True, "0.jpg"),
            ("new", True, None),
        ],
    )
    assert_same_rows(
        result.read("matched_files").select("url", "file_bytes"), originals.items()
    )
    assert result.n_rows(QUARANTINE) == 1 and ingest_files({}).version == result.version

    manifest = create_df(spark, line_no=[1], url=["0.jpg"])
    with pytest.raises(IncompatibleSnapshot):
        ingest_files(
            {},
            build_full_index(
                spark, manifest, store, tmp_path / "sampled", hash_size=8
            ).location,
        )


@pytest.mark.parametrize(
    "build, search, kind, probe",
    [
        ("build-index", "search", "jpg", "q.bin"),
        ("build-index", "search", "png", ""),
        ("build-shards", "search-shards", "png", "q.bin"),
    ],
)
def test_cli_indexes_folder_and_finds_image(
    spark, tmp_path, capsys, build, search, kind, probe
):
    files = {
        f"set/{seed}.JPEG": transcode(bmp(make_random_image(seed)), kind)
        for seed in range(3)
    }
    store = write_files(
        tmp_path / "store",
        {**files, "urls.txt": "\n".join([*files, "lost.JPEG"]).encode()},
    )
    probes = write_files(tmp_path / "probes", {"q.bin": bmp(make_random_image(1))})
    flags = ["--averaged"] * (kind == "jpg")
    index = f"{tmp_path}/index"
    output = f"{tmp_path}/hits"
    main(
        [
            build,
            "--manifest",
            f"{store}/urls.txt",
            "--objects",
            store,
            "--output",
            index,
            *flags,
        ]
    )
    assert json.loads(capsys.readouterr().out)["tables"][QUARANTINE]["rows"] == 1
    main(
        [search, "--index", index, "--probes", f"{probes}/{probe}", "--output", output]
    )
    hits = to_sorted_tuples(Snapshot.load(spark, output).read("hits"))
    assert [(hit[0], hit[-1]) for hit in hits] == [("q.bin", "set/1.JPEG")]


@pytest.fixture(params=["folder", "database"])
def database(request, spark, tmp_path) -> VectorDatabase | None:
    # Derby runs embedded and in memory, so it opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return VectorDatabase(url, connections=2) if request.param == "database" else None


def test_embed_and_search_is_idempotent_and_rejects_different_network(
    spark, odd_data, tmp_path, database
):
    *sources, networks = read_tables(
        spark, odd_data, "manifest_lines", "image_files", "uploads", "ranking_networks"
    )
    first_run, second_run = (
        embed_and_search(*sources, networks, tmp_path / "store", database=database)
        for _ in range(2)
    )
    assert first_run.row_counts() == second_run.row_counts()
    guarantees.ranking_network_search(
        to_sorted_tuples(second_run.read("neighbours").selectExpr("*", "7")),
        Dataset(odd_data),
    )
    with pytest.raises(IncompatibleSnapshot):
        location = tmp_path / ("elsewhere" if database else "store")
        embed_and_search(
            *sources, networks.filter("model_id = 3"), location, database=database
        )


def test_upserting_overlapping_batches_matches_single_load(
    spark, odd_data, tmp_path, database
):
    vectors = read_table(spark, odd_data, "image_vectors")
    for batch_filter in ("vector_id < 700", "vector_id > 600 OR vector_id < 440"):
        stored_df = upsert_vectors(
            vectors.filter(batch_filter), tmp_path / "store", database
        )
    assert_same_rows(
        stored_df.select("url", "vector_id", "origin", "category", "embedding"),
        run_sql(odd_data, VECTOR_STORE_SQL),
    )
    assert Snapshot.load(spark, tmp_path / "store").n_rows(QUARANTINE) == 8
