from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from pixeltwin.runtime import materialize, new_scratch_path, get_scratch_dir
from pixeltwin.sources import snapshots
from pixeltwin.sources.snapshots import (
    QUARANTINE,
    Draft,
    IncompatibleSnapshot,
    Snapshot,
    publish,
)
from pixeltwin.sources.upserts import replace_rows
from tests.support import create_df, to_sorted_tuples


def test_publish_fully_replaces_previous_snapshot(spark, tmp_path):
    first = publish(
        tmp_path, {"a": spark.range(3), "b": spark.range(2)}, size=8, note="first"
    )
    publish(tmp_path, {"a": spark.range(7, 8)}, size=32)
    latest = Snapshot.load(spark, tmp_path, size=32)
    assert (
        latest.row_counts(),
        latest.properties,
        to_sorted_tuples(latest.read("a")),
    ) == ({"a": 1}, {"size": 32}, [(7,)])
    assert first.read("a").count() == 3
    (tmp_path / "data" / "notes.txt").touch()
    assert sorted(latest.superseded_paths()) == sorted(
        first.paths("a") + first.paths("b")
    )


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    publish(tmp_path, {"a": spark.range(3)})
    with pytest.raises(PySparkException):
        publish(
            tmp_path,
            {
                "a": spark.range(9),
                "b": spark.range(1).selectExpr("string(raise_error('lost')) AS x"),
            },
        )
    assert Snapshot.load(spark, tmp_path).row_counts() == {"a": 3}


def test_load_rejects_missing_and_incompatible_snapshots(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Snapshot.load(spark, tmp_path)
    Draft.fresh(spark, tmp_path).commit(size=8)
    with pytest.raises(IncompatibleSnapshot):
        Snapshot.load(spark, tmp_path, size=32)


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    slow_writer = Draft.fresh(spark, tmp_path)
    fast_writer = Draft.fresh(spark, tmp_path)
    fast_writer.commit(by="fast")
    with pytest.raises(FileExistsError):
        slow_writer.commit(by="slow")
    assert Snapshot.load(spark, tmp_path).properties == {"by": "fast"}


def test_screen_quarantines_invalid_rows(spark, tmp_path):
    draft = Draft.fresh(spark, tmp_path)
    draft.screen(
        "good",
        create_df(spark, id=[1, 2], size=[5, 6], reason=[None, "too_big"]),
        ["id"],
    )
    snapshot = draft.commit()
    assert (
        to_sorted_tuples(snapshot.read("good")),
        to_sorted_tuples(snapshot.read(QUARANTINE)),
    ) == ([(1, 5)], [(2, "too_big")])


def test_compaction_merges_small_folders_and_skips_large_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 3)
    draft = Draft.fresh(spark, tmp_path)
    for batch_df in (
        spark.range(10, 110),
        spark.range(2),
        spark.range(2),
        spark.range(3),
    ):
        draft.append(ids=batch_df)
    large_folder = draft.paths("ids")[0]
    draft.compact(ids=lambda df: df.distinct())
    snapshot = draft.commit()
    assert (
        snapshot.paths("ids")[:-1],
        snapshot.n_rows("ids"),
        snapshot.read("ids").count(),
    ) == ([large_folder], 103, 103)


def test_replace_rows_rewrites_only_affected_files(spark, tmp_path):
    draft = Draft.fresh(spark, tmp_path / "my data")
    draft.write(
        rows=spark.range(0, 40, numPartitions=4).selectExpr("id", "'old' AS value")
    )
    (folder,) = draft.paths("rows")
    for key, n_untouched in [(5, 3), (25, 2), (6, 2)]:
        updates = materialize(create_df(spark, id=[key], value=["new"]))
        replace_rows(draft, "rows", updates, "id", updates.rows)
        assert (
            sum(path.startswith(folder) for path in draft.commit().paths("rows"))
            == n_untouched
        )
    snapshot = Snapshot.load(spark, draft.location)
    assert snapshot.n_rows("rows") == 40
    assert to_sorted_tuples(snapshot.read("rows")) == to_sorted_tuples(
        (n, "new" if n in (5, 6, 25) else "old") for n in range(40)
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df, n_rows = materialize(spark.range(5))
    assert n_rows == 5 and checkpoint_dir in new_scratch_path(spark, "x")
    assert (
        checkpoint_dir
        in df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


def test_cluster_mode_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
