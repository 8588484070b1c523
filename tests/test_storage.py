"""Test checkpoint locations, directory cleanup and snapshot versioning."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from spindlewatch.sources.snapshots import SnapshotTable, key_ranges
from spindlewatch.sources.storage import (
    CHECKPOINT_SETTING,
    ManagedFolders,
    checkpoint_root,
    store,
)
from tests.support import list_entry_names


def make_fake_cluster_session(conf):
    """Return a fake YARN session and a list that records the paths passed to setCheckpointDir."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_requires_shared_checkpoint_dir():
    session, checkpoint_dirs = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///scratch"}
    )
    assert [checkpoint_root(session)] == checkpoint_dirs == ["hdfs:///scratch"]
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_root(make_fake_cluster_session({})[0])


def test_cleanup_preserves_preexisting_folders(spark, tmp_path):
    (tmp_path / "there before").mkdir()
    folders = ManagedFolders(spark)
    for name in ("there before", "older", "newer"):
        folders.write(spark.range(1), str(tmp_path / name))
    folders.keep_latest(1)
    assert list_entry_names(tmp_path) == {"there before", "newer"}


def test_readers_ignore_uncommitted_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.commit(1, spark.range(3))
    table.commit(2, spark.range(5))
    spark.range(9).write.parquet(f"{tmp_path}/data/3/key_range=0")
    Path(tmp_path, "manifests/3").mkdir()
    assert (
        table.latest_version(),
        table.read().count(),
        table.read(before=2).count(),
    ) == (2, 5, 3)


def test_upsert_rewrites_only_affected_partition_and_retains_three_versions(
    spark, tmp_path
):
    def open_table():
        return SnapshotTable(
            spark, str(tmp_path), "id bigint, version bigint", key_ranges("id", 10)
        )

    def list_partitions():
        return {
            str(path.relative_to(tmp_path / "data"))
            for path in tmp_path.glob("data/*/key_range=*")
        }

    def upsert_row(table, version):
        table.upsert(
            version, spark.sql(f"SELECT 15L AS id, {version}L AS version"), "id"
        )

    table = open_table()
    table.upsert(0, spark.range(30).selectExpr("id", "0L AS version"), "id")
    for version in range(1, 6):
        upsert_row(table, version)

    assert dict(open_table().read().collect()) == dict.fromkeys(range(30), 0) | {15: 5}
    assert list_entry_names(tmp_path / "manifests") == {"3", "4", "5"}
    assert list_partitions() == {
        "0/key_range=0",
        "0/key_range=2",
        "3/key_range=1",
        "4/key_range=1",
        "5/key_range=1",
    }
    reopened_table = open_table()
    upsert_row(reopened_table, 6)
    assert "3/key_range=1" in list_partitions() and reopened_table.superseded() == [
        f"{tmp_path}/data/3"
    ]
