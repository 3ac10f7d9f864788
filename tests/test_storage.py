"""Tests for atomic commits, upserts, cleanup of superseded data and temporary workspaces."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.sources.janitor import PathCleaner
from tallyhouse.sources.manifest import ConcurrentWriteError, Manifest
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.store import MART, Store
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.workspace import Workspace, checkpoint_folder, scratch_scope
from tests.support import data_file_sizes, rows, values

NO_GRACE = timedelta(0)


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    def try_commit(writer_id):
        return Manifest(SharedPath(spark, tmp_path)).write(
            {"writer": writer_id}, replacing=version
        )

    for version in range(6):
        with ThreadPoolExecutor(6) as pool:
            committed = list(pool.map(try_commit, range(6)))
        assert sum(committed) == 1
        assert Manifest(SharedPath(spark, tmp_path)).read() == (
            version + 1,
            {"writer": committed.index(True)},
        )


def test_conflicting_write_raises_and_commits_nothing(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(SharedPath(spark, tmp_path)) for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(spark.range(5))
    assert values(StoredTable(SharedPath(spark, tmp_path)).read(), "id") == [0]


def test_opening_missing_store_or_recreating_existing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "store")
    Store.create(spark, tmp_path / "store", tables_dir=tmp_path)
    with pytest.raises(FileExistsError):
        Store.create(spark, tmp_path / "store", tables_dir=tmp_path)


def test_unused_paths_lists_only_superseded_data_and_manifests(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = store.table(MART, "numbers")
    table.replace(spark.range(3, numPartitions=1))
    assert store.unused_paths() == []
    (old_file,) = data_file_sizes(tmp_path)
    table.replace(spark.range(4))
    assert list(map(str, store.unused_paths())) == [
        str(old_file.parent),
        f"{table.folder}/_manifest/000000000001",
    ]


def test_path_cleaner_ignores_paths_it_did_not_create(spark, tmp_path):
    cleaner = PathCleaner()
    folder = SharedPath(spark, tmp_path)
    (owned_path := cleaner.new_path(folder)).make_folder()
    (folder / "other").write_text("kept")
    cleaner.release(
        [
            folder,
            folder / "other",
            owned_path / "../other",
            SharedPath(spark, f"{owned_path}-longer"),
        ]
    )
    assert cleaner.sweep(NO_GRACE) == {} and (folder / "other").exists()


def test_stale_writer_cannot_reuse_deleted_version_number(spark, tmp_path):
    cleaner = PathCleaner()
    manifest = Manifest(SharedPath(spark, tmp_path / "odd [name]"), cleaner)
    assert all(
        manifest.write({"number": version + 1}, replacing=version)
        for version in range(3)
    )
    cleaner.sweep(NO_GRACE)
    assert manifest.unused_paths() == []
    assert not manifest.write({}, replacing=1) and manifest.read() == (3, {"number": 3})


def test_workspace_is_created_in_checkpoint_folder_and_deletes_only_itself(spark):
    other_workspace = Workspace(spark)
    with Workspace(spark) as workspace:
        assert workspace.save_counted(spark.range(3))[1] == 3
        assert Path(str(workspace)).parent == Path(checkpoint_folder(spark))
    assert not workspace.exists()
    assert other_workspace.exists()


def test_scratch_scope_deletes_only_its_temporary_workspaces(spark):
    preexisting = Workspace(spark)
    with scratch_scope(spark):
        scoped = Workspace(spark)
        persistent = Workspace(spark, lasting=True)
    assert (preexisting.exists(), scoped.exists(), persistent.exists()) == (
        True,
        False,
        True,
    )
    assert Path(str(Workspace(spark))).parent == Path(checkpoint_folder(spark))


def test_checkpoint_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
