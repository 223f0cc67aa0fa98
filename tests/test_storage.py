from pathlib import Path

import pytest

from tallyroll.concurrency import run_in_parallel
from tallyroll.storage import files, scratch
from tallyroll.storage.keyed_table import KeyedTable
from tallyroll.storage.public import PublicFolder
from tallyroll.storage.versions import VersionedFolder, replacing
from tests.builders import make_df, read_published_text
from tests.compare import row_multiset, rows

SCHEMA = "key bigint, value string"


def test_version_is_visible_only_after_commit(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.current()
    with replacing(spark, str(tmp_path)) as first_version_path:
        pass
    with pytest.raises(KeyboardInterrupt), replacing(spark, str(tmp_path)):
        raise KeyboardInterrupt
    assert versions.current() == first_version_path
    with replacing(spark, str(tmp_path)):
        pass
    assert versions.committed() == [1, 3]


def test_compaction_preserves_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=2)
    assert table.entries().isEmpty()
    expected = {}
    for step in range(6):
        changes = {step % 2: f"step {step}", 10 + step: None}
        table.upsert(make_df(spark, SCHEMA, list(changes.items())))
        expected |= changes
        assert dict(table.entries().collect()) == expected
    assert rows(
        table.entries(make_df(spark, "key bigint", [(0,), (0,), (99,)]))
    ) == row_multiset((0, "step 4"))


def test_replacing_rows_by_key_is_atomic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "key bigint", compact_every=1)

    def replace(keys, new_rows, stopped=False):
        with table.replacing(
            make_df(spark, "key bigint", [(key,) for key in keys])
        ) as folder:
            make_df(spark, SCHEMA, new_rows).write.parquet(f"{folder}/rows")
            if stopped:
                raise KeyboardInterrupt

    assert table.rows("rows", SCHEMA).isEmpty()
    replace([1, 2, 3], [(1, "a"), (1, "a"), (2, "b"), (3, "c")])
    with pytest.raises(KeyboardInterrupt):
        replace([1], [(1, "half done")], stopped=True)
    replace([2, 3], [(2, "new")])
    assert rows(table.rows("rows", SCHEMA)) == row_multiset(
        (1, "a"), (1, "a"), (2, "new")
    )
    assert table.obsolete_paths() == [f"{tmp_path}/version=2"]
    replace([1], [])
    assert table.obsolete_paths() == [f"{tmp_path}/version=1", f"{tmp_path}/version=2"]


def test_require_private_rejects_path_inside_published_folder(spark, tmp_path):
    PublicFolder(spark, f"{tmp_path}/site", f"{tmp_path}/workspace")
    files.require_private(spark, f"{tmp_path}/site-archive")
    with pytest.raises(ValueError, match="published folder"):
        files.require_private(spark, f"{tmp_path}/site/data/raw")


def test_public_folder_contains_only_last_successful_output(
    spark, tmp_path, monkeypatch
):
    public_folder = PublicFolder(spark, f"{tmp_path}/site", f"{tmp_path}/workspace")

    def publish(text, passes=True):
        with public_folder.replacing("table") as staging_path:
            Path(staging_path).mkdir(parents=True)
            Path(staging_path, f"{text}.csv").write_text(text)
            assert passes

    publish("first")
    publish("second")
    with pytest.raises(AssertionError):
        publish("rejected", passes=False)
    original_rename = files.rename

    def fail_staged_rename(spark, path, new_path):
        original_rename(spark, path.replace("/staged/", "/absent/"), new_path)

    monkeypatch.setattr(files, "rename", fail_staged_rename)
    with pytest.raises(Exception, match="absent"):
        publish("stopped")
    assert read_published_text(tmp_path / "site") == "second"
    assert "first" in read_published_text(tmp_path / "workspace")


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    existing_folder = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        scoped_folders = [
            scratch.create_scratch_folder(spark),
            *run_in_parallel(spark, lambda: scratch.create_scratch_folder(spark)),
        ]
        assert all(files.exists(spark, folder) for folder in scoped_folders)
    assert not any(files.exists(spark, folder) for folder in scoped_folders)
    assert files.exists(spark, existing_folder)
    assert Path(existing_folder).parent == Path(scratch.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, default=None: {"spark.master": "yarn"}.get(name, default),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
