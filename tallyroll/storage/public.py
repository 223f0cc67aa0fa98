"""Publicly served folders, which contain only validated, current output at fixed paths.

Output is staged and validated in a private workspace on the same file system, then promoted by a rename. Replaced
output moves back to the workspace and stays there until the operator's retention policy removes it.

An entry is briefly unavailable between these two renames. A marker is written before the first one, so that
`recover` can restore the entry if the job is killed in between.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyroll.storage import files, task_files
from tallyroll.storage.versions import VersionedFolder, replacing
from tallyroll.tasks import flat_map, for_each

STAGED = "staged"
RETIRED = "retired"
# Promoting: a version's renames have started. Settled: those renames no longer leave any entry missing.
PROMOTING_MARKER = "_PROMOTING"
SETTLED_MARKER = "_SETTLED"
STAMP_BYTES = 1024


class _DeploymentRenames(NamedTuple):
    """Renames between a public folder and a workspace version. Each is safe to retry after an interruption."""

    public: str
    version: str
    exists: Callable[[str], bool]
    rename: Callable[[str, str], None]

    def promote(self, name: str) -> None:
        if self.exists(f"{self.version}/{STAGED}/{name}"):
            try:
                self.retire(name)
                self.rename(f"{self.version}/{STAGED}/{name}", f"{self.public}/{name}")
            except BaseException:
                self.put_back(name)
                raise

    def retire(self, name: str) -> None:
        if self.exists(f"{self.public}/{name}"):
            self.rename(f"{self.public}/{name}", f"{self.version}/{RETIRED}/{name}")

    def put_back(self, name: str) -> None:
        if self.exists(f"{self.version}/{RETIRED}/{name}") and not self.exists(
            f"{self.public}/{name}"
        ):
            self.rename(f"{self.version}/{RETIRED}/{name}", f"{self.public}/{name}")


class PublicFolder:
    """A public folder at `path`, backed by a private `workspace` with a numbered version for each change."""

    def __init__(self, spark: SparkSession, path: str, workspace: str):
        files.mark_public(spark, path)
        files.require_private(spark, workspace)
        self.spark = spark
        self.path = path.rstrip("/")
        self.workspace = workspace
        self.versions = VersionedFolder(spark, workspace)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a private staging path and promote it to `<path>/<name>` if the block succeeds."""
        self.recover()
        with replacing(self.spark, self.workspace) as version_path:
            yield f"{version_path}/{STAGED}/{name}"
            with self._promoting(version_path):
                driver_ops = (
                    partial(op, self.spark) for op in (files.exists, files.rename)
                )
                _DeploymentRenames(self.path, version_path, *driver_ops).promote(name)

    def promote(self, version_path: str, withdrawn_df: DataFrame) -> None:
        """Retire each `name` in `withdrawn_df`, then promote the version's staged entries. Renames run on executors."""
        renames = self._in_tasks(version_path)
        with self._promoting(version_path):
            for_each(withdrawn_df.select("name"), renames.retire)
            for_each(
                task_files.list_names(self.spark, f"{version_path}/{STAGED}"),
                renames.promote,
            )

    def recover(self) -> None:
        """Restore every entry that an interrupted promotion retired but did not replace."""
        interrupted_versions = set(self.versions.holding(PROMOTING_MARKER)) - set(
            self.versions.holding(SETTLED_MARKER)
        )
        for version_path in map(
            self.versions.path, sorted(interrupted_versions, reverse=True)
        ):
            with self._promoting(version_path):
                for_each(
                    task_files.list_names(self.spark, f"{version_path}/{STAGED}"),
                    self._in_tasks(version_path).put_back,
                )

    @contextmanager
    def _promoting(self, version_path: str) -> Iterator[None]:
        files.create_marker(self.spark, f"{version_path}/{PROMOTING_MARKER}")
        yield
        files.create_marker(self.spark, f"{version_path}/{SETTLED_MARKER}")

    def _in_tasks(self, version_path: str) -> _DeploymentRenames:
        paths = (
            files.qualify_path(self.spark, path) for path in (self.path, version_path)
        )
        return _DeploymentRenames(*paths, task_files.exists, task_files.rename)


def list_sources(spark: SparkSession, folder: str) -> DataFrame:
    """List the `name` and `source_id` of each source in a folder. Non-numeric entries are unmanaged and skipped."""
    entries_df = task_files.list_names(spark, folder).selectExpr(
        "name", "try_cast(name AS BIGINT) AS source_id"
    )
    return entries_df.where("name = string(source_id)")


def source_folders(spark: SparkSession, folder: str, stamp_file: str) -> DataFrame:
    """Return the rows of `list_sources`, each with a `fingerprint` of the files actually stored for that source.

    The fingerprint covers all relative file names and sizes and the start of `stamp_file`, so it is stable across
    folder renames.
    """
    root = files.qualify_path(spark, folder)

    def compute_fingerprint(name: str, source_id: int) -> Iterator[tuple]:
        file_infos = task_files.contents(f"{root}/{name}", recursive=True)
        sizes = {
            relative_path: info.size
            for relative_path, info in file_infos.items()
            if info.is_file
        }
        fingerprint = hashlib.sha256(repr(sizes).encode())
        if stamp_file in sizes:
            with task_files.open_file(f"{root}/{name}/{stamp_file}") as file:
                fingerprint.update(file.read(STAMP_BYTES))
        yield name, source_id, fingerprint.hexdigest()

    return flat_map(
        list_sources(spark, folder),
        compute_fingerprint,
        "name string, source_id bigint, fingerprint string",
    )
