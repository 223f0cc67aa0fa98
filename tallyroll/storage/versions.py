"""Atomic, versioned output: each job run writes a new numbered folder and then commits it.

Nothing is overwritten or deleted. Readers see only committed versions, so a failed or interrupted job
leaves the previous output intact. A folder supports one writer at a time. It retains superseded and
failed versions, so it must not be served publicly.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyroll.storage import files

STARTED_MARKER = "_STARTED"
COMMITTED_MARKER = "_COMMITTED"


class VersionedFolder:
    """A folder of numbered versions: `<root>/version=1`, `<root>/version=2` and so on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def holding(self, name: str) -> list[int]:
        """List the versions, committed or not, that contain a file or folder called `name`, oldest first."""
        matching_paths = files.glob(self.spark, f"{self.root}/version=*/{name}")
        return sorted(
            int(path.split("/")[-2].removeprefix("version=")) for path in matching_paths
        )

    def committed(self) -> list[int]:
        return self.holding(COMMITTED_MARKER)

    def abandoned(self) -> list[int]:
        """List the uncommitted versions that precede the latest committed version."""
        committed = set(self.committed())
        latest_version = max(committed, default=0)
        return [
            version
            for version in self.holding(STARTED_MARKER)
            if version < latest_version and version not in committed
        ]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"nothing has been committed in {self.root}")
        return self.path(versions[-1])

    @contextmanager
    def new_version(self) -> Iterator[int]:
        """Reserve the next version and commit it if the block succeeds."""
        version = max(self.holding(STARTED_MARKER), default=0) + 1
        if not files.create_marker(
            self.spark, f"{self.path(version)}/{STARTED_MARKER}"
        ):
            raise FileExistsError(f"another job is writing {self.path(version)}")
        yield version
        files.create_marker(self.spark, f"{self.path(version)}/{COMMITTED_MARKER}")


@contextmanager
def replacing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version folder that supersedes the previous output in `root` if the block succeeds."""
    versions = VersionedFolder(spark, root)
    with versions.new_version() as version:
        yield versions.path(version)
