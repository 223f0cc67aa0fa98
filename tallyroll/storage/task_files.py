"""Executor-side file access and distributed file listing.

Python tasks cannot access Hadoop's file systems, so they use Arrow's: mounted disks, HDFS, S3, Google Cloud Storage and
Azure, with credentials from the executor's environment. Paths must be qualified with `files.qualify_path`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators.spreading import repartition_fully
from tallyroll.storage import files
from tallyroll.tasks import flat_map

QUALIFIED_PATH_PATTERN = re.compile(r"(\w+):(//[^/]*)?(.*)", re.DOTALL)
# Map Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Like Spark's readers, listings skip marker and checksum files.
HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)[._]")

_connections: dict[str, tuple[FileSystem, str]] = {}


def _resolve(path: str) -> tuple[FileSystem, str]:
    scheme, authority, uri_path = QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    if scheme == "file":
        return LocalFileSystem(), uri_path
    root_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
    if root_uri not in _connections:
        _connections[root_uri] = FileSystem.from_uri(root_uri)
    file_system, base_path = _connections[root_uri]
    return file_system, base_path.rstrip("/") + uri_path


def mounted_path(path: str) -> str | None:
    """Return a file's local OS path, or None if it is not on a mounted file system."""
    file_system, fs_path = _resolve(path)
    return fs_path if isinstance(file_system, LocalFileSystem) else None


def exists(path: str) -> bool:
    file_system, fs_path = _resolve(path)
    return file_system.get_file_info(fs_path).type != FileType.NotFound


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve(path)
    return file_system.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent folders as needed."""
    file_system, fs_path = _resolve(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(fs_path, compression=None)


def rename(path: str, new_path: str) -> None:
    """Rename a file or folder, creating parent folders as needed. `new_path` must not exist."""
    (file_system, fs_path), (_, new_fs_path) = _resolve(path), _resolve(new_path)
    if exists(new_path):
        raise FileExistsError(f"cannot rename {path} to {new_path}")
    file_system.create_dir(new_fs_path.rpartition("/")[0])
    file_system.move(fs_path, new_fs_path)


def contents(folder: str, recursive: bool = False) -> dict[str, FileInfo]:
    """List a folder's entries by relative path. A file lists itself under an empty key; a missing folder is empty."""
    file_system, fs_path = _resolve(folder)
    if (root_info := file_system.get_file_info(fs_path)).is_file:
        return {"": root_info}
    file_infos = file_system.get_file_info(
        FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    )
    info_by_path = {
        info.path.removeprefix(fs_path).lstrip("/"): info for info in file_infos
    }
    return {
        relative_path: info
        for relative_path, info in sorted(info_by_path.items())
        if not HIDDEN_PATH_PATTERN.search(relative_path)
    }


def list_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the `name` of each direct child of a folder, repartitioned across the cluster."""
    folder_df = spark.range(0, 1, 1, 1).select(
        F.lit(files.qualify_path(spark, folder)).alias("folder")
    )
    return repartition_fully(
        flat_map(
            folder_df, lambda path: ((name,) for name in contents(path)), "name string"
        ),
        "name",
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List `path`, `size` and `modified_at` for a file or all files under a folder. Executors walk the subfolders."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    root = files.qualify_path(spark, path)

    def walk(name: str) -> Iterator[tuple]:
        entry_path = f"{root}/{name}".rstrip("/")
        for relative_path, info in contents(entry_path, recursive=True).items():
            if info.is_file:
                yield f"{entry_path}/{relative_path}".rstrip(
                    "/"
                ), info.size, info.mtime_ns // 1_000_000

    files_df = flat_map(
        list_names(spark, path), walk, "path string, size bigint, millis bigint"
    )
    return files_df.select(
        "path", "size", F.timestamp_millis("millis").alias("modified_at")
    )


def split_into_byte_ranges(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file into [`start`, `end`) byte ranges and repartition them. An empty file produces one range."""
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes)
    )
    ranges_df = files_df.withColumn("start", F.explode(start_offsets))
    return repartition_fully(
        ranges_df.withColumn("end", F.least(F.col("start") + range_bytes, "size")),
        "path",
        "start",
    )
