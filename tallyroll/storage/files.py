"""Hadoop file system helpers for marker files, listings and renames."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PUBLIC_MARKER = "_PUBLIC"


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path. PySpark has no public API for them."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the `uri` of every file Spark listed for a scan. Unlike `inputFiles`, this keeps the list in the JVM."""
    spark = scan_df.sparkSession
    uris = _java_class(spark, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def modified_millis(spark: SparkSession, uri: str) -> int:
    """Return the modification time, in epoch milliseconds, of the file at a percent-encoded URI."""
    file_system, hadoop_path = _resolve(spark, _java_class(spark, "java.net.URI")(uri))
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, creating parent directories as needed. The target must not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(hadoop_path, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if they do not exist, and return its fully qualified path."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return True if this call created it, or False if it already existed."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.createNewFile(hadoop_path)


class TemporaryFolder:
    """A randomly named directory created under `parent` and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tallyroll-{uuid.uuid4().hex}"
        self._file_system, self._created = _resolve(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


def mark_public(spark: SparkSession, folder: str) -> None:
    """Mark everything under `folder` as public."""
    create_marker(spark, f"{folder}/{PUBLIC_MARKER}")


def require_private(spark: SparkSession, folder: str) -> None:
    """Raise `ValueError` if `folder` or any ancestor is marked public. Guards destinations for raw IDs or PII."""
    file_system, hadoop_path = _resolve(spark, folder)
    ancestor = file_system.makeQualified(hadoop_path)
    while ancestor is not None:
        if file_system.exists(
            _java_class(spark, "org.apache.hadoop.fs.Path")(ancestor, PUBLIC_MARKER)
        ):
            raise ValueError(
                f"{folder} lies in the published folder {ancestor.toString()}"
            )
        ancestor = ancestor.getParent()
