"""Read plain files into DataFrames that match the input table schemas.

A directory contains either the files of a single source or release, or one subdirectory for each, named by its ID:
`17` or `source_id=17`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators.spreading import repartition_fully
from tallyroll.sources import json_pieces
from tallyroll.sources.csv_pieces import read_splits
from tallyroll.sources.pages import HTTP_OK
from tallyroll.sources.release_files import FACT_FILE, allow_line_breaks
from tallyroll.sources.tables import SCHEMAS, read_parquet
from tallyroll.storage import files
from tallyroll.storage.scratch import materialize
from tallyroll.storage.task_files import list_files, open_file
from tallyroll.tasks import flat_map

log = logging.getLogger(__name__)

# A fact table is either a single file or a directory of the same name whose part files each include the header.
FACT_TABLE_PATTERN = rf"/(\Q{FACT_FILE}\E)(?:/[^/]+)?$"
# Captures the run's start time (UTC) and the page number.
PAGE_FILE_PATTERN = r"/(\d{8}_\d{6})/page_(\d+)\.json$"


def _extract_folder_id(path: str | Column, default: int) -> Column:
    """Extract the numeric ID from the name of the file's parent directory, falling back to `default`."""
    folder_id = F.regexp_extract(path, r"/(?:\w+=)?(-?\d+)/[^/]+$", 1)
    return F.coalesce(folder_id.try_cast("bigint"), F.lit(default).cast("bigint"))


def _read_whole_files(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Read each file's `path`, `modified_at` and `content`.

    Files larger than `max_bytes` are not read; their path and size are returned in the `unread` struct instead.
    """
    scan_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    listing_df = scan_df.selectExpr(
        "_metadata.file_path AS uri", "modificationTime AS modified_at", "*"
    )
    is_large = F.lit(False) if max_bytes is None else F.col("length") > max_bytes
    dfs = [
        listing_df.where(~is_large).selectExpr("uri", "modified_at", "string(content)"),
        listing_df.where(is_large).selectExpr(
            "uri", "modified_at", "struct(path, length AS size) AS unread"
        ),
    ]
    path = F.expr("url_decode(replace(parse_url(uri, 'PATH'), '+', '%2B')) AS path")
    # Spark lists empty files but returns no rows for them.
    if (
        empty_files := files.list_input_files(scan_df)
        .select(path, "uri")
        .join(listing_df.select(path), "path", "left_anti")
        .collect()
    ):
        modified_times = pa.Table.from_pylist(
            [
                {"uri": uri, "millis": files.modified_millis(spark, uri)}
                for _, uri in empty_files
            ]
        )
        empty_file_exprs = (
            "uri",
            "timestamp_millis(millis) AS modified_at",
            "'' AS content",
        )
        dfs.append(spark.createDataFrame(modified_times).selectExpr(*empty_file_exprs))
    files_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return files_df.select(path, "modified_at", "content", "unread")


def _file_id() -> Column:
    return F.xxhash64("path", "modified_at")


def _file_name() -> Column:
    return F.substring_index("path", "/", -1).alias("file_name")


def read_pages(spark: SparkSession, path: str, source_id: int = 1) -> DataFrame:
    """Read landed pages from a `.parquet` table or from JSON files named `<source>/<yyyyMMdd_HHmmss>/page_<n>.json`.

    The inner directory name is the run's start time in UTC. Each file is treated as a successful fetch that
    completed at the file's modification time.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "api_pages")
    run_start, page_no = (
        F.regexp_extract("path", PAGE_FILE_PATTERN, group) for group in (1, 2)
    )
    pages_df = _read_whole_files(spark, path).where(
        F.col("path").rlike(PAGE_FILE_PATTERN)
    )
    return pages_df.select(
        _file_id().alias("fetch_id"),
        _extract_folder_id(F.regexp_replace("path", "/[^/]+$", ""), source_id).alias(
            "source_id"
        ),
        F.to_timestamp(F.concat(run_start, F.lit("Z")), "yyyyMMdd_HHmmssX").alias(
            "run_at"
        ),
        page_no.cast("int").alias("page_no"),
        F.col("path").alias("url"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("modified_at").alias("fetched_at"),
        F.col("modified_at").alias("landed_at"),
        F.col("content").alias("body"),
    )


def read_raw_files(spark: SparkSession, path: str, source_id: int = 1) -> DataFrame:
    """Read raw snapshot files from a `.parquet` table, a directory or a single file.

    An overwritten file gets a new `file_id` because it is a new snapshot. Large files have `path` and `size`
    instead of content, so that `snapshot_files.split_json_files` can read them later.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "raw_files")
    id_cols = _file_id().alias("file_id"), _extract_folder_id("path", source_id).alias(
        "source_id"
    )
    files_df = _read_whole_files(spark, path, json_pieces.PIECE_BYTES)
    return files_df.select(*id_cols, _file_name(), "modified_at", "content", "unread.*")


def read_release_files(
    spark: SparkSession, path: str, release_id: int = 1, multiline: bool = False
) -> DataFrame:
    """Read submitted releases from a `.parquet` table or a directory. With `multiline`, quoted cells may span lines.

    When reading a directory, fact tables of any size are divided into splits of bounded length. Each split is a row
    whose `content` starts with the header, and `rows_before` is the number of fact rows in the preceding splits.
    """
    if path.rstrip("/").endswith(".parquet"):
        releases_df = read_parquet(spark, path, "release_files")
    else:
        listing_df = materialize(list_files(spark, path))
        is_fact = F.col("path").rlike(FACT_TABLE_PATTERN)
        table_path = F.regexp_replace("path", FACT_TABLE_PATTERN, "/$1")
        whole_files_df = flat_map(
            repartition_fully(listing_df.where(~is_fact).select("path"), "path"),
            _read,
            "path string, content binary",
        )
        splits_df = read_splits(listing_df.where(is_fact), table_path, multiline)
        contents_df = splits_df.union(
            whole_files_df.selectExpr("path", "string(content)", "0")
        ).withColumn("path", table_path)
        releases_df = contents_df.select(
            _extract_folder_id("path", release_id).alias("release_id"),
            _file_name(),
            "content",
            "rows_before",
        )
    return allow_line_breaks(releases_df) if multiline else releases_df


def _read(path: str) -> Iterator[tuple[str, bytes]]:
    with open_file(path) as file:
        yield path, file.read()


def read_roster(spark: SparkSession, path: str | None, source_id: int = 1) -> DataFrame:
    """Read the roster from a `.parquet` table or from UTF-8 CSV with a header and quotes escaped by doubling.

    CSV columns are resolved by name. If there is no `source_id` column, the ID comes from the parent directory
    name, falling back to the `source_id` argument. A missing file yields an empty roster.
    """
    if path is None or not files.glob(spark, path):
        log.warning("no roster at %s; adoption rates will be unknown", path)
        return spark.read.schema(SCHEMAS["roster"]).parquet()
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "roster")
    options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "recursiveFileLookup": True,
    }
    header = spark.read.options(**options).csv(path).columns
    schema = ", ".join(f"`{name}` string" for name in header)
    roster_df = spark.read.options(**options).csv(
        path, schema=schema, enforceSchema=False
    )
    if "source_id" not in header:
        roster_df = roster_df.withColumn(
            "source_id", _extract_folder_id("_metadata.file_path", source_id)
        )
    return roster_df.select(F.col("source_id").cast("bigint"), "cargo", "campus")
