"""Parquet datasets partitioned by the UTC date of `run_at`, so the cost of reading a run does not grow with history.

Rows are sorted by source within each file, so Parquet statistics also let readers skip most other sources that day.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyroll.functions.times import to_utc_date
from tallyroll.keys import RUN_KEY
from tallyroll.operators.spreading import skew_aware_semi_join
from tallyroll.storage import files


class PartitionRange(NamedTuple):
    """The day partitions of a set of runs, and a predicate on `day` and `source_id` that covers all their rows."""

    days: list[str]
    condition: Column


def get_partition_range(runs_df: DataFrame) -> PartitionRange:
    aggregates = (
        F.collect_set(_run_date().cast("string")),
        F.min("source_id"),
        F.max("source_id"),
    )
    days, min_source_id, max_source_id = runs_df.select(*aggregates).first()
    day_filter = F.col("day").isin([F.lit(day).cast("date") for day in days])
    return PartitionRange(
        sorted(days),
        day_filter & F.col("source_id").between(min_source_id, max_source_id),
    )


def write_by_day(
    df: DataFrame, path: str, *subpartition_cols: str, mode: str = "error"
) -> None:
    """Write run data partitioned by day and then by `subpartition_cols`, without a shuffle."""
    partition_cols = ["day", *subpartition_cols]
    df.withColumn("day", _run_date()).sortWithinPartitions(
        *partition_cols, *RUN_KEY
    ).write.parquet(path, mode, partition_cols)


class DailyLog:
    """Append-only log of run data written by a stream, with each row tagged by its `batch_id`.

    Replayed batches are skipped. Duplicate rows can still occur, but only if an append is interrupted, so readers
    must not assume that rows are unique.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        files.make_folder(spark, root)
        self.spark = spark
        self.root = root
        self.schema = schema

    def exists(self) -> bool:
        return bool(files.glob(self.spark, f"{self.root}/day=*"))

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._marker(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.has_batch(batch_id):
            batch_df = df.select(
                *StructType.fromDDL(self.schema).names,
                F.lit(batch_id).alias("batch_id"),
            )
            write_by_day(batch_df, self.root, "batch_id", mode="append")
            files.create_marker(self.spark, self._marker(batch_id))

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by the given batch."""
        return self._read(f"day=*/batch_id={batch_id}").drop("day")

    def rows(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those of the sources or runs in `keys_df`.

        When filtering by run, only the matching day partitions are listed and read.
        """
        if keys_df is None:
            return self._read("day=*").drop("day")
        if "run_at" not in keys_df.columns:
            return skew_aware_semi_join(self.rows(), keys_df)
        days, condition = get_partition_range(keys_df)
        return skew_aware_semi_join(
            self._read(f"day={{{','.join(days)}}}").where(condition), keys_df
        ).drop("day")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_appended/{batch_id}"

    def _read(self, pattern: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, day date, batch_id bigint"
        ).option("basePath", self.root)
        return reader.parquet(*files.glob(self.spark, f"{self.root}/{pattern}"))


def _run_date() -> Column:
    return to_utc_date(F.col("run_at"))
