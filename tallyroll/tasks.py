"""Run a Python function on each row inside Spark tasks, for file operations that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_ROWS = 4096
BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about `BATCH_BYTES` for actions in this context, unless a size is already configured.

    Rows containing whole pages fill Spark's default 64 MB batch, and each worker holds several copies of it. The limit
    cannot be set per call.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and return the tuples it yields as a DataFrame with `schema`."""
    output_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                for output_row in func(*values):
                    buffer.append(output_row)
                    buffered_bytes += sum(
                        len(value) for value in output_row if isinstance(value, bytes)
                    )
                    if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffer, row_type)
                        )
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_batches, output_schema)


def for_each(df: DataFrame, action: Callable[..., None]) -> None:
    """Call `action` with each row's values. Failed tasks are retried, so `action` must be idempotent."""

    def run_action(*values: object) -> tuple:
        action(*values)
        return ()

    flat_map(df, run_action, "done boolean").write.format("noop").mode("append").save()
