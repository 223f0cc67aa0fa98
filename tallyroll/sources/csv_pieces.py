"""Read CSV files of any size as splits that each start with the file's header, without shuffling file content.

Tasks first scan their byte ranges for the first record's offset and the number of records starting in the range. Window
functions over this metadata compute each split's boundaries and row offset, and tasks then read the splits.

In multiline mode, a task cannot tell whether its range starts inside a quoted field. It scans the range for both initial
quote states and records the end state of each. The same window then resolves the actual state of every range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyroll.functions.csv_text import MULTILINE_RECORD_PATTERN
from tallyroll.operators.spreading import repartition_fully
from tallyroll.storage.scratch import materialize
from tallyroll.storage.task_files import split_into_byte_ranges, open_file
from tallyroll.tasks import flat_map

PIECE_BYTES = 1 << 19
LOOK_AHEAD_BYTES = 1 << 12
BLANK_LINES = (b"\n", b"\r\n")
RANGE_SCAN_SCHEMA = "struct<first: bigint, rows: bigint, ends_quoted: int>"


def plan_splits(
    files_df: DataFrame, table: Column, multiline: bool = False
) -> DataFrame:
    """Plan splits on record boundaries, returning `path`, `start`, `end`, `has_header` and `rows_before` for each.

    Files with the same `table` value are part files of one table, so row offsets accumulate across them in path order.
    """

    def scan_range(path: str, size: int, start: int, end: int) -> Iterator[tuple]:
        with open_file(path) as file:
            offset, text = _read_lines_in_range(file, start, end)
        yield path, size, start, [
            _scan_lines(offset, text, multiline, starts_quoted)
            for starts_quoted in range(1 + multiline)
        ]

    ranges_df = split_into_byte_ranges(files_df.select("path", "size"), PIECE_BYTES)
    scans_df = flat_map(
        ranges_df,
        scan_range,
        f"path string, size bigint, start bigint, cases array<{RANGE_SCAN_SCHEMA}>",
    )
    partitioned_df = scans_df.withColumn("table", table).repartition("table")
    file_window = Window.partitionBy("table", "path").orderBy("start")
    resolved_df = (
        _resolve_quote_state(partitioned_df, file_window)
        if multiline
        else partitioned_df.withColumn("quoted", F.lit(0))
    )
    selected_scans_df = resolved_df.withColumn("case", F.get("cases", "quoted")).select(
        "table", "path", "size", "start", "case.*"
    )

    # Blank lines belong to the preceding split, or to the first if none precedes. A file with no records is one split.
    running_counts_df = selected_scans_df.withColumn(
        "so_far", F.sum("rows").over(file_window)
    )
    splits_df = running_counts_df.where(
        f"rows > 0 OR so_far = 0 AND start + {PIECE_BYTES} >= size"
    )
    has_header = F.col("so_far") == F.col("rows")
    data_row_count = F.greatest(F.col("rows") - has_header.cast("int"), F.lit(0))
    return splits_df.select(
        "path",
        F.when(has_header, 0).otherwise(F.col("first")).alias("piece_start"),
        F.coalesce(F.lead("first").over(file_window), "size").alias("end"),
        has_header.alias("has_header"),
        (
            F.sum(data_row_count).over(
                Window.partitionBy("table").orderBy("path", "start")
            )
            - data_row_count
        ).alias("rows_before"),
    ).withColumnRenamed("piece_start", "start")


def read_splits(
    files_df: DataFrame, table: Column, multiline: bool = False
) -> DataFrame:
    """Read each split from `plan_splits`, returning its `path`, `content` and `rows_before`."""

    def read_split(
        path: str, start: int, end: int, has_header: bool, rows_before: int
    ) -> Iterator[tuple]:
        with open_file(path) as file:
            header = b"" if has_header else _read_header(file, multiline)
            yield path, header + file.read_at(end - start, start), rows_before

    splits_df = materialize(plan_splits(files_df, table, multiline))
    content_df = flat_map(
        repartition_fully(splits_df, "path", "start"),
        read_split,
        "path string, content binary, rows_before bigint",
    )
    return content_df.withColumn("content", F.col("content").cast("string"))


def _resolve_quote_state(scans_df: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Add `quoted`, each range's initial quote state. A range preserves the state, toggles it or sets it to a fixed value."""
    end_state_if_unquoted, end_state_if_quoted = (
        F.col("cases")[starts_quoted]["ends_quoted"] for starts_quoted in (0, 1)
    )
    toggle_counts_df = scans_df.withColumn(
        "flips",
        F.count_if(end_state_if_unquoted > end_state_if_quoted).over(file_window),
    )
    base_state = F.last(
        F.when(
            end_state_if_unquoted == end_state_if_quoted,
            end_state_if_unquoted - F.col("flips"),
        ),
        ignorenulls=True,
    ).over(file_window)
    end_states_df = toggle_counts_df.withColumn(
        "ends_quoted", F.pmod(F.zeroifnull(base_state) + F.col("flips"), F.lit(2))
    )
    return end_states_df.withColumn(
        "quoted", F.lag("ends_quoted", default=0).over(file_window).cast("int")
    )


def _split_records(text: bytes, multiline: bool) -> list[bytes]:
    """Split text into records, preserving line terminators and blank lines."""
    return re.findall(
        MULTILINE_RECORD_PATTERN.encode() + rb"\n?" if multiline else rb"[^\n]*+\n?",
        text,
    )[:-1]


def _read_lines_in_range(
    file: pa.NativeFile, start: int, end: int
) -> tuple[int, bytes]:
    """Read the complete lines that start in a byte range, returning their start offset and content."""
    text = (
        file.read_at(end - start + 1, start - 1).partition(b"\n")[2]
        if start
        else file.read_at(end, 0)
    )
    offset, chunks = end - len(text), [text]
    while chunks[-1] and not chunks[-1].endswith(b"\n"):
        chunks.append(
            b"".join(file.read_at(LOOK_AHEAD_BYTES, end).partition(b"\n")[:2])
        )
        end += len(chunks[-1])
    return offset, b"".join(chunks)


def _scan_lines(
    offset: int, text: bytes, multiline: bool, starts_quoted: int
) -> tuple[int, int, int]:
    """Scan complete lines for the first record's offset, the number of records started and the final quote state."""
    # Append a sentinel line to detect whether the last line terminates its record.
    *records, last_record = _split_records(
        b'"' * starts_quoted + text + b"\n.", multiline
    )
    ends_quoted = last_record != b"."
    records += [last_record] * ends_quoted
    first_record_offset = offset + (len(records.pop(0)) - 1 if starts_quoted else 0)
    return (
        first_record_offset,
        sum(record not in BLANK_LINES for record in records),
        int(ends_quoted),
    )


def _read_header(file: pa.NativeFile, multiline: bool) -> bytes:
    """Read the first non-blank record of a file that contains multiple records."""
    read_size, records = LOOK_AHEAD_BYTES, []
    while len(records) < 2 and read_size < 2 * file.size() + LOOK_AHEAD_BYTES:
        records = [
            record
            for record in _split_records(file.read_at(read_size, 0), multiline)
            if record not in BLANK_LINES
        ]
        read_size *= 2
    return records[0]
