"""Read snapshot files of any size as splits, each a standalone snapshot with a subset of the records.

A task cannot tell from its byte range alone whether it starts inside a string, or at what nesting depth. Each task
therefore scans its range for both quote states using relative depths. A window over the scan results resolves the
actual state, and the file is split at commas between records. Each split is then wrapped in its missing brackets, so
a file is valid JSON if and only if all its splits are. File content is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.operators.spreading import repartition_fully
from tallyroll.storage.scratch import materialize
from tallyroll.storage.task_files import split_into_byte_ranges, open_file
from tallyroll.tasks import flat_map

PIECE_BYTES = 1 << 19
LOOK_AROUND_BYTES = 1 << 12
WHITE_SPACE = b" \t\r\n"
# An array whose key does not match this pattern is not split. The only effect is a larger split.
RECORDS_KEY_PATTERN = re.compile(rb'[{,]\s*"results"\s*:\s*\Z')
# Opening and closing brackets by record depth: 1 for a top-level array, 2 for an envelope.
BRACKETS_BY_DEPTH = {1: (b"[", b"]"), 2: (b'{"results":[', b"]}")}
# Per range: net depth change, minimum depth, offset of the first comma at that depth, and whether the last bracket
# opened from that depth starts the records array.
RANGE_SCAN_SCHEMA = (
    "struct<change: bigint, lowest: bigint, comma: bigint, enters_records: boolean>"
)

_BYTE_VALUES = np.arange(256)
IS_STRUCTURAL_CHAR = np.isin(_BYTE_VALUES, list(b'"[]{},'))
DEPTH_CHANGE = np.isin(_BYTE_VALUES, list(b"[{")).astype(np.int8) - np.isin(
    _BYTE_VALUES, list(b"]}")
)


def plan_splits(listing_df: DataFrame) -> DataFrame:
    """Plan splits at record boundaries, returning each split's `path`, record `depth`, `start` and `end`."""

    def scan_file_range(path: str, size: int, start: int, end: int) -> Iterator[tuple]:
        with open_file(path) as file:
            depth = (
                1
                if file.read_at(LOOK_AROUND_BYTES, 0)
                .lstrip(WHITE_SPACE)
                .startswith(b"[")
                else 2
            )
            text = _read_with_escapes_masked(file, start, end)
            yield path, size, start, depth, text.count(b'"'), list(
                _scan_range(file, start, text)
            )

    schema = f"path string, size bigint, start bigint, depth int, quotes bigint, cases array<{RANGE_SCAN_SCHEMA}>"
    scans_df = flat_map(
        split_into_byte_ranges(listing_df.select("path", "size"), PIECE_BYTES),
        scan_file_range,
        schema,
    )
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    resolved_df = scans_df.withColumn(
        "case",
        F.get(
            "cases",
            (F.zeroifnull(F.sum("quotes").over(preceding_window)) % 2).cast("int"),
        ),
    )
    absolute_depth_df = resolved_df.withColumn(
        "lowest",
        F.zeroifnull(F.sum("case.change").over(preceding_window))
        + F.col("case.lowest"),
    )
    in_records_array = F.last(
        F.when(F.col("lowest") <= 1, F.col("case.enters_records")), ignorenulls=True
    ).over(preceding_window)
    is_at_record_level = (F.col("lowest") == F.col("depth")) & (
        (F.col("depth") == 1) | in_records_array
    )
    boundaries_df = absolute_depth_df.withColumn(
        "cut",
        F.when(F.col("start") == 0, -1).when(is_at_record_level, F.col("case.comma")),
    )
    splits_df = boundaries_df.where("cut IS NOT NULL").withColumn(
        "end", F.coalesce(F.lead("cut").over(file_window), "size")
    )
    return splits_df.selectExpr("path", "depth", "cut + 1 AS start", "end")


def read_splits(listing_df: DataFrame) -> DataFrame:
    """Read one row per split, replacing `path` and `size` with the split's byte offset (`piece`) and `content`."""

    def read_split(
        path: str,
        size: int,
        depth: int,
        start: int,
        end: int,
        *passthrough_values: object,
    ) -> Iterator[tuple]:
        with open_file(path) as file:
            yield *passthrough_values, start, _wrap_as_document(
                file.read_at(end - start, start), depth, start > 0, end < size
            )

    passthrough_schema = listing_df.drop("path", "size").schema
    splits_df = repartition_fully(
        materialize(plan_splits(listing_df).join(listing_df, "path")), "path", "start"
    )
    ranges_df = splits_df.select(
        "path", "size", "depth", "start", "end", *passthrough_schema.names
    )
    contents_df = flat_map(
        ranges_df,
        read_split,
        f"{passthrough_schema.toNullable().toDDL()}, piece bigint, content binary",
    )
    return contents_df.withColumn("content", F.col("content").cast("string"))


def _read_with_escapes_masked(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read a byte range with escapes masked, so that every remaining quote opens or closes a string."""
    text = file.read_at(end - start, start)
    escape_start = start
    while escape_start and file.read_at(1, escape_start - 1) == b"\\":
        preceding_bytes = _read_preceding_bytes(file, escape_start)
        escape_start -= len(preceding_bytes) - len(preceding_bytes.rstrip(b"\\"))
    masked_text = b"_" + text[1:] if (start - escape_start) % 2 else text
    return masked_text.replace(b"\\\\", b"__").replace(b'\\"', b"__")


def _scan_range(file: pa.NativeFile, start: int, text: bytes) -> Iterator[tuple]:
    """Yield two `RANGE_SCAN_SCHEMA` tuples: first assuming the range starts outside a string, then inside one."""
    byte_values = np.frombuffer(text, np.uint8)
    offsets = np.flatnonzero(IS_STRUCTURAL_CHAR[byte_values])
    structural_chars = byte_values[offsets]
    quote_counts = np.cumsum(structural_chars == ord('"'))
    for starts_in_string in (0, 1):
        is_outside_string = quote_counts % 2 == starts_in_string
        depth_changes = DEPTH_CHANGE[structural_chars] * is_outside_string
        depths = np.cumsum(depth_changes)
        min_depth = int(depths.min(initial=0)) if start else 1
        comma_offsets = (
            start
            + offsets[
                is_outside_string
                & (structural_chars == ord(","))
                & (depths == min_depth)
            ][:1]
        ).tolist()
        opening_offsets = (
            start + offsets[(depth_changes > 0) & (depths == min_depth + 1)][-1:]
        ).tolist()
        enters_records = any(
            file.read_at(1, offset) == b"["
            and RECORDS_KEY_PATTERN.search(_read_preceding_bytes(file, offset))
            for offset in opening_offsets
        )
        yield int(depth_changes.sum()), min_depth, min(
            comma_offsets, default=None
        ), enters_records


def _read_preceding_bytes(file: pa.NativeFile, offset: int) -> bytes:
    size = min(offset, LOOK_AROUND_BYTES)
    return file.read_at(size, offset - size)


def _wrap_as_document(
    text: bytes, depth: int, has_previous_split: bool, has_next_split: bool
) -> bytes:
    """Wrap a split as a standalone JSON document.

    A boundary comma without a record on both sides is a syntax error, so the result must remain invalid in that case.
    """
    stripped, (opening, closing) = text.strip(WHITE_SPACE), BRACKETS_BY_DEPTH[depth]
    if (
        has_previous_split
        and stripped[:1] in (b"", b"]")
        or has_next_split
        and stripped[-1:] in (b"", b"[")
    ):
        return b","
    return opening * has_previous_split + text + closing * has_next_split
