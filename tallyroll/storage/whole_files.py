"""Write tables as single, sorted CSV files of any size and compute their checksums, using many tasks per file."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.csv_text import join_cells
from tallyroll.storage.scratch import create_scratch_folder, scratch_scope
from tallyroll.storage.segments import concat_segments, write_segments
from tallyroll.storage.task_files import split_into_byte_ranges, open_file
from tallyroll.tasks import flat_map

RANGE_BYTES = 8 << 20
# The CRC-32 polynomial and x^8, both bit-reflected (lowest-order coefficient in the most significant bit).
CRC32_POLYNOMIAL = 0xEDB88320
ONE_BYTE_SHIFT = 1 << 23


@scratch_scope()
def write_sorted_csv(rows: DataFrame, names: DataFrame, folder: str) -> None:
    """Write a CSV for each `file` in `names` from the materialized `rows`, sorted in ascending order.

    The header lists every column except `file`. Cells are quoted only when necessary and may span lines.
    The output is byte-identical regardless of input row order.
    """
    columns = rows.drop("file").columns
    # A unique tiebreaker avoids skew by letting the sort spread duplicate rows across tasks.
    indexed_df = rows.select(
        "file",
        F.lit(True).alias("is_row"),
        *columns,
        F.monotonically_increasing_id().alias("tie"),
    )
    sorted_df = indexed_df.unionByName(
        names.select("file"), allowMissingColumns=True
    ).orderBy(indexed_df.columns)
    line = F.when(
        F.col("is_row"), join_cells(map(F.col, columns), multiline=True)
    ).otherwise(",".join(columns))
    segments_df = write_segments(
        sorted_df.select("file", line.alias("line")),
        create_scratch_folder(rows.sparkSession),
    )
    concat_segments(segments_df, folder)


def compute_checksums(files_df: DataFrame) -> DataFrame:
    """Return the `path`, `size` and `crc32` of each file in `files_df`.

    A file's CRC is the XOR of the CRCs of its byte ranges, each shifted by the number of bytes after that range.
    """

    def compute_partial_crc(
        path: str, size: int, start: int, end: int
    ) -> Iterator[tuple]:
        with open_file(path) as file:
            yield path, size, _shift_crc(
                zlib.crc32(file.read_at(end - start, start)), size - end
            )

    ranges_df = split_into_byte_ranges(files_df.select("path", "size"), RANGE_BYTES)
    partial_crcs_df = flat_map(
        ranges_df, compute_partial_crc, "path string, size bigint, share bigint"
    )
    return partial_crcs_df.groupBy("path", "size").agg(
        F.bit_xor("share").alias("crc32")
    )


def _shift_crc(crc: int, n_bytes: int) -> int:
    factor = ONE_BYTE_SHIFT
    for bit in range(n_bytes.bit_length()):
        crc = _gf2_multiply(crc, factor) if n_bytes >> bit & 1 else crc
        factor = _gf2_multiply(factor, factor)
    return crc


def _gf2_multiply(first: int, second: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in reversed(range(32)):
        product ^= second * (first >> bit & 1)
        second = second >> 1 ^ CRC32_POLYNOMIAL * (second & 1)
    return product
