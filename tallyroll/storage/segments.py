"""Write text files with custom names directly from executors.

Spark's writers generate their own file names and move every file on the driver. Here, each task attempt writes
*segments* to its own folder and returns their metadata as rows. Spark keeps only the rows of accepted attempts, so
segments left by a lost attempt never reach an output file.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.operators.spreading import repartition_fully
from tallyroll.storage import files, task_files
from tallyroll.storage.scratch import materialize
from tallyroll.tasks import BATCH_ROWS, for_each

COPY_BUFFER_BYTES = 1 << 20


def write_segments(
    lines_df: DataFrame,
    folder: str,
    header: str | None = None,
    max_lines: int | None = None,
) -> DataFrame:
    """Write each `line` to a segment of its `file`. Within a partition, a file's lines must be contiguous and ordered.

    Returns a materialized manifest with `file`, `path`, and a zero-based `number` and byte `offset` assigned in
    partition order. Each segment contains the optional `header` followed by at most `max_lines` lines.
    """
    folder = files.qualify_path(lines_df.sparkSession, folder)
    header_bytes = b"" if header is None else f"{header}\n".encode()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        attempt_id = uuid.uuid4().hex
        partition_id = TaskContext.get().partitionId()
        for segment_index, ((file, _), chunks) in enumerate(
            groupby(_iter_segment_chunks(batches, max_lines), itemgetter(0))
        ):
            path = f"{folder}/{attempt_id}/{segment_index}"
            with task_files.create_file(path) as segment:
                size = segment.write(header_bytes) + sum(
                    segment.write(chunk) for _, chunk in chunks
                )
            yield {
                "file": file,
                "path": path,
                "place": partition_id << 32 | segment_index,
                "size": size,
            }

    def write_and_emit_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        metadata_rows = write_partition(batches)
        while metadata_batch := list(islice(metadata_rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(metadata_batch)

    encoded_df = lines_df.select(
        "file", F.concat("line", F.lit("\n")).cast("binary").alias("line")
    )
    segments_df = encoded_df.mapInArrow(
        write_and_emit_metadata, "file string, path string, place bigint, size bigint"
    )
    file_window = Window.partitionBy("file").orderBy("place")
    position_columns = {
        "number": F.row_number().over(file_window) - 1,
        "offset": F.sum("size").over(file_window) - F.col("size"),
    }
    return materialize(segments_df).withColumns(position_columns).drop("place", "size")


def rename_segments(segments_df: DataFrame, folder: str, target_name: Column) -> None:
    """Rename each segment to `target_name` under `folder`, which must be on the same file system."""
    folder = files.make_folder(segments_df.sparkSession, folder)

    def move_segment(path: str, relative_path: str) -> None:
        if not task_files.exists(f"{folder}/{relative_path}"):
            task_files.rename(path, f"{folder}/{relative_path}")

    for_each(
        repartition_fully(
            segments_df.select("path", target_name.alias("name")), "path"
        ),
        move_segment,
    )


def concat_segments(segments_df: DataFrame, folder: str) -> None:
    """Concatenate the segments of each `file` under `folder`. The output files must not already exist.

    On a mounted disk, tasks write to the same file in parallel, each at its own offset. Other file systems allow only
    one writer per file, so a single task streams the segments in order.
    """
    folder = files.make_folder(segments_df.sparkSession, folder)

    def write_at_offset(file: str, path: str, offset: int) -> None:
        target_path = task_files.mounted_path(f"{folder}/{file}")
        os.makedirs(os.path.dirname(target_path), exist_ok=True)
        with open(
            os.open(target_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as output, task_files.open_file(path) as segment:
            output.seek(offset)
            shutil.copyfileobj(segment, output, COPY_BUFFER_BYTES)

    def write_sequentially(file: str, paths: list[str]) -> None:
        with task_files.create_file(f"{folder}/{file}") as output:
            for path in paths:
                with task_files.open_file(path) as segment:
                    shutil.copyfileobj(segment, output, COPY_BUFFER_BYTES)

    if task_files.mounted_path(folder):
        for_each(
            repartition_fully(segments_df.select("file", "path", "offset"), "path"),
            write_at_offset,
        )
    else:
        ordered_paths = F.expr(
            "sort_array(collect_list(struct(number, path))).path AS paths"
        )
        for_each(
            repartition_fully(segments_df, "file").groupBy("file").agg(ordered_paths),
            write_sequentially,
        )


def _iter_segment_chunks(
    batches: Iterator[pa.RecordBatch], max_lines: int | None
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield chunks of consecutive lines, keyed by file and that file's segment index within this task."""
    current_file, lines_emitted = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        for name, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            if name != current_file:
                current_file, lines_emitted = name, 0
            while start < end:
                segment_index, segment_lines = (
                    divmod(lines_emitted, max_lines) if max_lines else (0, 0)
                )
                chunk_lines = (
                    min(end - start, max_lines - segment_lines)
                    if max_lines
                    else end - start
                )
                yield (current_file, segment_index), b"".join(
                    batch["line"]
                    .slice(start, chunk_lines)
                    .to_numpy(zero_copy_only=False)
                )
                start = start + chunk_lines
                lines_emitted = lines_emitted + chunk_lines
