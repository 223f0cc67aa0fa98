"""Piece tables as columns: a text is an array of descriptors, each pointing to a byte range in an immutable buffer.

Splitting and reordering only change the descriptors. The bytes are read when a text is rendered or hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.expressions import evaluate_once
from tallyroll.llm.columns import bind_once


def make_piece(
    buffer_index: int | Column, start: int | Column, length: int | Column
) -> Column:
    """Build a descriptor for `length` bytes at byte offset `start` in the given buffer."""
    fields = {"buffer": buffer_index, "start": start, "length": length}
    return F.struct(
        *[F.lit(value).cast("int").alias(name) for name, value in fields.items()]
    )


def split(piece: Column, offsets: Column) -> Column:
    """Split a piece at ascending byte offsets. Equal offsets produce an empty piece."""

    def split_at_bounds(bounds: Column) -> Column:
        starts, ends = (F.slice(bounds, first, F.size(bounds) - 1) for first in (1, 2))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: make_piece(
                piece["buffer"], piece["start"] + start, end - start
            ),
        )

    clamped_offsets = F.transform(
        offsets, lambda offset: F.least(offset, piece["length"])
    )
    return bind_once(
        F.concat(F.array(F.lit(0)), clamped_offsets, F.array(piece["length"])),
        split_at_bounds,
    )


def permute(pieces: Column, order: Column) -> Column:
    """Reorder the pieces by the zero-based indices in `order`."""
    return bind_once(
        pieces,
        lambda bound_pieces: F.transform(
            order, lambda index: F.get(bound_pieces, index)
        ),
    )


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of a permutation."""
    return sorted(range(len(order)), key=order.__getitem__)


def render_pieces(pieces: Column, *buffers: Column) -> Column:
    """Build the text by concatenating the byte ranges that the pieces point to."""

    def concat_pieces(binary_buffers: Column) -> Column:
        def read_piece(piece: Column) -> Column:
            return F.substring(
                F.get(binary_buffers, piece["buffer"]),
                piece["start"] + 1,
                piece["length"],
            ).cast("string")

        return F.array_join(F.transform(pieces, read_piece), "")

    return bind_once(
        F.array(*[buffer.cast("binary") for buffer in buffers]), concat_pieces
    )


def with_sha256(
    df: DataFrame, output_col: str, pieces: Column, *buffers: Column
) -> DataFrame:
    """Add `output_col` with the hex SHA-256 of the pieces' text, hashed incrementally without materializing it."""

    @F.arrow_udf("string")
    def hash_pieces(piece_tables: pa.Array) -> pa.Array:
        descriptors, *buffer_arrays = piece_tables.flatten()
        digests = []
        for row_pieces, *scalars in zip(descriptors.to_pylist(), *buffer_arrays):
            row_buffers = [scalar.as_buffer() for scalar in scalars]
            hasher = hashlib.sha256()
            for piece in row_pieces:
                hasher.update(
                    row_buffers[piece["buffer"]].slice(piece["start"], piece["length"])
                )
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    buffer_cols = [
        buffer.cast("binary").alias(f"buffer_{index}")
        for index, buffer in enumerate(buffers)
    ]
    return df.withColumn(
        output_col, evaluate_once(F.struct(pieces.alias("pieces"), *buffer_cols))
    ).withColumn(output_col, hash_pieces(output_col))
