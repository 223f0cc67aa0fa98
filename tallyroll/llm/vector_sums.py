"""Sum fixed-size vectors across a DataFrame, using one partial sum per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors are shuffled in chunks of this many elements to spread the aggregation across tasks.
CHUNK_SIZE = 32


def sum_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Return the element-wise sum of the vectors of length `size` that `vector_fn` yields for the batches of `df`."""
    n_chunks = -(-size // CHUNK_SIZE)
    value_cols = [f"x{i}" for i in range(CHUNK_SIZE)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_chunks * CHUNK_SIZE)
        for vector in vector_fn(batches):
            total[:size] += vector
        chunks = total.reshape(n_chunks, CHUNK_SIZE)
        nonzero_indices = np.flatnonzero(chunks.any(axis=1))
        yield pa.record_batch(
            [nonzero_indices, *chunks[nonzero_indices].T.copy()], ["piece", *value_cols]
        )

    partial_sums = df.mapInArrow(
        sum_partition,
        ", ".join(["piece long", *[f"{name} double" for name in value_cols]]),
    )
    totals = (
        partial_sums.groupBy("piece")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .toArrow()
    )
    chunks = np.zeros((n_chunks, CHUNK_SIZE))
    chunks[totals["piece"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in value_cols]
    )
    return chunks.ravel()[:size]
