"""MinHash keys for containment search of short items in long texts, as flat arrays for use inside tasks.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long text that contains it. Items are
therefore partitioned by set size into powers of two, and each partition splits texts into windows of that many shingles
(following Zhu et al., 2016). This gives a lower bound on the probability that a contained item's MinHash matches a
window's, regardless of text length or shingle position. A single-shingle window is its own minimum, so in that case one
hash function gives no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyroll.llm.words import RaggedArray, lengths_to_offsets

# Pairs are verified in passes of about this many item shingles.
SHINGLES_PER_PASS = 1 << 20
ROW_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SketchPartition(NamedTuple):
    """A partition of items with `width`-word shingles, matched against text windows of `window` shingles."""

    width: int
    window: int

    def functions(self, multipliers: np.ndarray) -> Iterator[tuple[int, np.uint32]]:
        """Yield `(prefix, multiplier)` per hash function. The high-bit prefix gives each its own key space."""
        for i, multiplier in enumerate(
            multipliers if self.window > 1 else multipliers[:1]
        ):
            yield self.width << 54 | self.window.bit_length() << 48 | i << 32, multiplier


def compute_item_keys(
    sets: RaggedArray, partition: SketchPartition, multipliers: np.ndarray
) -> np.ndarray:
    """Return a key matrix with one row per set and one column per hash function. Sets must be non-empty."""
    values = sets.values.astype(np.uint32)
    starts = sets.offsets[:-1]
    minhashes = (
        (prefix, np.minimum.reduceat(values * multiplier, starts))
        for prefix, multiplier in partition.functions(multipliers)
    )
    return np.column_stack(
        [minima.astype(np.int64) | prefix for prefix, minima in minhashes]
    )


def compute_text_keys(
    runs: RaggedArray,
    partition: SketchPartition,
    multipliers: np.ndarray,
    bitmap: np.ndarray,
) -> np.ndarray:
    """Return a two-row array of text indices and their window keys. The packed `bitmap` filters out most keys."""
    matrix, rows = _split_into_windows(runs, partition.window)
    matches = []
    for prefix, multiplier in partition.functions(multipliers):
        minima = (matrix * multiplier).min(axis=0)
        flags = bitmap[minima >> 3 & len(bitmap) - 1]
        windows = np.flatnonzero(flags)
        windows = windows[flags[windows] >> (minima[windows] & 7) & 1 > 0]
        matches.append([rows[windows], minima[windows].astype(np.int64) | prefix])
    return np.hstack(matches)


def count_common(
    runs: RaggedArray, rows: np.ndarray, sets: RaggedArray, items: np.ndarray
) -> np.ndarray:
    """For each pair of a text in `rows` and a set in `items`, count the set's shingles that occur in the text."""

    def hash_with_row(shingles: RaggedArray, row_ids: np.ndarray) -> np.ndarray:
        return shingles.values + np.repeat(
            row_ids.astype(np.uint64) * ROW_HASH_MULTIPLIER, shingles.lengths
        )

    text_ids = np.unique(rows)
    text_keys = np.sort(hash_with_row(runs.take(text_ids), text_ids))
    overlap_counts = np.zeros(len(rows))
    pass_ids = np.cumsum(sets.lengths[items]) // SHINGLES_PER_PASS
    for pairs in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(pass_ids)) + 1):
        item_sets = sets.take(items[pairs])
        item_keys = hash_with_row(item_sets, rows[pairs])
        overlap_counts[pairs] = item_sets.sums(
            text_keys[np.searchsorted(text_keys, item_keys, "right") - 1] == item_keys
        )
    return overlap_counts


def _split_into_windows(
    runs: RaggedArray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into windows. Return a matrix with one column per window, and each window's text index.

    A text's last window is padded with its last shingle, which does not affect the minimum.
    """
    window_counts = -(-runs.lengths // window_size)
    window_offsets = lengths_to_offsets(window_counts)
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    window_ids = np.arange(window_offsets[-1])
    positions = (
        runs.offsets[rows]
        + (window_ids - window_offsets[rows]) * window_size
        + np.arange(window_size)[:, None]
    )
    matrix = runs.values.astype(np.uint32)[
        np.minimum(positions, runs.offsets[rows + 1] - 1)
    ]
    return matrix, rows
