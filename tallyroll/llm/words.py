"""Tokenize and shingle Arrow batches of text into flat arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bounds memory regardless of Spark's batch size. Intermediate arrays use tens of times this many bytes.
SLICE_BYTES = 2 << 20


class RaggedArray(NamedTuple):
    """Variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:])
        ]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one weight per value."""
        return np.bincount(self.row_numbers(), weights, len(self.lengths)).astype(float)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        value_indices = spans(self.offsets[row_indices], self.offsets[row_indices + 1])
        return RaggedArray(self.values[value_indices.values], value_indices.offsets)

    def to_binary(self) -> pa.Array:
        """Serialize each row as a binary value, which Spark transfers much faster than a numeric array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """Build one row of consecutive integers for each range [start, end)."""
    offsets = lengths_to_offsets(ends - starts)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts),
        offsets,
    )


def from_binary(binary_rows: pa.Array | pa.ChunkedArray, dtype: type) -> RaggedArray:
    """Deserialize the output of `RaggedArray.to_binary`."""
    rows = binary_rows.to_numpy(zero_copy_only=False)
    values = np.frombuffer(b"".join(rows), dtype)
    return RaggedArray(
        values,
        lengths_to_offsets(np.fromiter(map(len, rows), np.int64)) // values.itemsize,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of data in `column`."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        boundaries = [
            *np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def split_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> tuple[pa.Array, RaggedArray]:
    """Tokenize on ASCII whitespace, returning a vocabulary and each text's word indices. Null texts have no words.

    `normalize` is applied to the vocabulary, which is much smaller than the texts. Words it makes empty are dropped.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = normalize(encoded.dictionary) if normalize else encoded.dictionary
    words = RaggedArray(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
    return vocabulary, words.where(
        (pc.binary_length(vocabulary).to_numpy() > 0)[words.values]
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_words(vocabulary: pa.Array, words: RaggedArray) -> RaggedArray:
    """Map each word to a 64-bit hash that is stable across tasks."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(vocabulary)), np.uint64, len(vocabulary)
    )
    return RaggedArray(hashes[words.values], words.offsets)


def random_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd multipliers. Multiplying by an odd number permutes the 64-bit hash space."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % index, seed) | 1 for index in range(count)],
        np.uint64,
    )


def _pad_short_texts(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Zero-pad non-empty texts that are shorter than one shingle."""
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    values = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return RaggedArray(values, lengths_to_offsets(words.lengths + pad_lengths))


def hash_ngrams(word_hashes: RaggedArray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of the n-gram starting at each word, truncated at the end of its text."""
    hashes = np.zeros_like(word_hashes.values)
    shifted = word_hashes.values
    last_word_indices = word_hashes.offsets[1:][word_hashes.lengths > 0] - 1
    for multiplier in random_multipliers(ngram_size, seed=ngram_size):
        hashes += shifted * multiplier
        shifted = np.roll(shifted, -1)
        shifted[last_word_indices] = 0
    return hashes ^ (hashes >> 32)


def hash_shingles(word_hashes: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash each shingle in order. A text shorter than `shingle_size` has one shingle, and an empty text has none."""
    padded = _pad_short_texts(word_hashes, shingle_size)
    return RaggedArray(hash_ngrams(padded, shingle_size), padded.offsets).where(
        padded.remaining() >= shingle_size
    )


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense integer codes, one per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def factorize_shingles(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Like `hash_shingles`, but for vocabulary indices. Codes are collision-free but comparable only within one call."""
    padded = _pad_short_texts(
        RaggedArray(words.values + 1, words.offsets), shingle_size
    )
    starts = RaggedArray(np.arange(len(padded.values)), padded.offsets).where(
        padded.remaining() >= shingle_size
    )
    codes = padded.values[starts.values].astype(np.int64)
    for shift in range(1, shingle_size):
        codes = factorize(codes << 32 | padded.values[starts.values + shift])
    return RaggedArray(codes, starts.offsets)


def distinct(rows: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values in each row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in sorted_rows.rows():
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.offsets] = True
    return sorted_rows.where(is_first[:-1])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes after ASCII lowercasing. Hashes are stable across tasks."""
    return distinct(
        hash_shingles(hash_words(*split_words(texts, pc.ascii_lower)), shingle_size)
    )
