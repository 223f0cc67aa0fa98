"""Build suffix arrays over token streams and find long runs shared between streams.

A token is a 64-bit hash with the token's weight in the lowest byte. The *long run* at a position is the shortest
token sequence starting there that reaches a given total weight. Scanned in both directions, repeated long runs cover
exactly the repeated substrings of at least that weight.
"""

from __future__ import annotations

import numpy as np

from tallyroll.llm.words import RaggedArray

MAX_WEIGHT = 255
# Base of the polynomial hash modulo 2**64. It must be odd to be invertible.
HASH_BASE = 0x9E3779B97F4A7C15


def build_suffix_array(streams: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of the concatenated streams.

    Suffixes end at stream boundaries, and each LCP value compares a suffix with its predecessor in sorted order.
    Uses prefix doubling: each pass doubles the length of the sorted prefixes.
    """
    suffix_lengths = streams.remaining()
    suffix_array = np.argsort(streams.values)
    rank_levels = [_dense_ranks(streams.values, suffix_array)]
    while len(rank_levels) == 1 or not np.array_equal(rank_levels[-1], rank_levels[-2]):
        ranks = rank_levels[-1].astype(np.int64)
        prefix_length = 1 << len(rank_levels) - 1
        keys = ranks << 32 | np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
        )
        suffix_array = suffix_array[np.argsort(keys[suffix_array], kind="stable")]
        rank_levels.append(_dense_ranks(keys, suffix_array))

    previous = suffix_array[:-1]
    current = suffix_array[1:]
    max_lcp = np.minimum(suffix_lengths[previous], suffix_lengths[current])
    lcp = np.where(rank_levels[-1][previous] == rank_levels[-1][current], max_lcp, 0)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        ranks_match = ranks.take(previous + lcp, mode="clip") == ranks.take(
            current + lcp, mode="clip"
        )
        lcp = np.minimum(lcp + (ranks_match.astype(np.int64) << level), max_lcp)
    return suffix_array, np.concatenate([[0], lcp])[: len(suffix_array)]


def hash_long_runs(
    streams: RaggedArray, min_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and hash of the long run at each position. The length is 0 if the stream ends too soon."""
    tokens = streams.values
    starts = np.arange(len(streams.values))
    prefix_weights = np.concatenate([[0], np.cumsum(weights(tokens))])
    lengths = np.searchsorted(prefix_weights, prefix_weights[:-1] + min_weight) - starts
    lengths[lengths > streams.remaining()] = 0

    powers, inverses = (
        np.cumprod(np.full(len(tokens), pow(HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_hashes = np.insert(np.cumsum((tokens ^ tokens >> 32) * powers), 0, 0)
    return lengths, (
        (prefix_hashes[starts + lengths] - prefix_hashes[:-1]) * inverses
    ).view(np.int64)


def count_streams_per_run(
    streams: RaggedArray, min_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each distinct long run and the number of streams that contain it.

    Suffixes that start with the same run are adjacent in the suffix array.
    """
    suffix_array, lcp = build_suffix_array(streams)
    lengths, hashes = (
        values[suffix_array] for values in hash_long_runs(streams, min_weight)
    )
    is_new_run = lcp < lengths
    run_ids = (np.cumsum(is_new_run) - 1)[lengths > 0]
    stream_ids = streams.row_numbers()[suffix_array][lengths > 0]
    run_stream_keys = np.sort(run_ids << 32 | stream_ids)
    return hashes[is_new_run], np.bincount(
        run_stream_keys[np.diff(run_stream_keys, prepend=-1) > 0] >> 32
    )


def reverse_streams(streams: RaggedArray) -> RaggedArray:
    """Reverse the concatenated streams, flipping each token's hash bits so reversed runs do not match forward runs."""
    return RaggedArray(
        streams.values[::-1] ^ ~np.uint64(MAX_WEIGHT),
        streams.offsets[-1] - streams.offsets[::-1],
    )


def weights(tokens: np.ndarray) -> np.ndarray:
    return (tokens & MAX_WEIGHT).astype(np.int64)


def _dense_ranks(keys: np.ndarray, sort_indices: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key, given the indices that sort `keys`."""
    sorted_keys = keys[sort_indices]
    ranks = np.ones(len(keys), np.int32)
    ranks[sort_indices[1:]] += np.cumsum(
        sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
    )
    return ranks
