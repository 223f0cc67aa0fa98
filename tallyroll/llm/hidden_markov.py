"""A hidden Markov model of symbol sequences, trained with Baum-Welch across all partitions of a DataFrame.

The forward and backward recursions are vectorized across sequences. Long sequences are split into chunks, whose
transfer matrices give the forward and backward vectors at each chunk boundary, so chunking does not change the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyroll.llm.vector_sums import sum_vectors
from tallyroll.llm.words import RaggedArray, from_binary, slice_batches

PIECE_SYMBOLS = 512
# The backward pass stores three values per state for about this many symbols at a time.
PASS_SYMBOLS = 1 << 18
# With a high self-transition probability, states start by separating languages and topics, which takes few iterations.
INITIAL_PERSISTENCE = 0.95
# Pseudocounts added to each state, distributed by corpus frequency, so that no emission probability is zero.
PRIOR_SYMBOLS = 500


class SequenceChunks(NamedTuple):
    """Chunks of `symbols`, longest first. `following` is the index of the next chunk in the same sequence, or -1."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    sequences: np.ndarray
    is_first: np.ndarray
    following: np.ndarray

    def only(self, selection: np.ndarray) -> SequenceChunks:
        return SequenceChunks(self.symbols, *[values[selection] for values in self[1:]])

    def side_by_side(
        self, emission: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each position, yield the symbols and emission probabilities of all chunks that reach it."""
        emission_by_symbol = np.ascontiguousarray(emission.T)
        for position, n_active in enumerate(
            np.searchsorted(-self.lengths, -np.arange(self.lengths.max(initial=0)))
        ):
            symbols = self.symbols[position:].take(self.starts[:n_active])
            yield symbols, emission_by_symbol.take(symbols, axis=0).T.copy()


class TimeStep(NamedTuple):
    """Forward-pass values at one position, for all chunks that reach it. Matrices have shape (states, chunks)."""

    symbols: np.ndarray
    emitted: np.ndarray
    forward: np.ndarray
    scale: np.ndarray


class HiddenMarkovModel(NamedTuple):
    """The initial state, transition and emission probabilities of an HMM."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, sequences: RaggedArray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, marginalized over all state paths."""
        chunks = _chunk_sequences(sequences)
        totals = np.zeros(len(chunks.starts))
        for step in self._forward(chunks, self._at_cuts(chunks)[0]):
            totals[: len(step.scale)] += np.log10(step.scale)
        return np.bincount(chunks.sequences, totals, len(sequences.lengths))

    def expected_counts(self, sequences: RaggedArray) -> np.ndarray:
        """Return the expected initial state, transition and emission counts (the E-step), one row per state."""
        chunks = _chunk_sequences(sequences)
        start_probs, end_backward = self._at_cuts(chunks)
        pass_ids = np.cumsum(chunks.lengths) // PASS_SYMBOLS
        masks = (pass_ids == pass_id for pass_id in np.unique(pass_ids))
        return sum(
            self._counts(chunks.only(mask), start_probs[:, mask], end_backward[:, mask])
            for mask in masks
        )

    def _counts(
        self, chunks: SequenceChunks, start_probs: np.ndarray, end_backward: np.ndarray
    ) -> np.ndarray:
        steps = list(self._forward(chunks, start_probs))
        transition_weights = np.zeros_like(self.transition)
        weighted_backward = end_backward[:, chunks.following >= 0]
        for step in reversed(steps):
            n_continuing = weighted_backward.shape[1]
            transition_weights += step.forward[:, :n_continuing] @ weighted_backward.T
            backward = self.transition @ weighted_backward
            weighted_backward = step.emitted / step.scale
            weighted_backward[:, :n_continuing] *= backward
            step.forward[:, :n_continuing] *= backward

        symbols = np.concatenate([step.symbols for step in steps], dtype=np.intp)
        posteriors = np.hstack([step.forward for step in steps])
        emission_counts = [
            np.bincount(symbols, posterior, self.emission.shape[1])
            for posterior in posteriors
        ]
        return np.column_stack(
            [
                steps[0].forward @ chunks.is_first,
                transition_weights * self.transition,
                emission_counts,
            ]
        )

    def _forward(
        self, chunks: SequenceChunks, predicted: np.ndarray
    ) -> Iterator[TimeStep]:
        """Run the scaled forward recursion. Each scale is a symbol's probability given the preceding symbols."""
        for symbols, emission_probs in chunks.side_by_side(self.emission):
            forward = predicted[:, : len(symbols)] * emission_probs
            scale = forward.sum(axis=0)
            forward /= scale
            predicted = self.transition.T @ forward
            yield TimeStep(symbols, emission_probs, forward, scale)

    def _at_cuts(self, chunks: SequenceChunks) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's start distribution given earlier symbols, and the scaled backward vector just past it."""
        start_probs = np.tile(self.initial, (len(chunks.starts), 1))
        end_backward = np.ones_like(start_probs)
        is_split = ~chunks.is_first | (chunks.following >= 0)
        transfers = dict(
            zip(
                np.flatnonzero(is_split).tolist(),
                self._transfers(chunks.only(is_split)),
            )
        )
        # Chunks that have a successor are sorted first, in sequence order.
        boundaries = list(enumerate(chunks.following[chunks.following >= 0].tolist()))
        for prev_chunk, next_chunk in boundaries:
            start_probs[next_chunk] = _normalize(
                start_probs[prev_chunk] @ transfers[prev_chunk]
            )
        for prev_chunk, next_chunk in reversed(boundaries):
            backward = transfers[next_chunk] @ end_backward[next_chunk]
            end_backward[prev_chunk] = backward / (start_probs[next_chunk] @ backward)
        return start_probs.T.copy(), end_backward.T.copy()

    def _transfers(self, chunks: SequenceChunks) -> np.ndarray:
        """Return each chunk's transfer matrix, P(symbols, next state | first state), up to a scale factor."""
        n_states = len(self.initial)
        products = np.tile(
            np.eye(n_states, dtype=self.initial.dtype)[:, :, None], len(chunks.starts)
        )
        active = products
        for symbols, emission_probs in chunks.side_by_side(self.emission):
            products[:, :, len(symbols) : active.shape[2]] = active[
                :, :, len(symbols) :
            ]
            active = active[:, :, : len(symbols)]
            emission_probs /= (active[0] * emission_probs).sum(axis=0)
            active = self.transition.T @ (active * emission_probs)
        products[:, :, : active.shape[2]] = active
        return products.transpose(2, 0, 1)


def get_symbol_dtype(n_symbols: int) -> np.dtype:
    """Return the smallest dtype used to pack sequences with a vocabulary of `n_symbols`."""
    return np.min_scalar_type(n_symbols)


def fit_baum_welch(
    sequences: DataFrame,
    symbol_counts: np.ndarray,
    states: int,
    iterations: int,
    seed: int,
) -> HiddenMarkovModel:
    """Fit a model to the non-empty sequences packed in the binary column `symbols`, in one pass per iteration.

    `symbol_counts` holds the corpus frequency of each symbol. All counts must be positive.
    """
    noise = np.random.default_rng(seed).lognormal(size=(states, len(symbol_counts)))
    transition = (
        INITIAL_PERSISTENCE * np.eye(states) + (1 - INITIAL_PERSISTENCE) / states
    )
    model = HiddenMarkovModel(
        np.full(states, 1 / states), transition, _normalize(symbol_counts * noise)
    )
    for _ in range(iterations):
        initial_counts, transition_counts, emission_counts = np.split(
            _compute_expected_counts(sequences, model), [1, 1 + states], axis=1
        )
        emission = _normalize(
            emission_counts + PRIOR_SYMBOLS * _normalize(symbol_counts)
        )
        model = HiddenMarkovModel(
            _normalize(initial_counts.ravel() + 1),
            _normalize(transition_counts + 1 / states),
            emission,
        )
    return model


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    # Single precision is sufficient for scaled probabilities; the counts are summed in double precision.
    model = HiddenMarkovModel(*[probs.astype(np.float32) for probs in model])
    n_states, n_symbols = model.emission.shape

    def compute_batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "symbols"):
            yield model.expected_counts(
                from_binary(batch["symbols"], get_symbol_dtype(n_symbols))
            ).ravel()

    return sum_vectors(
        sequences, compute_batch_counts, n_states * (1 + n_states + n_symbols)
    ).reshape(n_states, -1)


def _chunk_sequences(sequences: RaggedArray) -> SequenceChunks:
    chunk_counts = -(-sequences.lengths // PIECE_SYMBOLS)
    sequence_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = (
        np.arange(len(sequence_ids))
        - (np.cumsum(chunk_counts) - chunk_counts)[sequence_ids]
    )
    starts = sequences.offsets[sequence_ids] + chunk_indices * PIECE_SYMBOLS
    remaining = sequences.offsets[sequence_ids + 1] - starts
    order = np.argsort(-np.minimum(remaining, PIECE_SYMBOLS + 1), kind="stable")
    next_chunks = np.where(
        remaining > PIECE_SYMBOLS, np.roll(np.argsort(order), -1), -1
    )
    lengths = np.minimum(remaining, PIECE_SYMBOLS)
    return SequenceChunks(
        sequences.values, starts, lengths, sequence_ids, chunk_indices == 0, next_chunks
    ).only(order)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
