"""A hidden Markov model over integer symbols (Rabiner, 1989), vectorised across sequences.

Sequences are processed in lockstep, so one long sequence would leave most time steps nearly empty.
Long sequences are therefore split into *segments*. Each segment is first run from every initial
state to get the exact transfer matrix between its boundary states. Chaining these matrices gives
the forward and backward messages at each boundary, so results match those of the unsplit sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridprep.llm.arrays import (
    scatter_add_rows,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_weight,
    concat_ranges,
)

SEGMENT_SYMBOLS = 8192
_BATCH_SYMBOLS = 1 << 20
# This many probabilities of at least 1e-35 can be multiplied without underflow.
_STEPS_PER_SCALING = 8


class _Batch(NamedTuple):
    """Segment indices (longest first), their symbols in time-major order, and a slice per step."""

    members: np.ndarray
    stream: np.ndarray
    steps: list[slice]


def _iter_batches(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[_Batch]:
    order = np.argsort(-lengths, kind="stable")
    for chunk in slice_by_weight(lengths[order], _BATCH_SYMBOLS):
        segment_ids = order[chunk]
        n_active = len(segment_ids) - np.cumsum(np.bincount(lengths[segment_ids]))[:-1]
        packed_symbols = symbols[
            starts[segment_ids][concat_ranges(0, n_active)]
            + lengths_to_row_indices(n_active)
        ]
        bounds = pairwise(lengths_to_offsets(n_active).tolist())
        yield _Batch(
            segment_ids,
            packed_symbols.astype(np.intp, copy=False),
            [slice(*x) for x in bounds],
        )


class _SegmentBoundaries(NamedTuple):
    """Segment positions, with the forward and backward messages at their boundaries.

    `entries` is the distribution of a segment's first state given the preceding symbols. `exits` is
    the relative likelihood of the remaining symbols given the state after the segment, and is all
    ones for the last segment of a sequence.
    """

    sequences: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    entries: np.ndarray
    exits: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with initial, transition [from, to] and emission [symbol, state] probabilities."""

    first: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray
    segment_symbols: int = SEGMENT_SYMBOLS

    def _forward(
        self, batch: _Batch, initial_probs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return forward variables, segment log10 likelihoods and next-state distributions."""
        alphas = self.emissions.take(batch.stream, 0)
        next_probs = initial_probs[batch.members]
        ones = np.ones(len(self.first))
        log_probs = np.zeros(len(next_probs))

        def rescale(n_active: int) -> None:
            scales = next_probs[:n_active] @ ones
            next_probs[:n_active] /= scales[:, None]
            log_probs[:n_active] += np.log10(scales)

        for step_number, step in enumerate(batch.steps, 1):
            joint = alphas[step]
            predicted = next_probs[: step.stop - step.start]
            joint *= predicted
            joint.dot(self.moves, out=predicted)
            if step_number % _STEPS_PER_SCALING == 0:
                rescale(len(joint))
        rescale(len(next_probs))
        return alphas, log_probs, next_probs

    def _run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        initial_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return segment log10 likelihoods and next-state distributions given `initial_probs`."""
        log_probs = np.zeros(len(starts))
        next_probs = np.empty_like(initial_probs)
        for batch in _iter_batches(symbols, starts, lengths):
            log_probs[batch.members], next_probs[batch.members] = self._forward(
                batch, initial_probs
            )[1:]
        return log_probs, next_probs

    def _segments(self, symbols: np.ndarray, lengths: np.ndarray) -> _SegmentBoundaries:
        n_states = len(self.first)
        n_segments = -(-lengths // self.segment_symbols)
        sequence_ids = lengths_to_row_indices(n_segments)
        offsets = self.segment_symbols * concat_ranges(0, n_segments)
        starts = lengths_to_offsets(lengths)[sequence_ids] + offsets
        sizes = np.minimum(lengths[sequence_ids] - offsets, self.segment_symbols)
        initial_probs = np.tile(self.first, (len(sizes), 1))
        betas = np.ones((len(sizes), n_states))

        split_ids = np.flatnonzero(n_segments[sequence_ids] > 1)
        repeated_ids = np.repeat(split_ids, n_states)
        one_hot_states = np.tile(np.eye(n_states), (len(split_ids), 1))
        log_probs, next_probs = self._run(
            symbols, starts[repeated_ids], sizes[repeated_ids], one_hot_states
        )
        log_probs = log_probs.reshape(-1, n_states, 1)
        transfers = next_probs.reshape(-1, n_states, n_states) * 10 ** (
            log_probs - log_probs.max(1)[:, None]
        )
        continuations = np.flatnonzero(offsets[split_ids])
        for i in continuations:
            predicted = initial_probs[split_ids[i] - 1] @ transfers[i - 1]
            initial_probs[split_ids[i]] = predicted / predicted.sum()
        for i in continuations[::-1]:
            beta = transfers[i] @ betas[split_ids[i]]
            betas[split_ids[i] - 1] = beta / beta.sum()
        return _SegmentBoundaries(sequence_ids, starts, sizes, initial_probs, betas)

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        segments = self._segments(symbols, lengths)
        log_probs, _ = self._run(
            symbols, segments.starts, segments.lengths, segments.entries
        )
        return np.bincount(segments.sequences, log_probs, len(lengths))

    def _count(
        self, batch: _Batch, segments: _SegmentBoundaries, counts: np.ndarray
    ) -> None:
        """Accumulate a batch's expected counts into `counts`.

        The backward pass converts the forward variables to posteriors in place.
        """
        has_next = (np.diff(segments.sequences, append=-1) == 0)[batch.members]
        is_first = (np.diff(segments.sequences, prepend=-1) != 0)[batch.members]
        transition_sums = np.zeros_like(self.moves)
        transitions_t = self.moves.T.copy()
        n_active = 0
        state_probs, _, next_probs = self._forward(batch, segments.entries)
        posterior = next_probs * segments.exits[batch.members]
        posterior /= posterior.sum(1)[:, None]
        for step in reversed(batch.steps):
            step_probs = state_probs[step]
            ratio = posterior[: len(step_probs)] / step_probs.dot(self.moves)
            transition_sums += step_probs[:n_active].T.dot(ratio[:n_active])
            if len(step_probs) > n_active:
                transition_sums += (
                    step_probs[n_active:].T * has_next[n_active : len(step_probs)]
                ).dot(ratio[n_active:])
                n_active = len(step_probs)
            step_probs *= ratio.dot(transitions_t)
            posterior[:n_active] = step_probs
        counts[0] += is_first @ posterior
        counts[1 : 1 + len(transition_sums)] += transition_sums * self.moves
        scatter_add_rows(counts[1 + len(transition_sums) :], batch.stream, state_probs)

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the E-step and return the stacked initial-state, transition and emission counts."""
        segments = self._segments(symbols, lengths)
        n_states = len(self.first)
        counts = np.zeros((1 + n_states + len(self.emissions), n_states))
        for batch in _iter_batches(symbols, segments.starts, segments.lengths):
            self._count(batch, segments, counts)
        return counts
