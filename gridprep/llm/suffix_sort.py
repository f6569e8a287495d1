"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Suffixes that start at a position in the cover, about a third of the total, are ranked first. The
suffix array is then built one bucket at a time, holding sort keys for that bucket only. Each bucket
is sorted by its first `PERIOD` bytes. Any two suffixes reach covered positions after a common shift
of under `PERIOD` bytes, so the ranks there break longer ties without scanning the shared prefix.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from gridprep.llm.arrays import (
    eight_byte_view,
    lengths_to_offsets,
    run_start_mask,
    rolling_min,
)

# Every remainder modulo PERIOD, a power of two, is the difference of two members of COVER.
PERIOD = 16
COVER = (0, 1, 2, 5, 8)
BUCKET_SUFFIXES = 1 << 16

_COVERED = np.isin(np.arange(PERIOD), COVER)
_SHIFTS = np.array(
    [
        [
            np.argmax(np.roll(_COVERED, -i) & np.roll(_COVERED, -j))
            for j in range(PERIOD)
        ]
        for i in range(PERIOD)
    ]
)


def tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one member."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _radix_sort(
    uint64_view: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort `positions` in place by their next `depth` bytes and return a mask of group starts.

    Each 64-bit key packs a suffix's current group, next bytes and index, because sorting plain
    integers is several times faster than an argsort.
    """
    tied = indices = np.arange(len(positions))
    is_group_start = is_tie_start = indices == 0
    suffixes, offset = positions, 0
    while len(tied) and offset < depth:
        group_ids = np.cumsum(is_tie_start).view(np.uint64)
        index_bits = (len(tied) - 1).bit_length()
        step = min(
            depth - offset, (64 - index_bits - int(group_ids[-1]).bit_length()) // 8
        )
        keys = uint64_view[offset:][suffixes].astype(np.uint64)
        keys >>= 64 - 8 * step
        group_ids <<= 8 * step
        keys |= group_ids
        keys <<= index_bits
        keys |= indices[: len(tied)].view(np.uint64)
        keys.sort()
        positions[tied] = suffixes = suffixes.take(
            keys.view(np.int64) & ((1 << index_bits) - 1)
        )
        keys >>= index_bits
        is_group_start[tied] = is_tie_start = run_start_mask(keys)
        still_tied = np.flatnonzero(tie_mask(is_tie_start))
        tied = tied.take(still_tied)
        suffixes = suffixes.take(still_tied)
        is_tie_start = is_tie_start.take(still_tied)
        offset += step
    return is_group_start


class SuffixSorter:
    """Sorts the selected suffixes of `data` by their first `depth` bytes; none may be shorter."""

    def __init__(self, data: np.ndarray, is_selected: np.ndarray, depth: int) -> None:
        self._data = data
        self._wanted = is_selected
        self._depth = depth
        self._eights = eight_byte_view(data)
        is_excluded = np.concatenate([np.ones(PERIOD - 1, bool), ~is_selected])
        is_covered = np.tile(_COVERED, len(data) // PERIOD + 1)[: len(data)]
        sample = np.flatnonzero(is_covered & ~rolling_min(is_excluded, PERIOD))
        is_group_start = _radix_sort(self._eights, sample, depth - PERIOD)
        self._ranks = np.zeros(len(data), np.int32)
        self._ranks[sample] = np.cumsum(is_group_start)

    def buckets(
        self, size: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each suffix array bucket with a mask of where groups of equal suffixes start."""
        positions = np.flatnonzero(self._wanted)
        prefixes = (
            self._data[positions].astype(np.uint16) << 8 | self._data[1:][positions]
        )
        counts = np.bincount(prefixes, minlength=1 << 16)
        prefix_to_bucket = (
            np.cumsum(run_start_mask((np.cumsum(counts) - counts) // size)) - 1
        )
        bucket_ids = prefix_to_bucket.astype(np.uint16)[prefixes]
        positions = positions.take(np.argsort(bucket_ids, kind="stable"))
        sizes = np.bincount(prefix_to_bucket, counts).astype(np.int64)
        for start, stop in pairwise(lengths_to_offsets(sizes[sizes > 0])):
            suffixes = positions[start:stop]
            is_group_start = _radix_sort(self._eights, suffixes, PERIOD)
            self._break_ties(suffixes, is_group_start)
            yield suffixes, is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first `PERIOD` bytes, returning -1, 0 or 1.

        The sample ranks may not cover the last `PERIOD` bytes, so those are compared directly.
        """
        shift = _SHIFTS.take((left & (PERIOD - 1)) * PERIOD + (right & (PERIOD - 1)))
        signs = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        for offset in range(self._depth - PERIOD, self._depth, 8):
            tied = np.flatnonzero(signs == 0)
            left_keys = self._eights[left[tied] + offset]
            right_keys = self._eights[right[tied] + offset]
            signs[tied] = (left_keys > right_keys).astype(np.int8) - (
                left_keys < right_keys
            )
        return signs

    def _break_ties(self, positions: np.ndarray, is_group_start: np.ndarray) -> None:
        """Sort all tied groups in place with a vectorized three-way quicksort."""
        tied = np.flatnonzero(tie_mask(is_group_start))
        while len(tied):
            suffixes = positions[tied]
            is_tie_start = is_group_start[tied]
            group_ids = np.cumsum(is_tie_start) - 1
            bounds = np.flatnonzero(np.append(is_tie_start, True))
            pivots = suffixes[(bounds[:-1] + bounds[1:]) // 2]
            signs = self._compare(suffixes, pivots[group_ids])
            keys = 3 * group_ids + signs
            order = np.argsort(keys, kind="stable")
            positions[tied] = suffixes[order]
            is_group_start[tied] = is_tie_start = run_start_mask(keys[order])
            tied = tied[tie_mask(is_tie_start) & (signs[order] != 0)]
