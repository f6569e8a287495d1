"""Compact encoding of consecutive suffixes as *runs* of text, for shuffling to shards.

Suffixes are partitioned by the minimizer of their first `depth` bytes (Roberts et al., 2004), so
those that share that prefix always go to the same shard. Adjacent suffixes usually share a
minimizer, and n of them are encoded as one run of `n + depth - 1` bytes. The result for a run is a
bitmask, where bit i is set if the run's suffix i has a match in a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from gridprep.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack,
    pack_ascending,
    concat_ranges,
    run_start_mask,
    unpack,
    unpack_ascending,
    rolling_hashes,
    rolling_min,
)
from gridprep.llm.suffix_sort import SuffixSorter, tie_mask
from gridprep.llm.text import Texts, byte_lengths

MASK_BITS = 64
# A shard is sorted in `2 ** LANE_BITS` sub-partitions (lanes) by minimizer, to fit the CPU cache.
LANE_BITS = 4
_CACHED_BYTES = 1 << 15


def _minimizers(data: np.ndarray, depth: int, key_bytes: int) -> np.ndarray:
    """Return the minimizer of each window of `depth` bytes.

    32-bit hashes vectorize better, but a key spanning a whole match needs 64 to avoid collisions.
    """
    starts = range(0, len(data) + 1, _CACHED_BYTES)
    chunks = (data[start : start + _CACHED_BYTES + depth - 1] for start in starts)
    dtype = np.uint32 if key_bytes < depth else np.uint64
    hashes = (rolling_hashes(chunk, key_bytes, dtype=dtype) for chunk in chunks)
    return np.concatenate([rolling_min(x, depth - key_bytes + 1) for x in hashes])


def split_into_runs(texts: Texts, depth: int, key_bytes: int) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start offset in `texts.data`, suffix count and minimizer."""
    data, offsets = texts
    minimizers = _minimizers(data, depth, key_bytes)
    ends = np.maximum(offsets[:-1], offsets[1:] - depth + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(minimizers)] = run_start_mask(minimizers)
    is_boundary[offsets] = is_boundary[ends] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = lengths_to_row_indices(np.diff(np.searchsorted(bounds, offsets)))
    n_runs = -(-np.diff(bounds) // MASK_BITS) * (bounds[:-1] < ends[text_indices])
    segment_indices = lengths_to_row_indices(n_runs)
    starts = bounds[segment_indices] + MASK_BITS * concat_ranges(0, n_runs)
    counts = np.minimum(bounds[segment_indices + 1] - starts, MASK_BITS)
    return text_indices[segment_indices], starts, counts, minimizers[starts]


def find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit position of every set bit, in ascending order."""
    nonzero = np.flatnonzero(masks)
    bits = np.unpackbits(masks[nonzero].astype("<i8").view(np.uint8), bitorder="little")
    positions = np.flatnonzero(bits.view(bool))
    return nonzero[positions // MASK_BITS], positions & (MASK_BITS - 1)


def build_masks(positions: np.ndarray, n_masks: int) -> np.ndarray:
    """Build a bitmap of `n_masks` consecutive masks with only the bits at `positions` set."""
    bits = np.zeros(n_masks * MASK_BITS, bool)
    bits[positions] = True
    return np.packbits(bits, bitorder="little").view("<i8")


def expand_masks(
    masks: np.ndarray, inverse: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Map the masks of the distinct runs from `Runs.merged` back to all input runs."""
    full_masks = (~np.uint64(0) >> (MASK_BITS - counts).astype(np.uint64)).view(
        np.int64
    )
    return np.where(inverse < 0, full_masks, masks[inverse])


def _suffix_array_masks(texts: pa.Array, doc_ids: np.ndarray, depth: int) -> np.ndarray:
    """Compute each run's mask from the groups of equal adjacent entries in the suffix array."""
    data, offsets = Texts.of(texts)
    lengths = np.diff(offsets)
    counts = lengths - depth + 1
    position_to_run = np.repeat(np.arange(len(counts), dtype=np.int32), lengths)
    segment_lengths = np.stack([counts, lengths - counts], 1).ravel()
    is_selected = np.repeat(np.tile([True, False], len(counts)), segment_lengths)

    duplicates = []
    for suffixes, is_group_start in SuffixSorter(data, is_selected, depth).buckets():
        tied = np.flatnonzero(tie_mask(is_group_start))
        suffixes = suffixes[tied]
        is_group_start = is_group_start[tied]
        suffix_doc_ids = doc_ids[position_to_run[suffixes]]
        min_doc_ids = np.minimum.reduceat(
            suffix_doc_ids, np.flatnonzero(is_group_start)
        )
        duplicates.append(
            suffixes[suffix_doc_ids > min_doc_ids[np.cumsum(is_group_start) - 1]]
        )
    positions = np.concatenate(duplicates)
    run_indices = position_to_run[positions].astype(np.int64)
    return build_masks(
        MASK_BITS * run_indices + positions - offsets[run_indices], len(counts)
    )


class Runs(NamedTuple):
    """A batch of runs, with the bytes, document id and lane of each."""

    texts: pa.Array
    doc_ids: np.ndarray
    lanes: np.ndarray

    @classmethod
    def unpacked(cls, packets: Iterable[list[bytes]]) -> Runs:
        lengths, doc_ids, lanes, texts = zip(*packets, strict=True)
        data = np.frombuffer(b"".join(map(zstandard.decompress, texts)), np.uint8)
        offsets = lengths_to_offsets(np.concatenate(list(map(unpack, lengths))))
        doc_ids = np.concatenate(list(map(unpack_ascending, doc_ids)))
        lanes = np.concatenate(list(map(unpack, lanes)))
        return cls(Texts(data, offsets).to_arrow(), doc_ids, lanes)

    def packed(self, slices: Iterable[slice]) -> list[list[bytes]]:
        """Serialize each slice of the runs into a compressed packet."""
        (data, offsets), compress = (
            Texts.of(self.texts),
            zstandard.ZstdCompressor(1).compress,
        )
        lengths = np.diff(offsets)
        return [
            [
                pack(lengths[part]),
                pack_ascending(self.doc_ids[part]),
                pack(self.lanes[part]),
                compress(data[offsets[part.start] : offsets[part.stop]]),
            ]
            for part in slices
        ]

    def merged(self) -> tuple[Runs, np.ndarray, np.ndarray]:
        """Deduplicate the runs, keeping the smallest document id for each.

        Returns the distinct runs, the index of each one's first occurrence, and inverse indices
        mapping each input run to its distinct run. An inverse index is -1 if the distinct run has
        a smaller id, because every suffix of the input run is then a known duplicate.
        """
        encoded = self.texts.dictionary_encode()
        codes = encoded.indices.to_numpy()
        first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
        min_doc_ids = self.doc_ids[first_indices]
        np.minimum.at(min_doc_ids, codes, self.doc_ids)
        inverse = np.where(self.doc_ids > min_doc_ids[codes], -1, codes)
        return (
            Runs(encoded.dictionary, min_doc_ids, self.lanes[first_indices]),
            first_indices,
            inverse,
        )

    def sorted_masks(self, depth: int) -> np.ndarray:
        """Return each run's duplicate mask. Assumes all matching suffixes are in this batch."""
        distinct, _, inverse = self.merged()
        masks = np.zeros(len(distinct.lanes), np.int64)
        for lane in np.unique(distinct.lanes):
            indices = np.flatnonzero(distinct.lanes == lane)
            masks[indices] = _suffix_array_masks(
                distinct.texts.take(indices), distinct.doc_ids[indices], depth
            )
        return expand_masks(masks, inverse, byte_lengths(self.texts) - depth + 1)
