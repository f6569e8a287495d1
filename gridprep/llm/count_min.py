"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) sized to the corpus.

A fixed-size sketch saturates, and one that grows with the corpus is too large to broadcast, so the
full sketch is never materialized. Each block of documents builds a sparse local sketch and splits
it into parts, one per slice (range of counters). A task merges all parts of a slice and responds to
each with the totals of the counters it touched. An item adds one entry per block and sketch row,
regardless of its frequency.

Each split produces at most `fan_out` parts, which keeps them few and large at any sketch width.
While a slice is too wide for one task, intermediate aggregation groups (the `team` column) each
merge about one block's worth of its parts and split the result again. Responses are routed back
through the same groups.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from gridprep.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack,
    pack_ascending,
    run_start_mask,
    top_bits,
    unpack,
    unpack_ascending,
)
from gridprep.llm.blocks import FAN_OUT, TextBlocks

MAX_SLICE_BITS = 23
# `block` identifies the sender: a block at the first level, an aggregation group at later levels.
_PART_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "block": pa.int64(),
        "cells": pa.binary(),
        "counts": pa.binary(),
    }
)
_RESPONSE_SCHEMA = "slice long, block long, counts binary"


def _build_count_responses(parts: pa.Table, totals: list[np.ndarray]) -> pa.Table:
    packed = pa.array(map(pack, totals), pa.binary())
    return parts.select(["slice", "block"]).append_column("counts", packed)


@dataclass(frozen=True)
class CountMin:
    """A sketch with `depth` rows of `2 ** width_bits` counters that saturate at `ceiling`."""

    width_bits: int
    ceiling: int
    depth: int = 2
    fan_out: int = FAN_OUT
    max_slice_bits: int = MAX_SLICE_BITS

    @classmethod
    def for_words(cls, blocks: TextBlocks, ceiling: int) -> "CountMin":
        """Size a sketch for about one item per word: 2-4 counters per byte of text in each row."""
        return cls(blocks.n_bytes.bit_length() + 1, ceiling)

    @property
    def _slice_bits(self) -> list[int]:
        """The log2 slice size at each level, from the full sketch down to the smallest slices."""
        leaf_bits = min(self.max_slice_bits, max(0, self.width_bits - 2))
        split_bits = self.width_bits + (self.depth - 1).bit_length() - leaf_bits
        n_levels = max(1, -(-split_bits // max(1, self.fan_out.bit_length() - 1)))
        return [
            leaf_bits + split_bits * level // n_levels
            for level in range(n_levels, -1, -1)
        ]

    def _cells(self, items: np.ndarray) -> np.ndarray:
        bits = self.width_bits
        rows = range(self.depth)
        return np.concatenate(
            [top_bits(mix64(items, row), bits) + (row << bits) for row in rows]
        )

    def _cut(
        self, sender_id: int, cells: np.ndarray, counts: np.ndarray, bits: int
    ) -> pa.Table:
        """Split a sparse sketch into one part per non-empty slice. `cells` must be ascending."""
        slice_ids, counts = cells >> bits, np.minimum(counts, self.ceiling)
        starts = np.flatnonzero(run_start_mask(slice_ids))
        parts = list(map(slice, starts, [*starts[1:], None]))
        packed_cells = [
            pack_ascending(cells[part] & ((1 << bits) - 1)) for part in parts
        ]
        packed_counts = [pack(counts[part]) for part in parts]
        columns = [
            slice_ids[starts],
            [sender_id] * len(parts),
            packed_cells,
            packed_counts,
        ]
        return pa.table(columns, schema=_PART_SCHEMA)

    def parts_of(self, block_id: int, items: np.ndarray) -> pa.Table:
        """Build a block's local sketch from its 64-bit items and split it into parts."""
        cells, counts = np.unique(self._cells(items), return_counts=True)
        return self._cut(block_id, cells, counts, self._slice_bits[1])

    def _answers(
        self, parts_df: DataFrame, parent_bits: int, bits: int, *child_bits: int
    ) -> DataFrame:
        """Aggregate the parts recursively and return the merged counts for each one.

        `parent_bits`, `bits` and `child_bits` are the log2 slice sizes of the previous, current and
        remaining levels.
        """

        def unpack_cells(group: pa.Table) -> list[np.ndarray]:
            return list(map(unpack_ascending, group["cells"].to_pylist()))

        def merge_slice(group):
            counters = np.zeros(1 << bits, np.min_scalar_type(self.ceiling))
            cells = unpack_cells(group)
            for part_cells, counts in zip(
                cells, group["counts"].to_pylist(), strict=True
            ):
                counters[part_cells] = np.minimum(
                    counters[part_cells] + unpack(counts), self.ceiling
                )
            return _build_count_responses(
                group, [counters[part_cells] for part_cells in cells]
            )

        def merge_and_split(key, group):
            cells, inverse = np.unique(
                np.concatenate(unpack_cells(group)), return_inverse=True
            )
            counts = np.concatenate(list(map(unpack, group["counts"].to_pylist())))
            cells += key[0].as_py() << bits
            return self._cut(
                key[1].as_py(), cells, np.bincount(inverse, counts), child_bits[0]
            )

        def route_responses(group, responses):
            cells = unpack_cells(group)
            packed_counts = responses.sort_by("slice")["counts"].to_pylist()
            inverse = np.unique(np.concatenate(cells), return_inverse=True)[1]
            totals = np.concatenate(list(map(unpack, packed_counts)))[inverse]
            return _build_count_responses(
                group, np.split(totals, lengths_to_offsets(list(map(len, cells)))[1:-1])
            )

        if not child_bits:
            return parts_df.groupBy("slice").applyInArrow(merge_slice, _RESPONSE_SCHEMA)
        keyed_df = parts_df.withColumn(
            "team", expr(f"block div {1 << (parent_bits - bits)}")
        )
        child_parts_df = keyed_df.groupBy("slice", "team").applyInArrow(
            merge_and_split, from_arrow_schema(_PART_SCHEMA)
        )
        parent_slice = shiftright("slice", bits - child_bits[0])
        responses_df = self._answers(child_parts_df, bits, *child_bits).withColumn(
            "coarse", parent_slice
        )
        cogrouped = keyed_df.groupBy("slice", "team").cogroup(
            responses_df.groupBy("coarse", "block")
        )
        return cogrouped.applyInArrow(route_responses, _RESPONSE_SCHEMA)

    def merged(
        self, blocks: TextBlocks, extract_items: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count 64-bit items across all blocks. Pass each block's result rows to `estimates`."""

        def sketch_block(block_id: int, block: pa.Table) -> pa.Table:
            return self.parts_of(block_id, extract_items(block))

        parts_df = blocks.visit(sketch_block, from_arrow_schema(_PART_SCHEMA))
        return self._answers(parts_df, *self._slice_bits)

    def estimates(self, items: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Estimate corpus-wide counts. `items` must contain all items of one block.

        Estimates are capped at `ceiling` and otherwise never undercount.
        """
        if not len(items):
            return np.zeros(0, np.int64)
        packed_counts = responses.sort_by("slice")["counts"].to_pylist()
        counters = np.concatenate([unpack(packed) for packed in packed_counts])
        estimates = np.full(len(items), self.ceiling)
        offset = 0
        for cells in self._cells(items).reshape(self.depth, -1):
            unique_cells, inverse = np.unique(cells, return_inverse=True)
            estimates = np.minimum(estimates, counters[offset + inverse])
            offset += len(unique_cells)
        return estimates
