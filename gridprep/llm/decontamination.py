"""Detect benchmark contamination in documents, including partial and approximate matches.

A *passage* is any m-character substring of a benchmark item. By the q-gram lemma, a passage that
occurs with at most k edits shares at least m + 1 - q(k + 1) q-grams with the text, all on k + 1
adjacent diagonals. Shared q-grams are counted in a sliding window over overlapping bands of
diagonals, as in SWIFT (Rasmussen, Stoye and Myers, 2006), and only windows that reach the threshold
are aligned. The filter has no false negatives, and alignment removes all false positives.

The index uses about 12 bytes per benchmark character. Tasks build it in shards, executors share a
single copy of the shards, and the documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from gridprep.llm.arrays import (
    covered_spans,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_weight,
    concat_ranges,
    top_bits,
    rolling_hashes,
)
from gridprep.llm.frames import ddl_to_arrow_schema, unique_column_name
from gridprep.llm.shared_arrays import serialize_arrays, mapped, share
from gridprep.llm.text import byte_lengths
from gridprep.operators.axes import stack
from gridprep.operators.skew import hash_salt, salted_join
from gridprep.workspace import materialize

INDEX_CHARS = 1 << 21
SHARED_CHARS = 1 << 27
_BATCH_BYTES = 1 << 18
_MAX_HITS = 1 << 20
_MAX_REGIONS = 1 << 13
# Padding between texts. Normalised text has no line breaks, so the padding never matches.
_TEXT_SEPARATOR = "\n"
_MATCH_SCHEMA = "doc_id long, text_hash long, number long, coverage double, edits int, excerpt string"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. Passages start at every offset and allow `max_error` edits per character."""

    passage_chars: int = 64
    max_error: float = 0.08
    q: int = 10

    def __post_init__(self) -> None:
        if self.passage_chars < self.q * (int(self.max_error * self.passage_chars) + 1):
            raise ValueError(
                "so many edits could spoil all q-grams of a passage; lower q"
            )

    def budget(self, length: int) -> int:
        """Return a passage's maximum edit distance, capped so that one q-gram stays intact."""
        return min(int(self.max_error * length), length // self.q - 1)

    @property
    def band(self) -> int:
        """The band width: the number of adjacent diagonals whose hits are counted together."""
        return max(1, self.budget(self.passage_chars))

    def starts(self, text: str) -> np.ndarray:
        """Return the offset of each distinct passage's first occurrence, in ascending order."""
        n_starts = (
            max(0, len(text) - self.passage_chars) + 1 if len(text) >= self.q else 0
        )
        first_offsets = {}
        for start in range(n_starts):
            first_offsets.setdefault(text[start : start + self.passage_chars], start)
        return np.fromiter(first_offsets.values(), np.int64)


def normalise(text: str | None) -> str:
    """Lowercase the text and collapse whitespace to single spaces between words."""
    return " ".join((text or "").lower().split())


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _iter_chunks(*columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(columns[0]), _MAX_REGIONS):
        yield tuple(column[start : start + _MAX_REGIONS] for column in columns)


class SearchBatch(NamedTuple):
    """Texts concatenated with padding, preprocessed once for reuse across all index shards."""

    joined: str
    bounds: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], matching: MatchConfig) -> SearchBatch:
        padding = _TEXT_SEPARATOR * (matching.passage_chars + 3 * matching.band)
        parts = [padding + normalise(text) for text in texts]
        joined = "".join(parts) + padding
        bounds = lengths_to_offsets(list(map(len, parts))) + len(padding) // 2
        codes = _code_points(joined)
        return cls(joined, bounds, codes, rolling_hashes(codes, matching.q))


def _build_index_arrays(
    items: list[str | None], matching: MatchConfig
) -> dict[str, np.ndarray]:
    """Concatenate the items and index their q-gram positions by hash bucket.

    `marks` holds a 16-bit mask per bucket, recording which values of the next four hash bits occur
    in it. `tags` holds the eight hash bits after the bucket bits for each q-gram. Together they
    reject most non-matching q-grams even with few buckets.
    """
    texts = list(map(normalise, items))
    passage_chars = matching.passage_chars
    codes = _code_points(" ".join(texts) + " " * passage_chars)
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    item_indices = lengths_to_row_indices(sizes)
    offsets = lengths_to_offsets(sizes)[:-1]
    lengths = np.minimum(sizes - 1, passage_chars)
    is_passage, is_gram = np.zeros((2, len(codes)), np.uint8)
    for text, offset, length in zip(texts, offsets, lengths, strict=True):
        starts = offset + matching.starts(text)
        is_passage[starts] = 1
        for start, stop in zip(
            *covered_spans(starts, length - matching.q + 1), strict=True
        ):
            is_gram[start:stop] = 1

    grams = np.flatnonzero(is_gram)
    bucket_bits = max(1, len(grams).bit_length() - 1)
    keys = top_bits(rolling_hashes(codes, matching.q), bucket_bits + 8)[grams]
    order = np.argsort(keys)
    bucket_masks = np.zeros(1 << bucket_bits, np.uint16)
    np.bitwise_or.at(bucket_masks, keys >> 8, (1 << (keys >> 4 & 15)).astype(np.uint16))
    return {
        "codes": codes.astype(np.min_scalar_type(codes.max())),
        "items": item_indices.astype(np.min_scalar_type(len(items))),
        "firsts": offsets,
        "lasts": offsets + sizes - 1 - lengths,
        "lengths": lengths,
        "budgets": np.array(list(map(matching.budget, lengths)), np.int64),
        "is_passage": is_passage,
        "n_passages": np.bincount(item_indices[np.flatnonzero(is_passage)]),
        "grams": grams[order].astype(np.int32),
        "tags": keys[order].astype(np.uint8),
        "bounds": lengths_to_offsets(
            np.bincount(keys >> 8, minlength=1 << bucket_bits)
        ).astype(np.int32),
        "marks": bucket_masks,
    }


class PassageIndex:
    """A q-gram index of passages, each identified by its offset in the concatenated items."""

    def __init__(self, arrays: Mapping[str, np.ndarray], matching: MatchConfig) -> None:
        self._matching = matching
        self._q = matching.q
        self._chars = matching.passage_chars
        self._band = matching.band
        self._codes = arrays["codes"]
        self._items = arrays["items"]
        self._firsts = arrays["firsts"]
        self._lasts = arrays["lasts"]
        self._lengths = arrays["lengths"]
        self._budgets = arrays["budgets"]
        self._is_passage = arrays["is_passage"].view(bool)
        self._n_passages = arrays["n_passages"]
        self._grams = arrays["grams"]
        self._tags = arrays["tags"]
        self._bounds = arrays["bounds"]
        self._marks = arrays["marks"]

    @classmethod
    def of(cls, items: list[str | None], matching: MatchConfig) -> PassageIndex:
        return cls(_build_index_arrays(items, matching), matching)

    def _hits(self, batch: SearchBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of shared q-grams, in overlapping chunks."""
        keys = top_bits(batch.hashes, len(self._marks).bit_length() + 7)
        may_match = self._marks.take(keys >> 8) >> (keys.astype(np.uint8) >> 4) & 1
        positions = np.flatnonzero(
            may_match.astype(bool) & (batch.codes[: len(keys)] != ord(_TEXT_SEPARATOR))
        )
        buckets = keys[positions] >> 8
        tags = keys[positions].astype(np.uint8)
        bucket_starts = self._bounds[buckets]
        n_hits = self._bounds[buckets + 1] - bucket_starts
        for chunk in slice_by_weight(n_hits, _MAX_HITS):
            chunk = slice(chunk.start, chunk.stop + self._chars + self._band)
            hits = concat_ranges(bucket_starts[chunk], n_hits[chunk])
            tag_matches = self._tags[hits] == np.repeat(tags[chunk], n_hits[chunk])
            grams = self._grams[hits[tag_matches]].astype(np.int64)
            yield np.repeat(positions[chunk], n_hits[chunk])[tag_matches], grams

    def _runs(self, places: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find runs of consecutive passages that reach the hit threshold in two adjacent bands.

        Returns each run's first passage, its passage count, and the first diagonal of the three
        bands in which its passages may occur.
        """
        bands = (places - grams) // self._band
        # Count each hit in its own band (flagged by the lowest bit) and in the band below.
        flagged_keys = np.sort(
            np.append(bands << 33 | grams << 1 | 1, (bands - 1) << 33 | grams << 1)
        )
        keys = flagged_keys >> 1
        in_band_cumsum = lengths_to_offsets(flagged_keys & 1)
        items = self._items[keys & 0xFFFFFFFF]
        ends = (
            np.arange(len(keys))
            + (self._lengths - self._q * (self._budgets + 1))[items]
        )
        lows = keys.take(ends, mode="clip") - (self._lengths - self._q)[items]
        candidates = np.flatnonzero((ends < len(keys)) & (lows <= keys))
        candidates = candidates[
            in_band_cumsum[ends[candidates] + 1] > in_band_cumsum[candidates]
        ]

        band_offsets = keys[candidates] >> 32 << 32
        lows = np.maximum(
            lows[candidates], band_offsets + self._firsts[items[candidates]]
        )
        highs = np.minimum(
            keys[candidates], band_offsets + self._lasts[items[candidates]]
        )
        lows, highs = lows[lows <= highs], highs[lows <= highs]
        is_run_start = np.ones(len(lows), bool)
        is_run_start[1:] = lows[1:] > highs[:-1] + 1
        bands, run_starts = np.divmod(lows[is_run_start], 1 << 32)
        return (
            run_starts,
            highs[np.roll(is_run_start, -1)] - lows[is_run_start] + 1,
            (bands - 1) * self._band,
        )

    def _align(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance of each item substring and its end offset in the text."""
        width, n_rows = 3 * self._band, lengths.max()
        window = codes[starts + diagonals + np.arange(n_rows + width)[:, None]]
        costs = np.zeros((width, len(starts)), np.int16)
        final_costs = np.empty_like(costs)
        for row, item_codes in enumerate(
            self._codes[starts + np.arange(n_rows)[:, None]]
        ):
            prev_costs = costs
            costs = costs + (window[row : row + width] != item_codes)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for step in (1 << bit for bit in range(self._band.bit_length())):
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
            np.copyto(final_costs, costs, where=lengths == row + 1)
        return final_costs.min(0), starts + diagonals + final_costs.argmin(0) + lengths

    def _regions(self, batch: SearchBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate passages, each with the first diagonal of the three bands to search.

        Consecutive passages share a substring. If that overlap alone exceeds the edit budget, the
        whole group is pruned.
        """
        group_size = max(1, self._chars // 2)
        codes = batch.codes
        for hits in self._hits(batch):
            run_starts, run_lengths, diagonals = self._runs(*hits)
            n_groups = -(-run_lengths // group_size)
            runs = lengths_to_row_indices(n_groups)
            offsets = group_size * concat_ranges(0, n_groups)
            counts = np.minimum(run_lengths[runs] - offsets, group_size)
            for first, count, diagonal in _iter_chunks(
                run_starts[runs] + offsets, counts, diagonals[runs]
            ):
                items = self._items[first]
                overlap = first + count - 1, self._lengths[items] - count + 1
                count = count * (
                    self._align(codes, *overlap, diagonal)[0] <= self._budgets[items]
                )
                starts = concat_ranges(first, count)
                is_distinct = self._is_passage[starts]
                yield from _iter_chunks(
                    starts[is_distinct], np.repeat(diagonal, count)[is_distinct]
                )

    def _verify(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return (passage, edits, stop) for each candidate within its edit budget."""
        items = self._items[passages]
        edits, stops = self._align(codes, passages, self._lengths[items], diagonals)
        return np.stack([passages, edits, stops], 1)[edits <= self._budgets[items]]

    def search(
        self, texts: list[str | None]
    ) -> Iterator[tuple[int, int, float, int, str]]:
        """Yield (text, item, coverage, edits, excerpt) per text-item pair that shares a passage."""
        return self.search_in(SearchBatch.of(texts, self._matching))

    def search_in(
        self, batch: SearchBatch
    ) -> Iterator[tuple[int, int, float, int, str]]:
        joined, bounds, codes, _ = batch
        aligned = [self._verify(codes, *regions) for regions in self._regions(batch)]
        if not sum(map(len, aligned)):
            return
        matches = pd.DataFrame(
            np.concatenate(aligned), columns=["passage", "edits", "stop"]
        )
        matches["text"] = np.searchsorted(bounds, matches["stop"]) - 1
        matches["item"] = self._items[matches["passage"]]
        for (text, item), group in matches.sort_values(["edits", "stop"]).groupby(
            ["text", "item"]
        ):
            edits, stop = group.to_numpy()[0, 1:3].tolist()
            excerpt = joined[stop - self._lengths[item] : stop].strip(_TEXT_SEPARATOR)
            yield text, item, group["passage"].nunique() / self._n_passages[
                item
            ], edits, excerpt


def _build_shared_index(
    items: DataFrame, matching: MatchConfig, n_shards: int
) -> list[str]:
    """Build and share the index shards in parallel. Each stores its items' keys in `numbers`."""

    def build_shard(shard):
        arrays = _build_index_arrays(shard["text"].to_pylist(), matching)
        return pa.table(
            {
                "bundle": [
                    serialize_arrays(arrays | {"numbers": shard["number"].to_numpy()})
                ]
            }
        )

    sharded_df = items.withColumn("shard", pmod(xxhash64("number"), lit(n_shards)))
    partitioned_df = sharded_df.select("shard", "number", "text").repartition(
        2 * n_shards, "shard"
    )
    return share(
        partitioned_df.groupBy("shard").applyInArrow(build_shard, "bundle binary")
    )


def _search_batches(
    names: list[str],
    matching: MatchConfig,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shards = [
        (PassageIndex(arrays, matching), arrays["numbers"])
        for arrays in map(mapped, names)
    ]
    for batch in batches:
        for chunk in slice_by_weight(byte_lengths(batch["text"]), _BATCH_BYTES):
            doc_ids, hashes, texts = batch[chunk].to_pydict().values()
            search_batch = SearchBatch.of(texts, matching)
            matches = [
                (doc_ids[row], hashes[row], item_keys[item], *details)
                for index, item_keys in shards
                for row, item, *details in index.search_in(search_batch)
            ]
            if matches:
                yield pa.record_batch(
                    list(map(list, zip(*matches, strict=True))), schema=schema
                )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    index_chars: int = INDEX_CHARS,
    shared_chars: int = SHARED_CHARS,
) -> DataFrame:
    """Return a row per `docs` row and `benchmark` item (item_id, text) that share a passage.

    The output has `doc_id`, `text_hash`, `item_id`, `coverage` (the fraction of the item's passages
    matched), and the `edits` and `excerpt` of the closest match, with ties broken by earliest
    position. Case and whitespace are normalised. Items shorter than a passage must match in full;
    null items and items shorter than a q-gram never match. Items are deduplicated.

    Each index shard covers about `index_chars` characters of item text. Executors hold shards for
    at most `shared_chars` characters in memory, so only larger benchmarks need multiple scans.
    """
    items_df = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    items_df = materialize(items_df.withColumn("number", monotonically_increasing_id()))
    n_chars = items_df.agg(zeroifnull(F.sum(F.length("text") + 1))).first()[0]
    shard_names = _build_shared_index(items_df, matching, n_chars // index_chars + 1)
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text)", "string(text) AS text"
    )
    n_scans = n_chars // shared_chars + 1

    def scan(scan_index: int) -> DataFrame:
        search = partial(
            _search_batches,
            shard_names[scan_index::n_scans],
            matching,
            ddl_to_arrow_schema(_MATCH_SCHEMA),
        )
        return materialize(texts_df.mapInArrow(search, _MATCH_SCHEMA))

    matches_df = stack(map(scan, range(n_scans)))
    salt = hash_salt("doc_id")
    joined_df = salted_join(matches_df, items_df.drop("text"), ["number"], salt)
    return joined_df.select(
        "doc_id", "text_hash", "item_id", "coverage", "edits", "excerpt"
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a `contaminated` flag, the sorted matching `item_ids`, and their maximum `coverage`.

    `options` are passed to `find_benchmark_matches`. Rows with duplicate or null ids are evaluated
    on their own text.
    """
    key_col = unique_column_name()
    ids_col = unique_column_name()
    coverage_col = unique_column_name()
    matches_df = materialize(
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy(struct("doc_id", "text_hash").alias(key_col))
        .agg(
            sort_array(collect_set("item_id")).alias(ids_col),
            F.max("coverage").alias(coverage_col),
        )
    )
    keyed_df = docs.withColumn(
        key_col, expr("struct(bigint(doc_id) doc_id, xxhash64(text) text_hash)")
    )
    output_columns = {
        "contaminated": col(coverage_col).isNotNull(),
        "item_ids": coalesce(ids_col, array()),
        "coverage": coalesce(coverage_col, lit(0.0)),
    }
    return (
        keyed_df.join(matches_df, key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, ids_col, coverage_col)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `flag_contamination`, preserving the input columns."""
    struct_col = unique_column_name()
    nested_df = docs.select(struct("*").alias(struct_col), "doc_id", "text")
    flagged_df = flag_contamination(nested_df, benchmark, **options)
    return flagged_df.where("NOT contaminated").select(f"{struct_col}.*")
