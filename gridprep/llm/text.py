"""Word- and byte-level text utilities for Spark columns and Arrow buffers."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, replace, split, translate

from gridprep.llm.arrays import (
    HASH_MULTIPLIERS,
    eight_byte_view,
    mix64,
    lengths_to_offsets,
    pack,
    slice_by_weight,
    concat_ranges,
    unpack,
)

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into the matches of `WORD`. Replacing and splitting is faster than the regex."""
    normalized = coalesce(text, lit(""))
    for whitespace in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    return array_remove(split(normalized, " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_by_bytes(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split batches into arrays of at most `max_bytes`. An oversized text gets its own array."""
    for texts in batches:
        yield from (
            texts[part] for part in slice_by_weight(byte_lengths(texts), max_bytes)
        )


class Texts(NamedTuple):
    """A batch of texts stored as one contiguous UTF-8 buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Texts":
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def unpacked(cls, packet: bytes) -> "Texts":
        data_start = 4 + int.from_bytes(packet[:4])
        data = np.frombuffer(zstandard.decompress(packet[data_start:]), np.uint8)
        return cls(data, lengths_to_offsets(unpack(packet[4:data_start])))

    def packed(self) -> bytes:
        lengths = pack(np.diff(self.offsets))
        return len(lengths).to_bytes(4) + lengths + zstandard.compress(self.data, 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text's bytes."""
        word_offsets = np.arange(len(self.offsets))
        return Words(self, self.offsets[:-1], self.offsets[1:], word_offsets).hashes()

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def pieces(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Copy possibly overlapping slices of `data`. Each must be longer than 12 bytes."""
        # Arrow's binary view for such values holds: length, 4-byte prefix, buffer index, offset.
        views = np.zeros((len(starts), 4), np.int32)
        views[:, 0], views[:, 3] = lengths, starts
        views.view(np.uint8)[:, 4:8] = self.data[starts[:, None] + np.arange(4)]
        buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
            pa.large_binary()
        )

    def is_space(self) -> np.ndarray:
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """Byte boundaries of the words in `texts`. `offsets[i : i + 2]` is text i's word range."""

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        concatenated = Texts.of(texts)
        is_word_byte = ~concatenated.is_space()
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[concatenated.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            concatenated, starts, stops, np.searchsorted(starts, concatenated.offsets)
        )

    def to_arrow(self) -> pa.Array:
        word_bytes = self.texts.data[~self.texts.is_space()]
        return Texts(
            word_bytes, lengths_to_offsets(self.stops - self.starts)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes."""
        uint64_view = eight_byte_view(self.texts.data)
        lengths = self.stops - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            chunks = uint64_view[starts].astype(np.uint64) >> (
                64 - 8 * np.minimum(remaining, 8)
            )
            return mix64(mix64(chunks) + remaining * HASH_MULTIPLIERS[0])

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes
