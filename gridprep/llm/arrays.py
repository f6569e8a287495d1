"""NumPy helpers shared by operator tasks: hashing, ragged arrays and compact serialization."""

from collections.abc import Iterator

import numpy as np
import zstandard

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_CACHED_ROWS = 1 << 12


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded, bijective pseudo-random mix (SplitMix64) to 64-bit values."""
    mixed = values + np.uint64((seed + 1) * HASH_MULTIPLIERS[0] % 2**64)
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS[1:], strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(
    values: np.ndarray, window_size: int, hash_family: int = 0, dtype: type = np.uint64
) -> np.ndarray:
    """Compute a polynomial hash of each sliding window. The high bits are the best distributed."""
    if len(values) < window_size:
        return np.zeros(0, dtype)
    modulus = 256 ** dtype().itemsize
    base = HASH_MULTIPLIERS[hash_family] % modulus
    element_hashes = np.multiply(values, dtype(base), dtype=dtype)
    hashes, length = element_hashes, 1
    for bit in f"{window_size:b}"[1:]:
        doubled = hashes[:-length] * pow(base, length, modulus)
        doubled += hashes[length:]
        hashes, length = doubled, 2 * length
        if bit == "1":
            hashes = hashes[:-1] * base
            hashes += element_hashes[length:]
            length += 1
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    length = 1
    while length < window_size:
        step = min(length, window_size - length)
        values = np.minimum(values[:-step], values[step:])
        length += step
    return values


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of `2 ** n_bits` entries."""
    return (hashes >> (64 - n_bits)).view(np.int64)


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian integer, zero-padding the end.

    The integers sort in the same order as the underlying bytes.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flattened array, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def scatter_add_rows(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Apply `np.add.at` to a matrix of doubles in place, using its much faster 1-D code path."""
    if totals.shape[1] % 2 == 0:
        # A complex view performs two real additions per index lookup.
        totals = totals.view(np.complex128)
        rows = rows.view(np.complex128)
    n_columns = totals.shape[1]
    column_indices = np.tile(np.arange(n_columns), min(len(indices), _CACHED_ROWS))
    for start in range(0, len(indices), _CACHED_ROWS):
        flat_indices = np.repeat(
            n_columns * indices[start : start + _CACHED_ROWS], n_columns
        )
        flat_indices += column_indices[: len(flat_indices)]
        np.add.at(
            totals.reshape(-1), flat_indices, rows[start : start + _CACHED_ROWS].ravel()
        )


def covered_spans(
    starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows into span starts and stops; `starts` must ascend."""
    if not len(starts):
        return starts, starts
    gaps = np.flatnonzero(np.diff(starts) > window_size)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + window_size


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to `limit`; a heavier element gets its own."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pack(values: np.ndarray) -> bytes:
    """Serialize integers as compressed byte planes, omitting all-zero high planes."""
    values = np.ascontiguousarray(values, "<i8")
    byte_width = max(1, (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    planes = values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packet: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packet[1:]), np.uint8).reshape(
        packet[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def pack_ascending(values: np.ndarray) -> bytes:
    """Delta-encode and `pack` integers, which is more compact for slowly increasing values."""
    deltas = values.astype(np.int64)
    deltas[1:] -= values[:-1]
    return pack(deltas)


def unpack_ascending(packet: bytes) -> np.ndarray:
    return np.cumsum(unpack(packet))
