"""Conversions between Arrow array columns and NumPy matrices, and pairwise distances."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an array column to a matrix, using NaN for nulls and to pad shorter arrays."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.full(mask.shape, np.nan)
    matrix[mask] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an array column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `left` and `right`."""
    sq_dists = left @ (-2 * right.T)
    sq_dists += (left**2).sum(axis=1)[:, None]
    sq_dists += (right**2).sum(axis=1)
    return np.maximum(sq_dists, 0, out=sq_dists)
