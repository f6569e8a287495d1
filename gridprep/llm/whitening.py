"""PCA whitening: project embeddings onto uncorrelated, unit-variance leading components.

The mean and the centred covariance are computed in two passes, each using per-partition sums. Only
the covariance matrix, whose size depends solely on the dimension, is decomposed on a single node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    size,
    struct,
    when,
)

from gridprep.llm.arrays import lengths_to_offsets
from gridprep.llm.feast import leading_eigenpairs
from gridprep.llm.frames import sum_over_partitions

N_COMPONENTS = 16
MAX_DIMENSION = 4096
# Summing the squares of larger entries could overflow a double. Any finite float32 is far smaller.
_MAX_ENTRY = 1e140


def is_valid_vector(vector: Column, limit: float = _MAX_ENTRY) -> Column:
    """Check that a vector is non-empty and no entry is null, NaN, or >= `limit` in magnitude."""
    in_range = forall(vector, lambda entry: F.abs(entry.cast("double")) < limit)
    return coalesce((size(vector) > 0) & in_range, lit(False))


def _valid_vector_or_null(vector: Column, dimension: int) -> Column:
    """Cast the vector to doubles if it is valid and of length `dimension`, else return null."""
    is_valid = is_valid_vector(vector) & (size(vector) == dimension)
    return when(is_valid, vector.cast("array<double>"))


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance (divisor `n`) of a set of vectors."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Moments:
        """Compute moments over valid vectors of the most common length; ties go to the longest."""
        by_length = df.filter(is_valid_vector(col(column))).groupBy(
            size(column).alias("length")
        )
        most_common = by_length.count().agg(F.max(struct("count", "length"))).first()[0]
        if most_common is None:
            return cls(0, np.zeros(0), np.zeros((0, 0)))
        n, dimension = most_common
        if dimension > MAX_DIMENSION:
            raise ValueError(
                f"vectors may have {MAX_DIMENSION} entries, not {dimension}"
            )
        vectors = df.select(
            _valid_vector_or_null(col(column), dimension).alias("vector")
        )

        def sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            batch_sums = (
                _to_matrix(batch["vector"], dimension).sum(0) for batch in batches
            )
            return sum(batch_sums, np.zeros(dimension))

        mean = sum_over_partitions(vectors, sum_vectors, dimension) / n

        def sum_centred_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            centred = (
                _to_matrix(batch["vector"], dimension) - mean for batch in batches
            )
            batch_sums = (
                np.vstack([matrix.sum(0), matrix.T @ matrix]) for matrix in centred
            )
            return sum(batch_sums, np.zeros((1 + dimension, dimension)))

        # The first row is the residual mean of the centred vectors, caused by rounding error.
        means = (
            sum_over_partitions(
                vectors, sum_centred_products, (1 + dimension) * dimension
            )
            / n
        )
        residual = means[:dimension]
        products = means[dimension:].reshape(dimension, dimension)
        return cls(n, mean + residual, products - np.outer(residual, residual))


@dataclass(frozen=True)
class Whitening:
    """The leading principal `components` (one per column) and their descending `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", n_components: int = N_COMPONENTS
    ) -> Whitening:
        """Fit on all rows that `Moments.of` accepts, including duplicates.

        Zero-variance directions are dropped, so there are fewer than `n_components` components if
        the vectors span fewer dimensions, and none for an empty table or a single distinct vector.
        """
        moments = Moments.of(df, column)
        variances, components = leading_eigenpairs(moments.covariance, n_components)
        above_noise_floor = variances > np.square(np.spacing(moments.mean)) @ np.square(
            components
        )
        return cls(
            moments, variances[above_noise_floor], components[:, above_noise_floor]
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a `whitened` column, null where the vector is invalid or has the wrong length."""
        mean = self.moments.mean
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            values = (_to_matrix(vectors, len(mean)) - mean) @ projection
            lengths = (
                vectors.is_valid().to_numpy(zero_copy_only=False) * projection.shape[1]
            )
            offsets = lengths_to_offsets(lengths).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=vectors.is_null()
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
        project_udf = project.asNondeterministic()
        return df.withColumn(
            "whitened", project_udf(_valid_vector_or_null(col(column), len(mean)))
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On the training data this is rounding error; on other data it measures drift.
        """
        covariance = Moments.of(self.transform(df, column), "whitened").covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
