"""Imputation of missing vector entries from similar vectors.

Each group's vectors are modelled as one multivariate normal distribution, and a missing entry is
imputed with its conditional mean given the observed entries. The covariance is shrunk towards a
slow random-walk prior, so that with few training vectors the estimate falls back to interpolation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gridprep.operators.axes import collect_bounded
from gridprep.operators.learning.vectors import to_matrix, to_vectors

MAX_GROUPS = 1000
# The random-walk prior's effective sample size and its correlation between adjacent entries.
PRIOR_VECTORS = 50
PRIOR_CORRELATION = 0.98


def _interpolate_gaps(vectors: np.ndarray) -> np.ndarray:
    """Fill each vector's missing entries by linear interpolation."""
    indices = np.arange(vectors.shape[1])
    pairs = zip(vectors, ~np.isnan(vectors))
    return np.array(
        [
            np.interp(indices, indices[observed], vector[observed])
            for vector, observed in pairs
        ]
    )


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one matrix per group: the count, sums and cross-products of a partition's vectors."""
    totals = {}
    for batch in batches:
        groups = batch.column(0).to_numpy()
        augmented = np.insert(
            _interpolate_gaps(to_matrix(batch["vector"])), 0, 1.0, axis=1
        )
        for group in np.unique(groups):
            group_vectors = augmented[groups == group]
            totals[group] = totals.get(group, 0) + group_vectors.T @ group_vectors
    for group, total in totals.items():
        yield pa.record_batch(
            {"group": [group], "moments": to_vectors(total.reshape(1, -1))}
        )


def _estimate_distribution(flat_moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and the precision matrix, the latter up to a scale factor."""
    moments = flat_moments.reshape(2 * [round(len(flat_moments) ** 0.5)])
    n_vectors = moments[0, 0]
    mean = moments[0, 1:] / n_vectors
    scatter = moments[1:, 1:] - n_vectors * np.outer(mean, mean)
    variance = max(np.diag(scatter).mean() / n_vectors + mean.var(), 1e-9)
    lags = np.abs(np.subtract.outer(*2 * [np.arange(len(mean))]))
    return mean, np.linalg.inv(
        scatter + PRIOR_VECTORS * variance * PRIOR_CORRELATION**lags
    )


def complete_vectors(df: DataFrame, by: str) -> DataFrame:
    """Add `completed`, a copy of the `vector` array with its nulls imputed.

    `by` must be a low-cardinality integer column, and every vector must have a non-null entry.
    `df` is scanned twice, and only one matrix per partition and group is shuffled.
    """
    moments = (
        df.select(by, "vector")
        .mapInArrow(_moments, "group long, moments array<double>")
        .groupBy("group")
        .agg(Summarizer.sum(array_to_vector("moments")))
    )
    totals = collect_bounded(moments, MAX_GROUPS)
    distributions = {
        group: _estimate_distribution(total.toArray()) for group, total in totals
    }
    broadcast_distributions = df.sparkSession.sparkContext.broadcast(distributions)

    @arrow_udf("array<double>")
    def impute(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        for group, vector in zip(groups.to_pylist(), matrix):
            mean, precision = broadcast_distributions.value[group]
            missing = np.isnan(vector)
            weighted_residuals = precision[missing] @ np.where(
                missing, 0, vector - mean
            )
            vector[missing] = mean[missing] - np.linalg.solve(
                precision[np.ix_(missing, missing)], weighted_residuals
            )
        return to_vectors(matrix)

    return df.withColumn("completed", impute(by, "vector"))
