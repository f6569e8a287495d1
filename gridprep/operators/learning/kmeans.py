"""k-means with many restarts in only a few passes over the data.

Each partition is reduced to a small weighted coreset (Guha et al., 2003). The restarts run on the
bounded combined coreset, and Lloyd's iterations over all points then refine the best result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, lit

from gridprep.operators.axes import collect_bounded, literal_dataframe
from gridprep.operators.learning.vectors import squared_distances, to_matrix, to_vectors
from gridprep.workspace import materialize

CORESET_POINTS = 8192
POINTS_PER_CLUSTER = 16
RESTARTS = 20
RESTART_ITERATIONS = 50
CORESET_ITERATIONS = 2
_CORESET_SCHEMA = "vector array<double>, weight double"


def _weighted_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_iterations: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run weighted k-means seeded by k-means++; return the squared error, centroids and weights."""
    centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
    min_sq_dists = ((points - centroids[0]) ** 2).sum(axis=1)
    while len(centroids) < k and min_sq_dists.any():
        new_centroid = points[
            rng.choice(len(points), p=min_sq_dists * weights / (min_sq_dists @ weights))
        ]
        centroids = np.vstack([centroids, new_centroid])
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - new_centroid) ** 2).sum(axis=1)
        )

    for _ in range(max_iterations):
        distances = squared_distances(points, centroids)
        assignments = distances.argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        previous = centroids
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous, centroids):
            break
    return distances.min(axis=1) @ weights, centroids, member_weights.sum(axis=1)


def _build_coreset(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally reduce a partition's batches to at most `size` weighted points."""
    coreset, rng = [], np.random.default_rng(0)
    for batch in batches:
        combined = pa.Table.from_batches([*coreset, batch])
        points = to_matrix(combined["vector"])
        weights = combined["weight"].to_numpy()
        order = np.lexsort(points.T)
        _, centroids, cluster_weights = _weighted_kmeans(
            points[order], weights[order], size, CORESET_ITERATIONS, rng
        )
        coreset = [
            pa.record_batch(
                [to_vectors(centroids), cluster_weights], schema=batch.schema
            )
        ]
    yield from coreset


def _initial_centroids(
    points: DataFrame, k: int, seed: int, summary_points: int
) -> np.ndarray | None:
    size = POINTS_PER_CLUSTER * k
    limit = max(summary_points, 4 * size)
    coreset = points.select("vector", lit(1.0).alias("weight"))
    while True:
        coreset = materialize(
            coreset.mapInArrow(partial(_build_coreset, size), _CORESET_SCHEMA)
        )
        n_points = coreset.count()
        if n_points <= limit:
            break
        coreset = coreset.repartition(n_points // limit + 1)
    if not n_points:
        return None
    vectors, weights = map(np.array, zip(*sorted(collect_bounded(coreset, limit))))
    rng = np.random.default_rng(seed)
    runs = [
        _weighted_kmeans(vectors, weights, k, RESTART_ITERATIONS, rng)
        for _ in range(RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @arrow_udf("long")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array(
            squared_distances(to_matrix(vectors), centroids).argmin(axis=1) + 1
        )

    return assign_cluster("vector")


def kmeans(
    points: DataFrame,
    k: int,
    seed: int = 0,
    min_stable_fraction: float = 0.99,
    summary_points: int = CORESET_POINTS,
) -> tuple[DataFrame, DataFrame]:
    """Group the arrays in `vector` into at most `k` clusters.

    Returns the points with their 1-based `cluster`, and each cluster's `weight` and `mean`.
    Iterates until at least `min_stable_fraction` of the points are nearest to their own centroid.
    """
    spark = points.sparkSession
    schema = "cluster long, weight long, mean array<double>"
    points = materialize(points)
    centroids = _initial_centroids(points, k, seed, summary_points)
    if centroids is None:
        return points.selectExpr("*", "1L AS cluster").limit(0), literal_dataframe(
            spark, [], schema
        )

    mean_vector = expr(
        f"array({', '.join(f'avg(vector[{i}])' for i in range(centroids.shape[1]))})"
    )
    while True:
        assigned = points.withColumn("cluster", _nearest_centroid(centroids))
        clusters = collect_bounded(
            assigned.groupBy("cluster").agg(count("*"), mean_vector), k
        )
        centroids = centroids.copy()
        for cluster, _, centroid in clusters:
            centroids[cluster - 1] = centroid
        n_stable = assigned.filter(
            col("cluster") == _nearest_centroid(centroids)
        ).count()
        if n_stable >= min_stable_fraction * sum(weight for _, weight, _ in clusters):
            return assigned, literal_dataframe(spark, clusters, schema)
