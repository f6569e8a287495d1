"""Robust linear regression, fitted per group."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, collect_list, expr, struct

from gridprep.operators.learning.vectors import to_matrix, to_vectors

IRLS_ITERATIONS = 8
GROUPS_PER_BATCH = 256
_COEFFICIENTS_SCHEMA = "intercept double, centres array<double>, slopes array<double>"


def _fit_huber(
    features: np.ndarray, target: np.ndarray, ridge: float
) -> tuple[np.ndarray, ...]:
    """Fit Huber regressions by IRLS and return the intercepts, feature centres and slopes.

    The axes are (group, row, feature). NaN marks a missing feature, or padding in `target`.
    """
    observed = ~np.isnan(features)
    centres = np.nansum(features, axis=1) / np.maximum(observed.sum(axis=1), 1)
    design = np.dstack(
        [np.ones(target.shape), np.where(observed, features - centres[:, None], 0)]
    )
    target_median = np.nanmedian(target, axis=1, keepdims=True)
    centred_target = target - target_median

    abs_residuals = np.abs(centred_target)
    for _ in range(IRLS_ITERATIONS):
        scale = np.maximum(
            np.nanmedian(abs_residuals, axis=1, keepdims=True), np.finfo(float).tiny
        )
        weights = np.nan_to_num(scale / np.maximum(abs_residuals, scale))
        weighted = design.transpose(0, 2, 1) * weights[:, None]
        normal = weighted @ design + ridge * np.eye(design.shape[2])
        solution = np.linalg.solve(
            normal, weighted @ np.nan_to_num(centred_target)[..., None]
        )
        abs_residuals = np.abs(centred_target - (design @ solution)[..., 0])
    return target_median[:, 0] + solution[:, 0, 0], centres, solution[:, 1:, 0]


def fit_per_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    ridge: float = 0.05,
) -> DataFrame:
    """Regress `target` on `features` per group.

    Returns `intercept`, `centres`, `slopes` and `target_mean`. Groups must be small, such as the
    hours of one series. Null features are imputed with their group mean.
    """
    series = df.groupBy(*by).agg(
        avg(target).alias("target_mean"),
        collect_list(struct(target, *features)).alias("rows"),
    )
    passthrough_cols = [*by, "target_mean"]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUPS_PER_BATCH):
                groups = batch.slice(start, GROUPS_PER_BATCH)
                inputs = np.dstack([to_matrix(groups[name]) for name in features])
                intercept, centres, slopes = _fit_huber(
                    inputs, to_matrix(groups[target]), ridge
                )
                yield (
                    groups.select(passthrough_cols)
                    .append_column("intercept", pa.array(intercept))
                    .append_column("centres", to_vectors(centres))
                    .append_column("slopes", to_vectors(slopes))
                )

    columns = (col("rows")[name].alias(name) for name in (target, *features))
    schema = (
        f"{series.select(*passthrough_cols).schema.toDDL()}, {_COEFFICIENTS_SCHEMA}"
    )
    return series.select(*passthrough_cols, *columns).mapInArrow(fit, schema)


def prediction(features: Sequence[str]) -> Column:
    """Return the predicted value from a row's features and its group's `fit_per_group` columns."""
    terms = (
        f"zeroifnull(`{name}` - centres[{i}]) * slopes[{i}]"
        for i, name in enumerate(features)
    )
    return expr(" + ".join(["intercept", *terms]))
