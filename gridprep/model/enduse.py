"""Hourly load by end use, using iterative proportional fitting (Deming and Stephan, 1940)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, get, isnan, posexplode

from gridprep.functions.arrays import typed_literal
from gridprep.operators.axes import collect_bounded
from gridprep.operators.days import hourly_vectors
from gridprep.operators.learning.vectors import to_matrix, to_vectors

# Small enough for a batch to stay in the CPU cache across iterations.
REGIONS_PER_BATCH = 32


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _fit(
    loads: np.ndarray,
    shapes: np.ndarray,
    shares: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, bool]:
    """Scale `shapes` (end use by hour) to each row of `loads`, where 0 marks a missing hour.

    Returns the fitted values and whether all rows converged.
    """
    fitted = (loads > 0)[:, None, :] * shapes
    active_shares = shares * fitted.any(axis=2)
    targets = (
        active_shares
        * _safe_divide(loads.sum(axis=1), active_shares.sum(axis=1))[:, None]
    )
    unconverged = np.arange(len(loads))
    for _ in range(max_passes):
        cells = fitted[unconverged]
        target = targets[unconverged]
        cells *= _safe_divide(target, cells.sum(axis=2))[:, :, None]
        cells *= _safe_divide(loads[unconverged], cells.sum(axis=1))[:, None, :]
        fitted[unconverged] = cells
        unconverged = unconverged[
            (np.abs(cells.sum(axis=2) - target) > tolerance * target).any(axis=1)
        ]
        if not len(unconverged):
            break
    return fitted, not len(unconverged)


def balance_enduse_load(
    base_days: DataFrame,
    base_shares: DataFrame,
    shapes: DataFrame,
    tolerance: float = 1e-9,
    max_passes: int = 200,
    strict: bool = True,
) -> DataFrame:
    """Disaggregate each region's hourly load by end use, matching hourly totals and annual shares.

    Only positive loads and shares are used. Each region is one hourly vector and all regions share
    the same shapes, so the fit runs within a task with no shuffle between iterations. If a region
    does not converge to `tolerance` within `max_passes`, the query fails. With `strict=False`, the
    last iteration is returned instead, which matches only the hourly totals.
    """
    valid_shapes = shapes.filter("share > 0").join(
        base_shares.filter("base_year_share > 0"), "enduse_cat"
    )
    cells = sorted(
        collect_bounded(
            valid_shapes.select("enduse_cat", "hour", "share", "base_year_share")
        )
    )
    hour_index = {
        hour: i for i, hour in enumerate(sorted({cell.hour for cell in cells}))
    }
    enduse_index = {
        enduse: i
        for i, enduse in enumerate(sorted({cell.enduse_cat for cell in cells}))
    }
    shape_matrix = np.zeros((len(enduse_index), len(hour_index)))
    shares = np.zeros(len(enduse_index))
    for cell in cells:
        shape_matrix[enduse_index[cell.enduse_cat], hour_index[cell.hour]] = cell.share
        shares[enduse_index[cell.enduse_cat]] = cell.base_year_share

    def fit_batch(loads: np.ndarray) -> np.ndarray:
        clipped_loads = np.where(loads > 0, loads, 0)
        fitted, converged = _fit(
            clipped_loads, shape_matrix, shares, tolerance, max_passes
        )
        if strict and not converged:
            raise ArithmeticError(
                f"some end uses are out of balance after {max_passes} passes"
            )
        return np.where((loads > 0)[:, None, :], fitted, np.nan)[:, shape_matrix > 0]

    @arrow_udf("array<double>")
    def disaggregate(vectors: pa.Array) -> pa.Array:
        batches = np.array_split(
            to_matrix(vectors), math.ceil(len(vectors) / REGIONS_PER_BATCH)
        )
        return to_vectors(np.vstack([fit_batch(loads) for loads in batches]))

    region_loads = hourly_vectors(base_days, ["region"], "load", list(hour_index))
    hour = get(typed_literal([cell.hour for cell in cells], "array<long>"), "cell")
    enduse = get(
        typed_literal([cell.enduse_cat for cell in cells], "array<string>"), "cell"
    )
    return (
        region_loads.select(
            "region", posexplode(disaggregate("vector")).alias("cell", "load")
        )
        .filter(~isnan("load"))
        .select("region", hour.alias("hour"), enduse.alias("enduse_cat"), "load")
    )
