"""Regression of hourly prices on load and renewable output.

A separate linear model is fitted for each region and year, using relative load, wind and solar
output, and time of day. The fit downweights price spikes, which the features do not explain.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, cos, median, sin, try_divide

from gridprep.functions.clock import HOURS_PER_DAY, hour_of_day
from gridprep.model import REGION_YEAR, REGION_YEAR_DAY
from gridprep.model.renewables import fleet_factor_days, mask_invalid_factors
from gridprep.operators.days import unpack_non_null_hours, pack_days, unpack_days
from gridprep.operators.learning.regression import fit_per_group, prediction

DAILY_HARMONICS = (1, 2, 3)
FEATURES = (
    "load_excess",
    "load_excess_squared",
    "fleet_factor",
    *(f"{func}_{harmonic}" for harmonic in DAILY_HARMONICS for func in ("sin", "cos")),
)
# The features and ridge penalty were tuned by training on hours 1-96 and validating on 97-120.
RIDGE_PENALTY = 0.005
# Loads outside these multiples of the regional median are assumed erroneous and treated as missing.
PLAUSIBLE_LOAD_RANGE = (0.25, 3.0)


def with_grid_features(
    days: DataFrame,
    base_days: DataFrame,
    factor_days: DataFrame,
    supplycurve: DataFrame,
) -> DataFrame:
    """Add `load_excess` and `fleet_factor` array columns to rows keyed by (region, year, day).

    `load_excess` is relative to the region's median load. Both features are null where data is
    missing, and neither depends on price.
    """
    relative_load = try_divide(
        "load", median("load").over(Window.partitionBy("region"))
    )
    valid_load = (
        unpack_non_null_hours(base_days.repartition("region"), "load")
        .withColumn("relative", relative_load)
        .filter(col("relative").between(*PLAUSIBLE_LOAD_RANGE))
        .withColumn("load_excess", col("relative") - 1)
    )
    load_excess = pack_days(valid_load, ["region"], "load_excess")
    fleet_factors = fleet_factor_days(mask_invalid_factors(factor_days), supplycurve)
    return days.join(fleet_factors, REGION_YEAR_DAY, "left").join(
        load_excess, ["region", "day"], "left"
    )


def _hours_with_features(days: DataFrame) -> DataFrame:
    array_cols = [name for name, dtype in days.dtypes if dtype.startswith("array")]
    angle = hour_of_day(col("hour")) * (2 * math.pi / HOURS_PER_DAY)
    # Scale these terms down so the ridge penalty favours load and output when they are collinear.
    fourier_terms = {
        f"{func.__name__}_{harmonic}": func(harmonic * angle) / 10
        for harmonic in DAILY_HARMONICS
        for func in (sin, cos)
    }
    derived_features = {"load_excess_squared": col("load_excess") ** 2, **fourier_terms}
    return unpack_days(days, *array_cols).withColumns(derived_features)


def fit_price_model(
    price_days: DataFrame, is_training: Column | None = None
) -> DataFrame:
    """Fit the price model and return one row of coefficients per region and year.

    `price_days` must include the columns added by `with_grid_features`. `is_training` selects the
    training hours; by default, all hours with a price are used.
    """
    # Shuffle the packed daily rows before unpacking them and deriving features.
    hours = _hours_with_features(price_days.repartition(*REGION_YEAR)).dropna(
        subset="price_wt"
    )
    training = hours if is_training is None else hours.filter(is_training)
    fitted = fit_per_group(training, REGION_YEAR, FEATURES, "price_wt", RIDGE_PENALTY)
    return fitted.withColumnRenamed("target_mean", "baseline")


def predict_prices(model: DataFrame, days: DataFrame) -> DataFrame:
    """Return the `predicted` price and a `baseline` for every hour in `days`.

    `days` must include the columns added by `with_grid_features`. The baseline is the mean
    training price. Region-year pairs not seen in training are dropped.
    """
    hours = _hours_with_features(days.repartition(*REGION_YEAR))
    passthrough_cols = [name for name in hours.columns if name not in FEATURES]
    predicted = prediction(FEATURES).alias("predicted")
    return hours.join(model, REGION_YEAR).select(
        *passthrough_cols, "baseline", predicted
    )
