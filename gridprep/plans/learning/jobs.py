"""Jobs that cluster days and sites for faster model runs and impute missing inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gridprep.model import REGION_YEAR_HOUR, SITE_KEYS, profiles
from gridprep.model.price_model import (
    fit_price_model,
    predict_prices,
    with_grid_features,
)
from gridprep.plans.outputs import open_store
from gridprep.sources.opening import open_package
from gridprep.workspace import materialize


def similar_profiles(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find sites with the most similar hourly profiles, as imputation donors or near-duplicates."""
    return profiles.similar_profiles(
        open_package(spark, folder).daily("capfactorvre"), k
    )


def representative_days(
    spark: SparkSession, folder: str, output: str | None = None, k: int = 8
) -> DataFrame:
    """Fit and write representative daily load shapes, and assign each region's days to them."""
    days, shapes = profiles.representative_days(
        open_package(spark, folder).daily("baseload"), k
    )
    store = open_store(spark, output, "days")
    store.replace("shapes", shapes)
    store.commit()
    return days


def resource_classes(
    spark: SparkSession, folder: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Group each technology's sites into quality classes and write the class boundaries."""
    factors = open_package(spark, folder).clean("capfactorvre")
    sites, classes = profiles.resource_classes(factors, k)
    store = open_store(spark, output, "classes")
    store.replace("boundaries", classes)
    store.commit()
    return sites


def price_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    last_training_hour: int = 120,
) -> DataFrame:
    """Train a price model through `last_training_hour`, save it, and predict the held-out hours."""
    package = open_package(spark, folder)
    store = open_store(spark, output, "price-model")
    hourly = map(package.daily, ("baseelecprice", "baseload", "capfactorvre"))
    days = materialize(with_grid_features(*hourly, package.clean("supplycurve")))
    is_training = col("hour") <= last_training_hour
    model = store.replace("model", fit_price_model(days, is_training))
    store.commit()
    held_out = predict_prices(model, days).filter(isnotnull("price_wt") & ~is_training)
    return held_out.selectExpr(
        *REGION_YEAR_HOUR, "price_wt AS actual", "baseline", "predicted"
    )


def impute_capacity_factors(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    holdout_one_in: int = 20,
) -> DataFrame:
    """Impute missing values in wind and solar profiles, and evaluate on held-out values.

    Returns every missing or held-out hour with its `estimate`, the site mean as a `baseline`, and
    the `actual` factor if it was held out. The written profiles keep the original held-out values.
    """
    factors = open_package(spark, folder).daily("capfactorvre")
    estimates = profiles.estimate_factors(factors, holdout_one_in)
    store = open_store(spark, output, "profiles")
    store.replace("profiles", profiles.completed_profiles(estimates))
    store.commit()
    return estimates.filter("NOT visible").select(
        *SITE_KEYS, "hour", "actual", "baseline", "estimate"
    )
