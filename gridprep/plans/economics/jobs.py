"""Capacity cost and electricity price jobs."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.model import HORIZON, SITE_KEYS, costs, prices
from gridprep.model.renewables import generation_days, mean_factors
from gridprep.operators.series import interpolate
from gridprep.plans.demand.inputs import load_days
from gridprep.quality.profiling import approx_quantiles
from gridprep.sources.opening import open_package


def build_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List the supply steps that may be built, with their capital and fixed costs."""
    clean = open_package(spark, folder).clean
    return costs.build_candidates(
        clean("capcost"), clean("sw_builds"), clean("fomcost")
    )


def retire_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List the capacity eligible for retirement and its avoidable fixed cost."""
    clean = open_package(spark, folder).clean
    return costs.retire_candidates(
        clean("supplycurve"), clean("sw_retires"), clean("fomcost")
    )


def learning_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Project capital costs along an experience curve as each technology's capacity grows."""
    clean = open_package(spark, folder).clean
    return costs.learning_cost(
        clean("capcostinitial"),
        clean("supplycurve"),
        clean("learningrate"),
        clean("supplycurvelearning"),
    )


def fit_learning_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the learning rate implied by capital costs and return it alongside the declared rate."""
    clean = open_package(spark, folder).clean
    return costs.fit_learning_rates(
        clean("capcost"),
        clean("capcostinitial"),
        clean("supplycurve"),
        clean("learningrate"),
    )


def interpolate_capcost(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate capital costs from the available years to every year of the horizon."""
    capcost = open_package(spark, folder).clean("capcost")
    return interpolate(capcost, SITE_KEYS, "year", "capcost", HORIZON)


def levelized_cost_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Build a supply curve per year by ranking all wind and solar sites by levelized cost."""
    clean = open_package(spark, folder).clean
    factors = mean_factors(clean("capfactorvre"))
    return costs.levelized_cost_curve(
        factors, clean("supplycurve"), clean("capcost"), clean("fomcost")
    )


def weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the load-weighted mean electricity price of each region and year."""
    package = open_package(spark, folder)
    return prices.weighted_price(package.daily("baseelecprice"), load_days(package))


def price_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the two hourly price tables by key."""
    daily = open_package(spark, folder).daily
    return prices.price_residuals(daily("baseelecprice"), daily("testprices"))


def capture_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the generation-weighted price of wind and solar, relative to the unweighted mean."""
    package = open_package(spark, folder)
    generation = generation_days(
        package.daily("capfactorvre"), package.clean("supplycurve")
    )
    return prices.capture_price(generation, package.daily("baseelecprice"))


def storage_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Screen for storage arbitrage using the daily high-low price spread, net of losses."""
    package = open_package(spark, folder)
    return prices.storage_spread(
        package.daily("baseelecprice"),
        package.clean("batteryefficiency"),
        package.clean("hourstobuy"),
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly quantiles of raw hourly prices, within 0.1 percentage points of rank."""
    hourly = open_package(spark, folder).raw("baseelecprice")
    return approx_quantiles(hourly, ["year"], "price_wt").selectExpr(
        "year", "percentile", "n_values AS n_prices", "value AS price"
    )
