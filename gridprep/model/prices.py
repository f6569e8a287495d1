"""Electricity price metrics for load, renewables and storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, sort_array, try_divide, when

from gridprep.functions.arrays import array_sum
from gridprep.functions.clock import HOURS_PER_DAY
from gridprep.model import REGION_YEAR, REGION_YEAR_DAY
from gridprep.operators.axes import repeat_along
from gridprep.operators.days import (
    filter_complete_days,
    unpack_non_null_hours,
    unpack_days,
)


def weighted_price(price_days: DataFrame, load_days: DataFrame) -> DataFrame:
    """Compute the load-weighted mean price per region and year over hours with a price and load."""
    weighted_mean = try_divide(F.sum(col("price_wt") * col("load")), F.sum("load"))
    return (
        unpack_non_null_hours(
            price_days.join(load_days, REGION_YEAR_DAY), "price_wt", "load"
        )
        .groupBy(*REGION_YEAR)
        .agg(weighted_mean.alias("price"), count("*").alias("n_hours"))
    )


def price_residuals(
    price_days: DataFrame, test_days: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile hourly base and test prices as 'match', 'differs', 'base_only' or 'test_only'."""
    status = (
        when(isnull("dual"), "base_only")
        .when(isnull("price_wt"), "test_only")
        .when(F.abs("residual") <= tolerance, "match")
        .otherwise("differs")
    )
    return (
        unpack_days(
            price_days.join(test_days, REGION_YEAR_DAY, "full"), "price_wt", "dual"
        )
        .dropna("all", subset=["price_wt", "dual"])
        .withColumn("residual", col("dual") - col("price_wt"))
        .withColumn("status", status)
    )


def capture_price(generation_days: DataFrame, price_days: DataFrame) -> DataFrame:
    """Compute each technology's generation-weighted price and its ratio to the unweighted mean."""
    energy = F.sum("generation")
    revenue = F.sum(col("generation") * col("price_wt"))
    return (
        unpack_non_null_hours(
            generation_days.join(price_days, REGION_YEAR_DAY), "generation", "price_wt"
        )
        .groupBy("region", "tech", "year")
        .agg(
            count("*").alias("n_hours"),
            energy.alias("energy"),
            avg("price_wt").alias("mean_price"),
            when(energy > 0, revenue / energy).alias("captured"),
        )
        .withColumn("value_factor", try_divide("captured", "mean_price"))
    )


def storage_spread(
    price_days: DataFrame, batteryefficiency: DataFrame, hourstobuy: DataFrame
) -> DataFrame:
    """Compute the per-unit arbitrage spread between each day's lowest- and highest-priced hours.

    Includes only complete days and storage technologies that can charge and discharge in one day.
    """
    storage = (
        batteryefficiency.filter("batteryefficiency > 0 AND batteryefficiency <= 1")
        .join(
            hourstobuy.filter(f"hourstobuy > 0 AND hourstobuy <= {HOURS_PER_DAY // 2}"),
            "tech",
        )
        .selectExpr("tech", "batteryefficiency", "int(ceil(hourstobuy)) AS n_hours")
    )
    days = filter_complete_days(price_days, "price_wt").withColumn(
        "prices", sort_array("price_wt")
    )
    n_hours = col("n_hours")
    buy_price = array_sum(F.slice("prices", 1, n_hours)) / n_hours
    sell_price = array_sum(F.slice("prices", -n_hours, n_hours)) / n_hours
    return (
        repeat_along(days, storage)
        .withColumn("spread", col("batteryefficiency") * sell_price - buy_price)
        .groupBy(*REGION_YEAR, "tech")
        .agg(
            count("*").alias("n_days"),
            avg("spread").alias("mean_spread"),
            F.max("spread").alias("best_spread"),
        )
    )
