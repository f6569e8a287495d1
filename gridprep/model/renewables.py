"""Hourly output of wind and solar sites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_distinct, expr, isnotnull

from gridprep.functions.numbers import deterministic_mean, weighted_mean_sql
from gridprep.model import REGION_YEAR, SITE_KEYS
from gridprep.operators.days import hourly_array, unpack_non_null_hours
from gridprep.operators.series import hourly_runs
from gridprep.operators.skew import salt_by, salted_join
from gridprep.workspace import materialize

SMALL_FLEET_MAX_SITES = 64


def _fleet_totals(
    factor_days: DataFrame,
    supplycurve: DataFrame,
    group_keys: Sequence[str],
    agg_expr: Column,
) -> DataFrame:
    """Join capacity factors to capacity by site, then aggregate by `group_keys`, year and day.

    The join fans each day out to every year, so it is co-located with the aggregation. A small
    fleet is aggregated in one task, with no shuffle after the join. A large fleet is distributed
    across tasks by step range, and only its partial aggregates are shuffled.
    """
    n_sites = count_distinct(*SITE_KEYS).alias("_n_sites")
    large_fleets = materialize(
        supplycurve.groupBy(*group_keys)
        .agg(n_sites)
        .filter(col("_n_sites") > SMALL_FLEET_MAX_SITES)
    )

    def filter_by_fleet_size(df: DataFrame, is_large: bool) -> DataFrame:
        flagged = salted_join(
            df, large_fleets, group_keys, salt_by("step", SMALL_FLEET_MAX_SITES), "left"
        )
        filtered = flagged.filter(isnotnull("_n_sites") == is_large).drop("_n_sites")
        return filtered.withColumn("_run", expr(f"step div {SMALL_FLEET_MAX_SITES}"))

    def aggregate_fleets(is_large: bool) -> DataFrame:
        partition_keys = ["region", "tech", "_run"] if is_large else list(group_keys)
        days, curve = (
            filter_by_fleet_size(df, is_large).repartition(*partition_keys)
            for df in (factor_days, supplycurve)
        )
        key_aliases = {key: f"_{key}" for key in SITE_KEYS if key not in partition_keys}
        # Match the remaining keys with range predicates so they do not affect join partitioning.
        same_site = " AND ".join(
            f"{key} >= {alias} AND {key} <= {alias}"
            for key, alias in key_aliases.items()
        )
        joined = days.join(
            curve.withColumnsRenamed(key_aliases), partition_keys
        ).filter(same_site or "true")
        return joined.groupBy(*group_keys, "year", "day").agg(agg_expr)

    return aggregate_fleets(False).union(aggregate_fleets(True))


def generation_days(
    factor_days: DataFrame,
    supplycurve: DataFrame,
    group_keys: Sequence[str] = ("region", "tech"),
) -> DataFrame:
    """Compute hourly `generation` per `group_keys` and year, packed into daily arrays.

    Generation is the sum of capacity times capacity factor. An hour is null if no site has both.
    """
    generation = hourly_array("sum(supplycurve * capfactorvre[{hour}])").alias(
        "generation"
    )
    return _fleet_totals(factor_days, supplycurve, group_keys, generation)


def vre_generation(factor_days: DataFrame, supplycurve: DataFrame) -> DataFrame:
    """Compute wind and solar `generation` per region, technology, year and hour."""
    return unpack_non_null_hours(
        generation_days(factor_days, supplycurve), "generation"
    )


def fleet_factor_days(factor_days: DataFrame, supplycurve: DataFrame) -> DataFrame:
    """Compute each region's capacity-weighted mean factor as daily `fleet_factor` arrays."""
    factor = hourly_array(weighted_mean_sql("capfactorvre[{hour}]", "supplycurve"))
    installed_capacity = supplycurve.filter("supplycurve > 0")
    return _fleet_totals(
        factor_days, installed_capacity, ["region"], factor.alias("fleet_factor")
    )


def renewable_droughts(
    factor_days: DataFrame,
    supplycurve: DataFrame,
    threshold: float = 0.1,
    min_hours: int = 12,
) -> DataFrame:
    """Find runs of at least `min_hours` hours with a region's `fleet_factor` below `threshold`."""
    hours = unpack_non_null_hours(
        fleet_factor_days(factor_days, supplycurve), "fleet_factor"
    )
    low_output = hours.filter(col("fleet_factor") < threshold)
    return hourly_runs(
        low_output, REGION_YEAR, min_hours, avg("fleet_factor").alias("mean_factor")
    )


def mean_factors(capfactorvre: DataFrame) -> DataFrame:
    """Compute each site's `mean_factor` over its available hours.

    The mean is deterministic, so identical profiles produce identical results.
    """
    return capfactorvre.groupBy(*SITE_KEYS).agg(
        deterministic_mean(col("capfactorvre")).alias("mean_factor")
    )


def mask_invalid_factors(factor_days: DataFrame) -> DataFrame:
    """Replace capacity factors outside [0, 1] with null."""
    masked_factors = hourly_array(
        "if(capfactorvre[{hour}] BETWEEN 0 AND 1, capfactorvre[{hour}], NULL)"
    )
    return factor_days.withColumn("capfactorvre", masked_factors)
