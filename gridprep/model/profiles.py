"""Hourly profile analysis: similarity search, clustering, resource classes and imputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrays_zip,
    col,
    inline,
    nvl,
    when,
    zip_with,
)

from gridprep.functions.arrays import typed_literal, euclidean_distance, known_mean
from gridprep.model import HOURS, SITE_KEYS
from gridprep.model.renewables import mean_factors, mask_invalid_factors
from gridprep.operators.days import filter_complete_days, hourly_array, hourly_vectors
from gridprep.operators.learning.breaks import classify, natural_breaks
from gridprep.operators.learning.completion import complete_vectors
from gridprep.operators.learning.kmeans import kmeans
from gridprep.operators.learning.neighbours import LEAF_POINTS, nearest_neighbours
from gridprep.workspace import materialize


def similar_profiles(
    factor_days: DataFrame,
    k: int = 5,
    hours: range = HOURS,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Find each site's `k` nearest neighbours by hourly profile within the same technology.

    Missing hours are imputed with the site's mean. The search is approximate and continues until
    recall reaches 95 percent on a sample from each technology.
    """
    means = array_repeat(known_mean("vector"), len(hours))
    sites = (
        hourly_vectors(factor_days, SITE_KEYS, "capfactorvre", hours)
        .filter("array_max(vector) IS NOT NULL")
        .withColumn("vector", zip_with("vector", means, nvl))
    )
    neighbours = nearest_neighbours(
        sites, "tech", ["region", "step"], k, leaf_points=leaf_points
    )
    return neighbours.select(
        *SITE_KEYS, "position", "other_region", "other_step", "distance"
    )


def representative_days(
    base_days: DataFrame, k: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Cluster the regions' 24-hour load profiles with k-means, normalized by daily peak.

    Returns the days with their `cluster`, its `weight` and their `distance` from its centroid,
    and the clusters with their centroid as `shape`. Days that are incomplete, contain a negative
    load or are all zero are excluded.
    """
    days = (
        filter_complete_days(base_days, "load")
        .withColumn("peak_load", array_max("load"))
        .filter("array_min(load) >= 0 AND peak_load > 0")
        .withColumns(
            {"day": col("day") + 1, "vector": hourly_array("load[{hour}] / peak_load")}
        )
    )
    assignments, clusters = kmeans(days.drop("load"), k)
    distance = euclidean_distance("vector", "mean").alias("distance")
    clustered_days = assignments.join(clusters, "cluster").select(
        "region", "day", "peak_load", "cluster", "weight", distance
    )
    return clustered_days, clusters.withColumnRenamed("mean", "shape")


def resource_classes(
    capfactorvre: DataFrame, k: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Bin each technology's sites into `k` classes by mean capacity factor using natural breaks.

    Returns the sites with their `grade` (1 is best) and `class_factor`, and the class bounds.
    """
    sites = materialize(mean_factors(capfactorvre))
    classes = natural_breaks(sites, "tech", "mean_factor", k)
    classified = classify(sites, classes, "tech", "mean_factor").selectExpr(
        *SITE_KEYS, "mean_factor", "grade", "mean AS class_factor"
    )
    return classified, classes.withColumnsRenamed(
        {"mean": "class_factor", "n_values": "n_sites"}
    )


def estimate_factors(
    factor_days: DataFrame, holdout_modulus: int | None = None, hours: range = HOURS
) -> DataFrame:
    """Compute an hourly `estimate` for every site from other sites of the same technology.

    Capacity factors outside [0, 1] are treated as missing. `actual` is the observed factor and
    `baseline` is the mean of the site's `visible` factors. For validation, set `holdout_modulus`
    to hold out the hours where region + step + hour is divisible by it. Held-out hours affect
    neither the estimates nor the baseline.
    """
    sites = hourly_vectors(
        mask_invalid_factors(factor_days), SITE_KEYS, "capfactorvre", hours
    )
    all_hours = typed_literal(list(hours), "array<long>")

    def mask_holdout(factor: Column, hour: Column) -> Column:
        if holdout_modulus is None:
            return factor
        split_key = (
            col("region") % holdout_modulus + col("step") % holdout_modulus + hour
        )
        return when(split_key % holdout_modulus != 0, factor)

    training = materialize(
        sites.withColumnRenamed("vector", "actual")
        .withColumn("vector", zip_with("actual", all_hours, mask_holdout))
        .withColumn("baseline", known_mean("vector"))
    ).dropna(subset="baseline")
    imputed = materialize(complete_vectors(training, "tech")).withColumn(
        "hour", all_hours
    )
    hourly_values = inline(arrays_zip("hour", "actual", "vector", "completed"))
    return imputed.select(*SITE_KEYS, "baseline", hourly_values).selectExpr(
        *SITE_KEYS,
        "hour",
        "actual",
        "vector IS NOT NULL AS visible",
        "baseline",
        "least(greatest(completed, 0D), 1D) AS estimate",
    )


def completed_profiles(estimates: DataFrame) -> DataFrame:
    """Impute missing capacity factors from `estimate_factors` and flag them as `estimated`."""
    return estimates.selectExpr(
        *SITE_KEYS,
        "hour",
        "coalesce(actual, estimate) AS capfactorvre",
        "actual IS NULL AS estimated",
    )
