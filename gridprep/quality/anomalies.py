"""Anomaly detection for well-formed but implausible values. Inputs are cleaned resources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    median,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gridprep.functions.numbers import fingerprint
from gridprep.model import SITE_KEYS
from gridprep.operators.axes import stack
from gridprep.operators.series import hourly_runs, interpolate
from gridprep.operators.skew import salt_by, with_group_aggregates
from gridprep.workspace import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
NORMAL_CONSISTENCY = 0.6745
HOURS_PER_TASK = 1 << 19


def find_load_outliers(baseload: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find hours whose absolute modified z-score (Iglewicz and Hoaglin, 1993) exceeds `threshold`.

    Medians are exact and computed per region, so each window holds at most one horizon of hours.
    Regions with a median absolute deviation of zero have an undefined score and produce no rows.
    """
    region_window = Window.partitionBy("region")
    deviation = col("load") - col("median_load")
    median_abs_deviation = median(F.abs(deviation)).over(region_window)
    return (
        baseload.withColumn("median_load", median("load").over(region_window))
        .withColumn(
            "score", try_divide(NORMAL_CONSISTENCY * deviation, median_abs_deviation)
        )
        .filter(F.abs("score") > threshold)
    )


def find_stuck_readings(baseload: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find consecutive hours with identical load, which suggest a stuck meter or pasted value."""
    runs_df = hourly_runs(baseload, ["region", "load"], min_hours)
    return runs_df.select("region", "start_hour", "end_hour", "n_hours", "load")


def repair_load(
    baseload: DataFrame, hours: range, hours_per_task: int = HOURS_PER_TASK
) -> DataFrame:
    """Return complete load series, interpolating anomalous and missing hours from valid readings.

    `repair` holds the reason a value was replaced: 'missing', 'negative', 'outlier' or 'stuck'
    (repeating the previous reading). `reported` holds the original value. Regions with no valid
    readings produce no rows.

    Spark would size tasks by shuffle size, but hourly rows are much larger in memory. The partition
    count is therefore set explicitly to give each task about `hours_per_task` rows.
    """
    keys = ["region", "hour"]
    in_range_df = materialize(baseload.filter(col("hour").between(hours[0], hours[-1])))
    n_hours = in_range_df.select("region").distinct().count() * len(hours)
    n_partitions = max(
        baseload.sparkSession.sparkContext.defaultParallelism, n_hours // hours_per_task
    )
    reported_df = in_range_df.repartition(n_partitions, "region")
    stuck_hours = explode(sequence(col("start_hour") + 1, "end_hour")).alias("hour")
    combined_df = stack(
        [
            reported_df,
            find_load_outliers(reported_df).select(*keys, "score"),
            find_stuck_readings(reported_df).select("region", stuck_hours, "n_hours"),
        ]
    )
    repair_reason = (
        when(F.max("load") < 0, "negative")
        .when(count("score") > 0, "outlier")
        .when(count("n_hours") > 0, "stuck")
    )
    classified_df = materialize(
        combined_df.repartition(n_partitions, "region")
        .groupBy(*keys)
        .agg(F.max("load").alias("load"), repair_reason.alias("repair"))
    )
    valid_df = classified_df.filter("repair IS NULL").repartition(
        n_partitions, "region"
    )
    return (
        interpolate(valid_df, ["region"], "hour", "load", hours)
        .repartition(n_partitions, *keys)
        .join(
            classified_df.withColumnRenamed("load", "reported").repartition(
                n_partitions, *keys
            ),
            keys,
            "left",
        )
        .selectExpr(
            *keys,
            "load",
            "reported",
            "if(reported IS NULL, 'missing', repair) AS repair",
        )
    )


def find_duplicate_profiles(capfactorvre: DataFrame) -> DataFrame:
    """Return sites with identical hourly profiles, each with its group's minimum site key.

    Profiles are compared by a 128-bit hash to avoid pairwise comparisons.
    """
    profiles_df = materialize(
        capfactorvre.groupBy(*SITE_KEYS).agg(
            fingerprint("hour", "capfactorvre").alias("profile"),
            count("*").alias("n_hours"),
        )
    )
    grouped_df = with_group_aggregates(
        profiles_df,
        ["profile", "n_hours"],
        salt_by(xxhash64(*SITE_KEYS)),
        F.min(struct(*SITE_KEYS)).alias("first"),
        count("*").alias("n_copies"),
    )
    return grouped_df.filter("n_copies > 1").selectExpr(
        *SITE_KEYS,
        *(f"first.{key} AS first_{key}" for key in SITE_KEYS),
        "n_copies",
        "n_hours",
    )
