"""Time series operations.

Inputs have one row per series and time step, so a window partition holds at most one model horizon,
regardless of the number of series or of duplicates in the raw data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)


def hourly_runs(
    df: DataFrame, by: Sequence[str], min_hours: int, *aggregates: Column
) -> DataFrame:
    """Find each group's maximal runs of at least `min_hours` consecutive hours (gaps and islands).

    Returns `start_hour`, `end_hour` (both inclusive), `n_hours` and the `aggregates` of each run.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("hour"))
    return (
        df.withColumn("_run", col("hour") - (row_number - 1))
        .groupBy(*by, "_run")
        .agg(
            F.min("hour").alias("start_hour"),
            F.max("hour").alias("end_hour"),
            count("*").alias("n_hours"),
            *aggregates,
        )
        .filter(col("n_hours") >= min_hours)
        .drop("_run")
    )


def hourly_change(value: str, by: Sequence[str]) -> Column:
    """Return the hour-over-hour change in `value`; null for the first row and after a gap."""
    window = Window.partitionBy(*by).orderBy("hour")
    is_consecutive = lag("hour").over(window) + 1 == col("hour")
    return when(is_consecutive, col(value) - lag(value).over(window))


def interpolate(
    df: DataFrame, by: Sequence[str], time_col: str, value: str, domain: range
) -> DataFrame:
    """Fill `value` for every series at each point of `domain`, recording the method in `origin`.

    Known points are 'observed', points between them are linearly 'interpolated', and points beyond
    either end are 'extended' from the nearest value. Each known point is exploded into the segment
    up to the next one, which avoids building and joining a full grid of series and points.
    """
    window = Window.partitionBy(*by).orderBy(time_col)
    first = lit(domain[0]).cast("long")
    last = lit(domain[-1]).cast("long")
    known_at = col("_at")
    known = col(value)
    point = col(time_col)
    segments = df.select(
        *by,
        value,
        point.alias("_at"),
        lead(time_col).over(window).alias("_next_at"),
        lead(value).over(window).alias("_next"),
        greatest(first, when(lag(time_col).over(window).isNotNull(), point)).alias(
            "_from"
        ),
    ).withColumn("_to", least(last, col("_next_at") - 1))
    points = segments.filter("_from <= _to").withColumn(
        time_col, explode(sequence("_from", "_to"))
    )

    in_gap = (point > known_at) & col("_next_at").isNotNull()
    start = known_at.cast("double")
    interpolated = known + (col("_next") - known) * (point - start) / (
        col("_next_at") - start
    )
    origin = (
        when(point == known_at, "observed")
        .when(in_gap, "interpolated")
        .otherwise("extended")
    )
    filled = when(in_gap, interpolated).otherwise(known)
    return points.select(*by, time_col, filled.alias(value), origin.alias("origin"))
