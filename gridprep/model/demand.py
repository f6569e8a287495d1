"""Hourly load projections for the model years, and load shape summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    desc,
    floor,
    lit,
    row_number,
    size,
    try_divide,
    when,
)

from gridprep.functions.arrays import array_sum
from gridprep.functions.clock import hour_of_day
from gridprep.model import REGION_YEAR, REGION_YEAR_DAY, REGION_YEAR_HOUR, SITE_KEYS
from gridprep.operators.axes import repeat_along
from gridprep.operators.days import (
    hourly_array,
    unpack_non_null_hours,
    pack_days,
    unpack_days,
)
from gridprep.operators.skew import salt_by, salted_join
from gridprep.workspace import materialize

STEPS_PER_SALT = 256


def project_load(base_days: DataFrame, loadscalar: DataFrame) -> DataFrame:
    """Scale the base year's `load` to every year in `loadscalar`, packed into one row per day."""
    scaled_load = hourly_array("load[{hour}] * scalar").alias("load")
    return repeat_along(base_days, loadscalar).select(*REGION_YEAR_DAY, scaled_load)


def project_enduse_load(
    base_days: DataFrame, base_shares: DataFrame, growth: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Project load with separate growth per end use, so the daily load shape changes over time.

    Each end use adds its base share of the region's total load, times its growth since the base
    year, distributed over the hours by its load shape. Shares are used as given, without rescaling.
    """
    increment = col("base_year_share") * col("increment_annual") * col("share")
    hourly_growth = (
        growth.join(base_shares, "enduse_cat")
        .join(shapes, "enduse_cat")
        .groupBy("year", "hour")
        .agg(F.sum(increment).alias("growth"))
    )
    growth_days = materialize(pack_days(hourly_growth, ["year"], "growth"))
    total = F.sum(array_sum(array_compact("load"))).over(Window.partitionBy("region"))
    days = repeat_along(
        base_days.withColumn("total", total), growth.select("year").distinct()
    )
    return (
        unpack_days(days.join(growth_days, ["year", "day"], "left"), "load", "growth")
        .filter("load IS NOT NULL")
        .selectExpr(*REGION_YEAR_HOUR, "load + total * zeroifnull(growth) AS load")
    )


def load_duration(load_days: DataFrame, top: int | None = None) -> DataFrame:
    """Build the load duration curve per region and year, ranked by descending load, then by hour.

    `exceedance` is the rank divided by the total number of hours; `top` keeps only the top N hours.
    """
    window = Window.partitionBy(*REGION_YEAR)
    days = load_days.withColumn(
        "n_hours", F.sum(size(array_compact("load"))).over(window)
    )
    position = row_number().over(window.orderBy(desc("load"), "hour"))
    ranked = unpack_non_null_hours(days, "load").withColumn("position", position)
    if top is not None:
        ranked = ranked.filter(col("position") <= top)
    return ranked.select(
        *REGION_YEAR_HOUR,
        "load",
        col("position").cast("long"),
        (col("position") / col("n_hours")).alias("exceedance"),
    )


def coincident_peak(baseload: DataFrame) -> DataFrame:
    """Compare each region's load in the system peak hour with its own peak and the system peak."""
    system_load = baseload.groupBy("hour").agg(F.sum("load").alias("load"))
    peak_hour, peak_load = system_load.orderBy(desc("load"), "hour").first() or (
        None,
        None,
    )
    system_hour = lit(peak_hour).cast("long")
    regional_peaks = baseload.groupBy("region").agg(
        system_hour.alias("system_hour"),
        F.max(when(col("hour") == system_hour, col("load"))).alias("load_at_peak"),
        F.max("load").alias("own_peak"),
    )
    return regional_peaks.withColumns(
        {
            "coincidence": try_divide("load_at_peak", "own_peak"),
            "share": try_divide("load_at_peak", lit(peak_load).cast("double")),
        }
    )


def time_slices(
    base_days: DataFrame, factor_days: DataFrame, slice_hours: int = 4
) -> DataFrame:
    """Average each site's capacity factor and its region's load by time-of-day slice.

    `weighted_factor` is the load-weighted mean, which credits output during high-demand hours.
    """
    salt = salt_by("step", STEPS_PER_SALT)
    days = salted_join(
        materialize(factor_days), base_days, ["region", "day"], salt, hot=["region"]
    )
    hours = unpack_non_null_hours(days, "capfactorvre", "load")
    day_slice = 1 + floor(hour_of_day(col("hour")) / slice_hours)
    weighted_factor = try_divide(
        F.sum(col("capfactorvre") * col("load")), F.sum("load")
    )
    return hours.groupBy(*SITE_KEYS, day_slice.alias("slice")).agg(
        count("*").alias("n_hours"),
        avg("load").alias("mean_load"),
        avg("capfactorvre").alias("mean_factor"),
        weighted_factor.alias("weighted_factor"),
    )
