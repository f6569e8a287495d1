"""Resource adequacy metrics: reserve margins, firm capacity and ramping capability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gridprep.functions.clock import to_model_hour
from gridprep.model import REGION_YEAR, REGION_YEAR_DAY, SITE_KEYS
from gridprep.operators.axes import stack
from gridprep.operators.days import hourly_array, unpack_days
from gridprep.operators.series import hourly_change


def peak_loads(load_days: DataFrame) -> DataFrame:
    """Return `peak_load` and `peak_hour` per region and year; ties go to the earliest hour."""
    days = load_days.withColumn("peak", array_max("load"))
    peak_index = array_position(hourly_array("load[{hour}] = peak"), True) - 1
    sort_key = struct(-col("peak"), "day")
    return days.groupBy(*REGION_YEAR).agg(
        min_by(to_model_hour(col("day"), peak_index), sort_key).alias("peak_hour"),
        F.max("peak").alias("peak_load"),
    )


def peak_requirement(
    load_days: DataFrame, reservemargin: DataFrame, supplycurve: DataFrame
) -> DataFrame:
    """Compare capacity with peak load plus the reserve margin, per region and year.

    Capacity is not derated. If the margin is missing, `required` and `surplus` are null.
    """
    fleet_capacity = supplycurve.groupBy(*REGION_YEAR).agg(
        F.sum("supplycurve").alias("capacity")
    )
    required = col("peak_load") * (1 + col("reservemargin"))
    capacity = zeroifnull("capacity")
    return (
        peak_loads(load_days)
        .join(fleet_capacity, REGION_YEAR, "left")
        .join(reservemargin, "region", "left")
        .select(
            *REGION_YEAR,
            "peak_hour",
            "peak_load",
            required.alias("required"),
            capacity.alias("capacity"),
            (capacity - required).alias("surplus"),
        )
    )


def capacity_balance(
    load_days: DataFrame, reservemargin: DataFrame, supplycurve: DataFrame
) -> DataFrame:
    """Return capacity minus peak load and reserve per region and year, treating nulls as 0."""
    required = zeroifnull("peak") * (1 + zeroifnull("reservemargin"))
    return (
        stack([load_days, supplycurve])
        .groupBy(*REGION_YEAR)
        .agg(
            F.max(array_max("load")).alias("peak"),
            F.sum("supplycurve").alias("capacity"),
        )
        .join(reservemargin, "region", "left")
        .select(*REGION_YEAR, (zeroifnull("capacity") - required).alias("balance"))
    )


def net_load(load_days: DataFrame, output_days: DataFrame) -> DataFrame:
    """Return hourly load minus each region's `generation_days`, with the hour-over-hour `ramp`."""
    # Repartition before unpacking so each series is shuffled as packed daily rows.
    days = load_days.join(output_days, REGION_YEAR_DAY, "left").repartition(
        *REGION_YEAR
    )
    return (
        unpack_days(days, "load", "generation")
        .filter("load IS NOT NULL")
        .withColumn("generation", zeroifnull("generation"))
        .withColumn("net_load", col("load") - col("generation"))
        .withColumn("ramp", hourly_change("net_load", REGION_YEAR))
    )


def renewable_curtailment(net_load_df: DataFrame) -> DataFrame:
    """Summarise the generation in `net_load` that a region cannot use without trade or storage.

    Negative load and generation are clamped to 0, so `curtailed_share` lies between 0 and 1.
    """
    generation = greatest("generation", lit(0.0))
    excess = greatest(least(-col("net_load"), generation), lit(0.0))
    return (
        net_load_df.groupBy(*REGION_YEAR)
        .agg(
            count_if(excess > 0).alias("n_surplus_hours"),
            F.sum(generation).alias("generation"),
            F.sum(excess).alias("curtailed"),
            F.max(excess).alias("peak_surplus"),
        )
        .withColumn("curtailed_share", try_divide("curtailed", "generation"))
    )


def ramp_adequacy(
    net_load_df: DataFrame,
    supplycurve: DataFrame,
    ramprate: DataFrame,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Count the hourly increases in `net_load` that exceed the fleet's ramp-up capability."""
    fleet_capability = (
        supplycurve.join(ramprate, "tech")
        .groupBy(*REGION_YEAR)
        .agg(F.sum(col("supplycurve") * col("ramprate")).alias("capability"))
    )
    capability = zeroifnull("capability")
    return (
        net_load_df.filter("ramp IS NOT NULL")
        .join(fleet_capability, REGION_YEAR, "left")
        .groupBy(*REGION_YEAR)
        .agg(
            count("*").alias("n_ramps"),
            F.max("ramp").alias("max_ramp"),
            F.max(capability).alias("capability"),
            count_if(col("ramp") - capability > tolerance).alias("n_short"),
        )
    )


def capacity_credit(
    load_days: DataFrame,
    factor_days: DataFrame,
    supplycurve: DataFrame,
    critical_hours: int = 10,
) -> DataFrame:
    """Return the share of wind and solar capacity available in the hours of highest net load.

    To scan the capacity factors only once, each site's capacity is counted on its first day, and
    the critical hours per region and year are held in an array alongside the daily fleet output.
    """
    is_first_day = row_number().over(Window.partitionBy(*SITE_KEYS).orderBy("day")) == 1
    output_days = (
        factor_days.withColumn("is_first", is_first_day)
        .join(supplycurve.filter("supplycurve > 0"), SITE_KEYS)
        .groupBy(*REGION_YEAR_DAY, "tech")
        .agg(
            hourly_array("sum(supplycurve * capfactorvre[{hour}])").alias("generation"),
            F.sum(when(col("is_first"), col("supplycurve"))).alias("capacity"),
        )
    )
    hourly_slack_sql = """filter(
        transform(slack, (slack, at) -> struct(slack, day, at)), hour -> hour.slack IS NOT NULL)"""
    peak_hours = F.slice(sort_array(flatten(collect_list("hours"))), 1, critical_hours)
    critical_output_sql = """aggregate(critical, 0D,
        (total, hour) -> total + if(hour.day = day, zeroifnull(generation[hour.at]), 0))"""
    return (
        stack([output_days, load_days])
        .repartition(*REGION_YEAR)
        .groupBy(*REGION_YEAR_DAY)
        .agg(
            hourly_array(
                "zeroifnull(sum(generation[{hour}])) - max(load[{hour}])"
            ).alias("slack"),
            collect_list(struct("tech", "day", "generation", "capacity")).alias(
                "fleets"
            ),
        )
        .withColumn("hours", expr(hourly_slack_sql))
        .groupBy(*REGION_YEAR)
        .agg(
            peak_hours.alias("critical"),
            flatten(collect_list("fleets")).alias("fleets"),
        )
        .select(*REGION_YEAR, "critical", inline("fleets"))
        .filter("tech IS NOT NULL AND size(critical) > 0")
        .groupBy("region", "tech", "year")
        .agg(
            F.max(size("critical")).cast("long").alias("n_hours"),
            F.sum("capacity").alias("capacity"),
            (F.sum(expr(critical_output_sql)) / F.max(size("critical"))).alias(
                "firm_output"
            ),
        )
        .withColumn("credit", col("firm_output") / col("capacity"))
    )
