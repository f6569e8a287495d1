"""Hourly values packed into one row per day.

A daily table has the series keys, a zero-based `day` and arrays of 24 values, null where an hour
is missing. Hourly resources make up most of the data, and in this layout their keys are hashed,
shuffled and joined once per day instead of once per hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from gridprep.functions.arrays import typed_literal
from gridprep.functions.clock import (
    HOURS_PER_DAY,
    day_index,
    to_model_hour,
    hour_of_day,
)
from gridprep.functions.keys import all_not_null


def hourly_array(template: str) -> Column:
    """Build an array from a SQL template, substituting each hour of the day for `{hour}`."""
    exprs = (template.format(hour=hour) for hour in range(HOURS_PER_DAY))
    return expr(f"array({', '.join(exprs)})")


def pack_days(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Pack hourly rows into a daily table, keeping the maximum measure for duplicate hours."""
    hour = col("hour")
    indexed = df.select(
        *by, measure, day_index(hour).alias("day"), hour_of_day(hour).alias("_at")
    )
    hourly_max = hourly_array(f"max(`{measure}`) FILTER (WHERE _at = {{hour}})")
    return indexed.groupBy(*by, "day").agg(hourly_max.alias(measure))


def pack_all_rows(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Like `pack_days`, but preserve rows with a null measure or a null hour.

    `present` is a bitmask of the hours that have a row. A null hour maps to index 0 of a null day.
    """
    hour = col("hour")
    hour_index = zeroifnull(hour_of_day(hour)).cast("int").alias("_at")
    indexed = df.select(*by, measure, day_index(hour).alias("day"), hour_index)
    hourly_max = hourly_array(f"max(`{measure}`) FILTER (WHERE _at = {{hour}})").alias(
        measure
    )
    return indexed.groupBy(*by, "day").agg(
        hourly_max, expr("bit_or(shiftleft(1L, _at)) AS present")
    )


def explode_present_hours(daily_df: DataFrame) -> DataFrame:
    """Explode each day to one row per set bit of `present`, adding `hour` and array index `_at`."""
    hourly_df = daily_df.select(
        "*", explode(expr(f"sequence(0, {HOURS_PER_DAY - 1})")).alias("_at")
    )
    present_df = hourly_df.filter("getbit(present, _at) = 1")
    return present_df.withColumn("hour", to_model_hour(col("day"), col("_at")))


def unpack_days(daily_df: DataFrame, *array_columns: str) -> DataFrame:
    """Explode each day to 24 rows, replacing `day` with `hour` and each array with its element."""
    other_columns = [
        name for name in daily_df.columns if name not in ("day", *array_columns)
    ]
    hourly_df = daily_df.select(
        "*", explode(expr(f"sequence(0, {HOURS_PER_DAY - 1})")).alias("_at")
    )
    values = (get(name, "_at").alias(name) for name in array_columns)
    return hourly_df.select(
        *other_columns, to_model_hour(col("day"), col("_at")).alias("hour"), *values
    )


def unpack_non_null_hours(daily_df: DataFrame, *array_columns: str) -> DataFrame:
    """Like `unpack_days`, but keep only the hours that are non-null in every array."""
    return unpack_days(daily_df, *array_columns).filter(all_not_null(*array_columns))


def filter_complete_days(daily_df: DataFrame, measure: str) -> DataFrame:
    """Keep only the days with no missing hours."""
    return daily_df.filter(
        array_position(hourly_array(f"`{measure}`[{{hour}}] IS NULL"), True) == 0
    )


def hourly_vectors(
    daily_df: DataFrame,
    by: Sequence[str],
    measure: str,
    hours: Sequence[int],
    every_series: bool = False,
) -> DataFrame:
    """Build one `vector` per series with its value at each of `hours`, or null where missing.

    Series with no rows on any of the requested days are dropped unless `every_series` is true.
    """
    positions = [divmod(hour - 1, HOURS_PER_DAY) for hour in hours]
    day_to_index = {
        day: i for i, day in enumerate(sorted({day for day, _ in positions}))
    }
    offsets = [day_to_index[day] * HOURS_PER_DAY + hour for day, hour in positions]

    null_array = array_repeat(lit(None).cast("double"), HOURS_PER_DAY)
    day_arrays = transform(
        typed_literal(list(day_to_index), "array<long>"),
        lambda day: coalesce(try_element_at("_by_day", day), null_array),
    )
    vector = transform(
        typed_literal(offsets, "array<int>"), lambda i: get("_values", i)
    )
    is_requested = col("day").isin(list(day_to_index))
    entries = collect_list(when(is_requested, struct("day", measure)))
    return (
        (daily_df if every_series else daily_df.filter(is_requested))
        .groupBy(*by)
        .agg(map_from_entries(entries).alias("_by_day"))
        # Explode a single-element array so the optimizer does not recompute it for every hour.
        .select(*by, explode(array(flatten(day_arrays))).alias("_values"))
        .select(*by, vector.alias("vector"))
    )
