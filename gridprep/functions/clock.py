"""Date and time conversions for the model's hour index and for arrival timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_seconds, when

from gridprep.functions.numbers import floor_div

HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86_400


def day_index(hour: Column) -> Column:
    """Return the zero-based day index of a model hour: hours 1 to 24 are day 0."""
    return floor_div(hour, HOURS_PER_DAY) - (hour % HOURS_PER_DAY == 0).cast("long")


def hour_of_day(hour: Column) -> Column:
    """Return the hour of day (0 to 23) for a model hour."""
    return pmod(hour % HOURS_PER_DAY - 1, lit(HOURS_PER_DAY))


def to_model_hour(day: Column, hour_offset: Column) -> Column:
    """Convert `day_index` and `hour_of_day` to a model hour without overflow at either limit."""
    negative_day_hour = (day + 1) * HOURS_PER_DAY + (hour_offset + 1 - HOURS_PER_DAY)
    return when(day < 0, negative_day_hour).otherwise(
        day * HOURS_PER_DAY + (hour_offset + 1)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_seconds(instant), SECONDS_PER_DAY).cast("int")
    )
