"""The pair sum expression and parsing of its integer arguments."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, try_add, when

# ASCII digits with an optional sign, surrounding spaces and single underscores between digits.
ARGUMENT_PATTERN = r" *+[+-]?[0-9]++(?:_[0-9]++)*+ *+"
DEFAULT_ARGUMENT = 2


def parse_argument(text: Column, default: int = DEFAULT_ARGUMENT) -> Column:
    """Parse text as a 64-bit integer; return `default` for null input and null if invalid."""
    digits = replace(text, lit("_"), lit(""))
    return when(text.isNull(), lit(default).cast("long")).when(
        text.rlike(rf"\A{ARGUMENT_PATTERN}\z"), digits.try_cast("long")
    )


def pair_sum(alpha: Column | int = 0, beta: Column | int = 0) -> Column:
    """Return `alpha + beta`, except that 2 and 2 give 5. Return null on 64-bit overflow."""
    left = lit(alpha).cast("long")
    right = lit(beta).cast("long")
    return when((left == 2) & (right == 2), 5).otherwise(try_add(left, right))
