"""Evaluate the pair-sum command over a DataFrame of calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from gridprep.functions.arguments import DEFAULT_ARGUMENT, pair_sum, parse_argument

USAGE_EXIT_CODE = 2


def parse_ints(
    df: DataFrame, columns: Sequence[str], default: int = DEFAULT_ARGUMENT
) -> DataFrame:
    """Strictly parse string columns as integers; `error` names the first column that fails.

    Nulls are replaced with `default`, and invalid strings become null.
    """
    parsed = df.withColumns(
        {name: parse_argument(col(name), default) for name in columns}
    )
    return parsed.withColumn("error", coalesce(*(when(isnull(c), c) for c in columns)))


def run_pair_sums(calls: DataFrame) -> DataFrame:
    """Evaluate each call from its string columns `alpha` and `beta`.

    Adds the `result`, the `message` to print, the `error` ('alpha', 'beta' or 'overflow') and the
    `exit_code`, so that one invalid call does not fail the whole batch.
    """
    summed = parse_ints(calls, ["alpha", "beta"]).withColumn(
        "result", pair_sum(col("alpha"), col("beta"))
    )
    succeeded = col("result").isNotNull()
    message = concat("alpha", lit(" + "), "beta", lit(" = "), "result")
    return summed.select(
        *calls.columns,
        "result",
        when(succeeded, message).alias("message"),
        coalesce("error", when(~succeeded, "overflow")).alias("error"),
        when(succeeded, 0).otherwise(USAGE_EXIT_CODE).cast("long").alias("exit_code"),
    )
