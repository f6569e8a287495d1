"""Ranks, running totals, versions and medians over groups of any size.

A window function sorts each group in a single task. These operators instead split the sorted rows
into bounded blocks, scan each block independently, and combine the results via per-block summaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    least,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from gridprep.workspace import materialize

BLOCK_ROWS = 1 << 20
SKETCH_ACCURACY = 1000

Order = Sequence[Column | str]


def into_blocks(df: DataFrame, order: Order, block_rows: int) -> DataFrame:
    """Add a `block` ID that increases with `order`, with at most `block_rows` rows per block."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    block = expr(f"monotonically_increasing_id() div {block_rows:d}")
    return materialize(ordered.withColumn("block", block))


def preceding_rows_window(by: Sequence[str], order: Order) -> WindowSpec:
    """Return a window over a group's preceding rows. Use only for groups of bounded size."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    value: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute each group's row numbers and cumulative sum of `value`, sorted by `order`.

    Adds a 1-based `position`, `cum_from` (the sum excluding the row) and `cum_to` (including it).
    """
    blocks = into_blocks(df, [*by, *order], block_rows)
    block_keys = [*by, "block"]
    preceding_blocks = preceding_rows_window(by, ["block"])
    offsets = blocks.groupBy(*block_keys).agg(
        zeroifnull(F.sum(count("*")).over(preceding_blocks)).alias("_rows"),
        zeroifnull(F.sum(F.sum(value)).over(preceding_blocks)).alias("_total"),
    )
    row_number = F.row_number().over(Window.partitionBy(*block_keys).orderBy(*order))
    prefix_sum = zeroifnull(F.sum(value).over(preceding_rows_window(block_keys, order)))
    scanned = blocks.withColumns({"_number": row_number, "_earlier": prefix_sum})
    return scanned.join(offsets, block_keys).select(
        *df.columns,
        (col("_rows") + col("_number")).alias("position"),
        (col("_total") + col("_earlier")).alias("cum_from"),
        (col("_total") + (col("_earlier") + col(value))).alias("cum_to"),
    )


def running_minimum(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    value: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `least_before`: the minimum `value` of the group's preceding rows, null for the first."""
    blocks = into_blocks(df, [*by, *order], block_rows)
    block_keys = [*by, "block"]
    prefix_mins = blocks.groupBy(*block_keys).agg(
        F.min(F.min(value)).over(preceding_rows_window(by, ["block"])).alias("_carried")
    )
    scanned = blocks.withColumn(
        "_earlier", F.min(value).over(preceding_rows_window(block_keys, order))
    )
    running_min = least("_carried", "_earlier").alias("least_before")
    return scanned.join(prefix_mins, block_keys).select(*df.columns, running_min)


def versions(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the rows at which a group's `value` changes, using null-safe comparison.

    Adds a 1-based `version` and `until`, the `order_col` value at which the next version starts.
    """
    block_keys = [*by, "block"]
    current = struct(value)
    block_window = Window.partitionBy(*block_keys).orderBy(order_col)
    changes = (
        into_blocks(df, [*by, order_col], block_rows)
        .withColumn("_changed", ~current.eqNullSafe(lag(current).over(block_window)))
        .filter("_changed")
    )
    # A block's first row is not a new version if the previous block ended with the same value.
    group_window = Window.partitionBy(*by).orderBy("block")
    continues = min_by(current, order_col).eqNullSafe(
        lag(max_by(current, order_col)).over(group_window)
    )
    numbered = changes.withColumns(
        {
            "_number": F.row_number().over(block_window),
            "_next": lead(order_col).over(block_window),
        }
    )
    summaries = numbered.groupBy(*block_keys).agg(
        continues.cast("int").alias("_false_starts"),
        count("*").alias("_count"),
        when(continues, F.min("_next")).otherwise(F.min(order_col)).alias("_first"),
    )
    n_preceding = F.sum(col("_count") - col("_false_starts")).over(
        preceding_rows_window(by, ["block"])
    )
    offsets = summaries.select(
        *block_keys,
        "_false_starts",
        zeroifnull(n_preceding).alias("_earlier"),
        F.min("_first")
        .over(preceding_rows_window(by, [desc("block")]))
        .alias("_later"),
    )
    return (
        numbered.join(offsets, block_keys)
        .filter("_number > _false_starts")
        .selectExpr(
            *df.columns,
            "_earlier + _number - _false_starts AS version",
            "coalesce(_next, _later) AS until",
        )
    )


def median_bracket(value: Column | str) -> Column:
    """Return an aggregate of lower and upper bounds on a group's median, from a quantile sketch."""
    margin = 4 / SKETCH_ACCURACY
    approx_bounds = percentile_approx(
        value, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY
    )
    full_range = array(F.min(value), F.max(value))
    return when(count(value) > SKETCH_ACCURACY, approx_bounds).otherwise(full_range)


def exact_median(
    df: DataFrame, by: Sequence[str], value: str, brackets: DataFrame
) -> DataFrame:
    """Compute the exact `median` of each group's finite values.

    `brackets` holds each group's `median_bracket` as `bracket`. Values outside it are only counted,
    so less than one percent of the rows are shuffled and ranked.
    """
    by = list(by)
    low = col("bracket")[0]
    high = col("bracket")[1]
    bucket = (
        when(col(value) < low, float("-inf"))
        .when(col(value) > high, float("inf"))
        .otherwise(col(value))
    )
    bracketed = df.join(brackets.select(*by, "bracket"), by)
    counts = bracketed.groupBy(*by, bucket.alias(value)).count()
    ranked = running_total(counts, by, [value], "count")
    sizes = ranked.groupBy(*by).agg(F.sum("count").alias("_size"))
    is_middle = col("_size").between(2 * col("cum_from"), 2 * col("cum_to"))
    return (
        ranked.join(sizes, by)
        .filter(is_middle)
        .groupBy(*by)
        .agg(avg(value).alias("median"))
    )
