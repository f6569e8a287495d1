"""Exact medians of many overlapping pools of values.

A `stock` is a group of values and a `pool` is a union of stocks. A large stock may belong to many
pools, so each stock is ranked only once. A pool reads only the ranks of a stock that could be the
pool's median, which is at most slightly more than the number of other values in the pool.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    monotonically_increasing_id,
    sort_array,
    zeroifnull,
)

from gridprep.operators.ordering import into_blocks, preceding_rows_window
from gridprep.operators.skew import hash_salt, salted_join, with_group_aggregates
from gridprep.workspace import materialize

SMALL_POOL_THRESHOLD = 1 << 10
_RANKS_PER_ROW = 1 << 16


def _ranked(rows: DataFrame, by: str) -> DataFrame:
    """Add each value's `position` in its group. The `tie` column prevents skew on equal values.

    Needs only one sort: the position is the row number within a task plus an offset per group and task.
    """
    with_tiebreaker = materialize(rows.withColumn("tie", monotonically_increasing_id()))
    numbered = into_blocks(with_tiebreaker, [by, "value", "tie"], 1).selectExpr(
        "*", "block >> 33 AS task"
    )
    n_preceding = zeroifnull(
        F.sum(count("*")).over(preceding_rows_window([by], ["task"]))
    )
    offsets = numbered.groupBy(by, "task").agg(
        (n_preceding + 1 - F.min("block")).alias("offset")
    )
    with_offsets = numbered.join(materialize(offsets), [by, "task"])
    return with_offsets.selectExpr(*rows.columns, "block + offset AS position")


def _small_pool_medians(values: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute medians for pools that are small enough to sort as a single array."""
    stocks = materialize(
        values.groupBy("stock").agg(collect_list("value").alias("own"))
    )
    return (
        salted_join(parts, stocks, ["stock"], hash_salt("pool"))
        .groupBy("pool", "n")
        .agg(sort_array(flatten(collect_list("own"))).alias("sorted"))
        .selectExpr(
            "pool", "n", "sorted[int(n - 1) >> 1] AS low", "sorted[int(n) >> 1] AS high"
        )
        .selectExpr("pool", "n", "if(low = high, low, low / 2 + high / 2) AS median")
    )


def _ranked_medians(values: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute medians for pools of any size using distributed ranking."""
    ranked = materialize(_ranked(values, "stock"))

    # Only a stock with over half of the pool's values has ranks guaranteed to be below the median.
    lower, upper = "(n + 1) div 2", "n div 2 + 1"
    first = f"greatest(1, {lower} - (n - size))"
    last = f"least(size, {upper})"
    skipped = f"greatest(0, {lower} - (n - largest) - 1) AS skipped"
    starts = f"explode(sequence({first}, {last}, {_RANKS_PER_ROW})) AS start"
    ranks = f"explode(sequence(start, least(last, start + {_RANKS_PER_ROW - 1}))) AS position"
    rank_ranges = parts.selectExpr(
        "pool", "stock", "n", skipped, f"{last} AS last", starts
    )
    candidate_ranks = rank_ranges.selectExpr("pool", "stock", "n", "skipped", ranks)
    candidates = salted_join(
        candidate_ranks, ranked, ["stock", "position"], hash_salt("pool")
    )
    return (
        _ranked(candidates.select("pool", "n", "skipped", "value"), "pool")
        .filter(f"skipped + position IN ({lower}, {upper})")
        .groupBy("pool", "n")
        .agg(
            expr("if(min(value) = max(value), min(value), sum(value / 2))").alias(
                "median"
            )
        )
    )


def pooled_medians(
    values: DataFrame, pools: DataFrame, small_pool: int = SMALL_POOL_THRESHOLD
) -> DataFrame:
    """Return the size `n` and the `median` of each non-empty pool.

    `values` has (stock, value) rows with finite values; `pools` has distinct (pool, stock) rows.
    Only the stocks of pools with more than `small_pool` values are ranked row by row.
    """
    sizes = materialize(values.groupBy("stock").agg(count("*").alias("size")))
    with_sizes = materialize(salted_join(pools, sizes, ["stock"], hash_salt("pool")))
    aggregates = F.sum("size").alias("n"), F.max("size").alias("largest")
    parts = materialize(
        with_group_aggregates(with_sizes, ["pool"], hash_salt("stock"), *aggregates)
    )
    small = parts.filter(col("n") <= small_pool)
    large = parts.filter(col("n") > small_pool)

    # Filter out the few large stocks so that the rest can be joined without salting.
    hot_keys = materialize(sizes.filter(col("size") > small_pool))
    unskewed = salted_join(
        values, hot_keys, ["stock"], hash_salt("value"), "left"
    ).filter("size IS NULL")
    small_pool_values = unskewed.join(small.select("stock").distinct(), "stock", "semi")
    medians = _small_pool_medians(small_pool_values, small)
    if large.isEmpty():
        return medians
    stocks = materialize(large.select("stock").distinct())
    large_pool_values = salted_join(values, stocks, ["stock"], hash_salt("value"))
    return medians.unionByName(_ranked_medians(large_pool_values, large))
