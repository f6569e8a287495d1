"""Salted joins and group aggregates for skewed keys.

The skewed side is salted, and the other side is replicated only for the salts that occur for each
key. Ordinary keys add little overhead, while a hot key is spread over up to `N_SALTS` tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gridprep.operators.axes import stack
from gridprep.workspace import run_concurrently, materialize

N_SALTS = 1 << 16
HOT_KEY_THRESHOLD = 1 << 10


def salt_by(column: Column | str, bucket_size: int = 1) -> Column:
    """Return a deterministic salt for an integer column, one per `bucket_size` adjacent values."""
    value = col(column) if isinstance(column, str) else column
    return pmod(xxhash64(call_function("div", value, lit(bucket_size))), lit(N_SALTS))


def hash_salt(*columns: Column | str, n_salts: int = 1024) -> Column:
    """Return a deterministic salt by hashing columns of any type."""
    return pmod(xxhash64(*columns), lit(n_salts))


def is_broadcast_size(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for `rows` is within the broadcast threshold."""
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
    hot: Sequence[str] | None = None,
) -> DataFrame:
    """Salted equivalent of `left.join(right, on, how)` for an inner or left join with skewed `left`.

    `salt` is evaluated on `left`. `hot` lists the skewed join keys and defaults to all of `on`.
    If `right` is small enough for Spark to broadcast, there is no shuffle and salting is skipped.
    """
    if is_broadcast_size(right):
        return left.join(right, list(on), how)
    hot = list(hot or on)
    salted = left.withColumn("_salt", salt)
    replicated = right.join(salted.select(*hot, "_salt").distinct(), hot)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    n_salts: int,
    hot_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Inner join, spreading each key with over `hot_threshold` rows across `n_salts` squared tasks.

    Each side is computed once. If either is small enough to broadcast, there is no shuffle.
    """
    on, sides = list(on), run_concurrently(
        left.sparkSession, materialize, (left, right)
    )
    if any(map(is_broadcast_size, sides)):
        return sides[0].join(sides[1], on)
    sizes = (
        stack(rows.select(*on) for rows in sides)
        .groupBy(*on)
        .agg(count("*").alias("_size"))
    )
    hot = materialize(sizes.filter(col("_size") > hot_threshold))

    def add_grid_salts(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt = hash_salt(*rows.columns, n_salts=n_salts)
        is_hot = isnotnull("_size").cast("long")
        salted = salted_join(rows, hot, on, salt, "left").withColumn(
            salt_col, is_hot * salt
        )
        all_salts = explode(sequence(lit(0), is_hot * (n_salts - 1)))
        return salted.withColumn(other_salt_col, all_salts).drop("_size")

    salt_cols = ["_left", "_right"]
    return (
        add_grid_salts(sides[0], *salt_cols)
        .join(add_grid_salts(sides[1], *salt_cols[::-1]), on + salt_cols)
        .drop(*salt_cols)
    )


def range_salted_join(
    rows: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    index_col: str,
    max_col: str,
    bucket_size: int,
) -> DataFrame:
    """Join rows to their group, salting by ranges of `bucket_size` values of `index_col`.

    `groups` has one row per group, with its maximum `index_col` value in `max_col`.
    """
    salt = expr(f"greatest({index_col}, 0) div {bucket_size:d} % {N_SALTS}")
    all_salts = expr(
        f"sequence(0, least(greatest({max_col}, 0) div {bucket_size:d}, {N_SALTS - 1}))"
    )
    replicated = groups.withColumn("_salt", explode(all_salts))
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*by, "_salt"])
        .drop("_salt", max_col)
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], salt: Column, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task."""
    salted = rows.withColumn("_salt", salt)
    groups = salted.groupBy(*by).agg(*aggregates, collect_set("_salt").alias("_salt"))
    replicated = groups.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*by, "_salt"]).drop("_salt")
