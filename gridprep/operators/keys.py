"""Key validation and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from gridprep.functions.keys import all_not_null
from gridprep.functions.numbers import finite_or_null, is_finite, whole


def _floating_point_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if name in keys and dtype in ("double", "float")
    ]


def conform_keys(df: DataFrame, keys: Sequence[str], strict: bool = False) -> DataFrame:
    """Cast floating-point key columns to 64-bit integers without truncation.

    A fractional, non-finite or out-of-range key becomes null, or fails the job if `strict`.
    """
    conformed = {name: whole(col(name)) for name in _floating_point_keys(df, keys)}
    if strict:
        for name, value in conformed.items():
            message = format_string(f"key {name} is not a whole number: %s", name)
            df = df.filter(
                assert_true(isnull(name) | value.isNotNull(), message).isNull()
            )
    return df.withColumns(conformed) if conformed else df


def count_bad_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `n_bad`, the number of non-null keys in each row that are not valid integers."""
    invalid_flags = (
        isnotnull(name) & whole(col(name)).isNull()
        for name in _floating_point_keys(df, keys)
    )
    return df.withColumn(
        "n_bad", sum((flag.cast("long") for flag in invalid_flags), lit(0).cast("long"))
    )


def filter_valid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Conform the key columns and drop rows with a null or invalid key."""
    return conform_keys(df, keys).filter(all_not_null(*keys))


def max_per_key(
    df: DataFrame, keys: Sequence[str], measure: str, keep_unmeasured: bool = False
) -> DataFrame:
    """Deduplicate to one row per valid key, keeping the largest finite measure.

    A key without a finite measure is dropped, or kept with null if `keep_unmeasured`. Duplicates
    are partially aggregated before the shuffle, so a hot key does not overload a single task.
    """
    valid_df = filter_valid_keys(df, keys)
    if keep_unmeasured:
        return valid_df.groupBy(*keys).agg(
            F.max(finite_or_null(col(measure))).alias(measure)
        )
    return (
        valid_df.filter(is_finite(measure))
        .groupBy(*keys)
        .agg(F.max(measure).alias(measure))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def find_duplicate_buckets(
    df: DataFrame, keys: Sequence[str], range_key: str
) -> DataFrame:
    """Return the `key_bucket` values that contain a duplicate key, as column `_stretch`.

    Only a count and a bitmask are shuffled per bucket of up to 64 keys.
    """
    other_keys = [key for key in keys if key != range_key]
    n_distinct = expr(f"bit_count(bit_or(shiftleft(1L, int(`{range_key}` & 63))))")
    return (
        df.groupBy(*other_keys, shiftright(range_key, 6).alias("_run"))
        .agg((count("*") > n_distinct).alias("_repeats"))
        .filter("_repeats")
        .select(xxhash64(*other_keys, "_run").alias("_stretch"))
    )


def key_bucket(keys: Sequence[str], range_key: str) -> Column:
    """Hash the keys, bucketing the integer `range_key` into ranges of 64 consecutive values."""
    return xxhash64(
        *(key for key in keys if key != range_key), shiftright(range_key, 6)
    )
