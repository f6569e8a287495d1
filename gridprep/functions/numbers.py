"""Numeric expressions that behave the same with and without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    count,
    lit,
    rint,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; return null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def whole(value: Column) -> Column:
    """Cast a double to a 64-bit integer if lossless, otherwise return null. Never truncates."""
    return when((F.abs(value) < 2.0**63) & (rint(value) == value), value.cast("long"))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    truncated = call_function("div", value, lit(divisor))
    return truncated - (value % divisor < 0).cast("long")


def deterministic_mean(value: Column) -> Column:
    """Aggregate fractions into a mean that is independent of row order.

    Each value is split into coarse and fine fixed-point components, which sum exactly; the
    residual matters only if all values are tiny. Equal series therefore have equal means, and
    rankings based on them are reproducible.
    """
    coarse = _round_to_grid(value, 2.0**-20)
    fine = _round_to_grid(value - coarse, 2.0**-60)
    residual = value - coarse - fine
    return try_divide(F.sum(coarse) + F.sum(fine) + F.sum(residual), count(value))


def _round_to_grid(value: Column, step: float) -> Column:
    shift = 1.5 * 2.0**52 * step
    return (value + shift) - shift


def weighted_mean_sql(value: str, weight: str) -> str:
    """Build aggregate SQL for the weighted mean of non-null values. Weights must be positive."""
    return f"sum({value} * {weight}) / sum(nvl2({value}, {weight}, NULL))"


def fingerprint(*columns: Column | str) -> Column:
    """Aggregate a set of distinct rows into an order-independent 128-bit digest."""
    halves = [
        bit_xor(xxhash64(lit(half), *columns)).alias(half) for half in ("high", "low")
    ]
    return struct(*halves)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53
