"""Column expressions for small arrays and nested literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    ceil,
    element_at,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import DataType


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a typed literal from nested lists and dicts, constant-folded during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def known_mean(values: Column | str) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null_values = array_compact(values)
    return try_divide(array_sum(non_null_values), size(non_null_values))


def count_above(values_desc: Column, threshold: Column) -> Column:
    """Count the values above `threshold` in a non-empty, descending array using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(values_desc, candidate - 1) > threshold, candidate).otherwise(
            count
        )

    top_bit = ceil(log2(size(values_desc))).cast("int")
    return (
        when(values_desc[0] <= threshold, 0)
        .when(element_at(values_desc, -1) > threshold, size(values_desc))
        .otherwise(aggregate(sequence(top_bit, lit(0)), lit(0), search_step))
    )


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
