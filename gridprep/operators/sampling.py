"""Deterministic hash-based sampling, consistent across tables and runs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit

from gridprep.functions.numbers import uniform_hash


def is_sampled(key: str, probability: float, seed: int) -> Column:
    """Return whether a row's integer key is in the sample. Null keys are never sampled.

    The result depends only on the key and the seed, so every table keeps the same keys without a
    join, and adding data never changes whether a key is sampled.
    """
    return isnotnull(key) & (
        uniform_hash(lit(seed), col(key).cast("long")) < probability
    )
