"""Installed capacity totals and changes between model years."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    grouping,
    inline,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from gridprep.functions.arrays import typed_literal
from gridprep.model import REGION_YEAR, SITE_KEYS
from gridprep.operators.axes import members

RESERVE_TYPES = ("spinning", "regulating", "standby")


def reserve_limits(
    supplycurve: DataFrame,
    bounds: DataFrame,
    reserve_types: Sequence[str] = RESERVE_TYPES,
) -> DataFrame:
    """Return the maximum reserve capacity per region and year, pivoted by reserve type."""
    restype = col("restype")
    max_reserve = col("supplycurve") * col("restechupperbound")
    return (
        supplycurve.join(bounds.filter(restype.isin(*reserve_types)), "tech")
        .groupBy(*REGION_YEAR)
        .agg(
            *(
                F.sum(when(restype == name, max_reserve)).alias(name)
                for name in reserve_types
            )
        )
    )


def hydro_availability(
    supplycurve: DataFrame, hydrocapfactor: DataFrame, membership: DataFrame
) -> DataFrame:
    """Return hydro capacity derated by its capacity factor, per region, year and season."""
    hydro = (
        supplycurve.join(membership.filter("subset = 'T_hydro'"), "tech", "left_semi")
        .groupBy(*REGION_YEAR)
        .agg(F.sum("supplycurve").alias("capacity"))
    )
    available = (col("capacity") * col("hydrocapfactor")).alias("available")
    return hydro.join(hydrocapfactor, "region").select(
        *REGION_YEAR, "season", available
    )


def capacity_by_subset(supplycurve: DataFrame, membership: DataFrame) -> DataFrame:
    """Sum capacity by year, subset and region, with all-region totals flagged by `is_total`.

    Subsets overlap, so there is no total across them.
    """
    group_keys = ["year", "subset", "region"]
    return (
        supplycurve.join(membership, "tech")
        .groupingSets([group_keys, ["year", "subset"]], *group_keys)
        .agg(
            (grouping("region") == 1).alias("is_total"),
            F.sum("supplycurve").alias("capacity"),
        )
    )


def capacity_changes(supplycurve: DataFrame) -> DataFrame:
    """Return the capacity `added` and `retired` since the previous model year.

    Changes are computed per supply curve step. A step with no row for a year has zero capacity.
    """
    year_pairs = typed_literal(
        [
            {"previous_year": a, "year": b}
            for a, b in pairwise(members(supplycurve, "year"))
        ],
        "array<struct<year: long, previous_year: long>>",
    )
    by_year = map_from_entries(collect_list(struct("year", "supplycurve")))
    steps = supplycurve.groupBy(*SITE_KEYS).agg(by_year.alias("by_year"))
    current_capacity = zeroifnull(try_element_at("by_year", "year"))
    delta = current_capacity - zeroifnull(try_element_at("by_year", "previous_year"))
    return (
        steps.select("*", inline(year_pairs))
        .groupBy("region", "tech", "year", "previous_year")
        .agg(
            F.sum(current_capacity).alias("capacity"),
            F.sum(when(delta > 0, delta).otherwise(0.0)).alias("added"),
            F.sum(when(delta < 0, -delta).otherwise(0.0)).alias("retired"),
        )
    )
