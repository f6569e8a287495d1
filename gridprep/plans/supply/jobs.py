"""Jobs that derive technology attributes, generation capacity and merit order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridprep.model import capacity, offers, renewables, technology
from gridprep.operators.axes import stack
from gridprep.plans.demand.inputs import load_days
from gridprep.sources.opening import open_package


def tech_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide table of technology flags into (technology, subset) pairs."""
    return technology.tech_membership(open_package(spark, folder).raw("tech_subsets"))


def tech_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the eight per-technology resources into one wide table."""
    package = open_package(spark, folder)
    tables = package.long_tables(package.catalog.only(*technology.ATTRIBUTES))
    return technology.tech_attributes(stack(df for _, df in tables))


def vre_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly wind and solar output for every region, technology and year."""
    package = open_package(spark, folder)
    return renewables.vre_generation(
        package.daily("capfactorvre"), package.clean("supplycurve")
    )


def renewable_droughts(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of at least 12 hours in which a region's wind and solar output is very low."""
    package = open_package(spark, folder)
    return renewables.renewable_droughts(
        package.daily("capfactorvre"), package.clean("supplycurve")
    )


def reserve_limits(
    spark: SparkSession,
    folder: str,
    reserve_types: Sequence[str] = capacity.RESERVE_TYPES,
) -> DataFrame:
    """Compute the maximum capacity each region can offer per reserve type."""
    read_clean = open_package(spark, folder).clean
    return capacity.reserve_limits(
        read_clean("supplycurve"), read_clean("restechupperbound"), reserve_types
    )


def hydro_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hydro capacity available in each region, year and season."""
    read_clean = open_package(spark, folder).clean
    membership_df = tech_membership(spark, folder)
    return capacity.hydro_availability(
        read_clean("supplycurve"), read_clean("hydrocapfactor"), membership_df
    )


def capacity_by_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the capacity of each technology subset, per region and across all regions."""
    supplycurve = open_package(spark, folder).clean("supplycurve")
    return capacity.capacity_by_subset(supplycurve, tech_membership(spark, folder))


def capacity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive capacity additions and retirements between model years from the supply curve."""
    return capacity.capacity_changes(open_package(spark, folder).clean("supplycurve"))


def supply_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each supply step's capacity to its seasonal offer price and hydrogen price."""
    read_clean = open_package(spark, folder).clean
    return offers.supply_offers(
        read_clean("supplycurve"), read_clean("supplyprice"), read_clean("h2price")
    )


def supply_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Sort each region's offers by price into a merit order with cumulative capacity."""
    read_clean = open_package(spark, folder).clean
    return offers.supply_stack(read_clean("supplycurve"), read_clean("supplyprice"))


def marginal_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hours in which each offer is dispatched and those in which it sets the price."""
    load_df = load_days(open_package(spark, folder))
    return offers.marginal_offers(supply_stack(spark, folder), load_df)
