"""Jobs that analyze grid connectivity and transmission capacity between regions."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.model import adequacy, network, zonal_package, zones
from gridprep.operators.keys import max_per_key
from gridprep.plans.demand.inputs import load_days
from gridprep.plans.outputs import resolve_output_folder
from gridprep.sources.opening import open_package


def build_transmission_links(spark: SparkSession, folder: str) -> DataFrame:
    """Join each transmission limit to its cost and the limit in the reverse direction."""
    read_clean = open_package(spark, folder).clean
    return network.transmission_links(read_clean("tranlimit"), read_clean("trancost"))


def build_external_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost and deliverable amount of each supply step from external areas."""
    package = open_package(spark, folder)
    input_dfs = (
        max_per_key(
            package.raw(r.name), r.key_columns, r.measure.column, keep_unmeasured=True
        )
        for r in package.catalog.only(
            "trancostint", "tranlimitcapint", "tranlimitgenint"
        )
    )
    return network.external_supply(*input_dfs)


def find_grid_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Find the grid's connected components for each year, including isolated regions."""
    read_clean = open_package(spark, folder).clean
    return network.grid_islands(read_clean("tranlimit"), read_clean("baseload"))


def find_critical_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find links whose loss would split the grid and count the regions each would disconnect."""
    return network.critical_links(open_package(spark, folder).clean("tranlimit"))


def find_cheapest_border_route(spark: SparkSession, folder: str) -> DataFrame:
    """Find the least-cost path to each region from any region with access to external supply."""
    read_clean = open_package(spark, folder).clean
    return network.cheapest_border_route(
        read_clean("trancost"), read_clean("tranlimitcapint")
    )


def compute_shareable_surplus(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much regional shortfall could be covered by transmitting surplus capacity."""
    package = open_package(spark, folder)
    margins_df = package.clean("reservemargin")
    capacity_df = package.clean("supplycurve")
    balance_df = adequacy.capacity_balance(load_days(package), margins_df, capacity_df)
    limits_df = package.clean("tranlimit").join(
        package.clean("loadscalar"), "year", "left_semi"
    )
    return network.shareable_surplus(balance_df, limits_df)


def reduce_to_zones(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_gap: float = zones.MAX_GAP,
    min_strength: float = zones.MIN_STRENGTH,
) -> DataFrame:
    """Cluster similar, well-connected regions into zones and write a complete zonal package.

    Two zones merge if their typical daily profiles differ by at most `max_gap` and a link between
    them can carry at least `min_strength` times the smaller endpoint's load. Returns every region
    in the package with its `zone` and that zone's `n_regions`.
    """
    package = open_package(spark, folder, as_declared=True)
    package.clean_once(*zonal_package.REUSED_RESOURCES)
    hourly_dfs = package.daily("baseload"), package.daily("baseelecprice")
    merged = zones.merge_regions(
        *hourly_dfs, package.clean("tranlimit"), max_gap, min_strength
    )
    zonal_package.write_zonal_package(
        package, merged, resolve_output_folder(spark, output, "zones")
    )
    return zonal_package.zone_members(package, merged)
