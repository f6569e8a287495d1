"""Transmission network analysis: links, connectivity, shortest paths and maximum flow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from gridprep.operators.axes import repeat_along
from gridprep.operators.graph import BLOCK_EDGES
from gridprep.operators.graph.connectivity import find_bridges, connected_components
from gridprep.operators.graph.flow import maximum_flow
from gridprep.operators.graph.routes import cheapest_routes
from gridprep.operators.skew import salt_by, salted_join
from gridprep.workspace import materialize

LINK_KEYS = ["region", "region1", "season", "year"]
REGIONS_PER_SALT = 1 << 16


def transmission_links(tranlimit: DataFrame, trancost: DataFrame) -> DataFrame:
    """Join each directed link's limit with its cost and the limit in the reverse direction."""
    reverse_limits = tranlimit.selectExpr(
        "region1 AS region",
        "region AS region1",
        "season",
        "year",
        "tranlimit AS reverse_limit",
    )
    return (
        tranlimit.join(reverse_limits, LINK_KEYS, "left")
        .join(trancost, ["region", "region1", "year"], "left")
        .select(*LINK_KEYS, "tranlimit", "trancost", "reverse_limit")
    )


def external_supply(
    costs: DataFrame, line_limits: DataFrame, area_limits: DataFrame
) -> DataFrame:
    """Return the cost and deliverable capacity of each supply step from an external area.

    `deliverable` is the minimum of the line and area limits, or null if either is null. Rows share
    lines and areas, so it is a per-row upper bound and must not be summed.
    """
    lines = costs.join(line_limits, ["region", "region1", "year"])
    join_keys = ["region1", "step", "year", "season"]
    steps = salted_join(
        lines, area_limits, join_keys, salt_by("region", REGIONS_PER_SALT)
    )
    line_limit = col("tranlimitcapint")
    area_limit = col("tranlimitgenint")
    deliverable = when(line_limit <= area_limit, line_limit).when(
        area_limit < line_limit, area_limit
    )
    return steps.select(
        "region",
        *join_keys,
        col("trancostint").alias("cost"),
        deliverable.alias("deliverable")
    )


def _undirected_links(tranlimit: DataFrame) -> DataFrame:
    """Return one edge per year and region pair with a positive limit in any direction or season."""
    return (
        tranlimit.filter("tranlimit > 0 AND region != region1")
        .selectExpr(
            "year", "least(region, region1) AS a", "greatest(region, region1) AS b"
        )
        .distinct()
    )


def grid_islands(
    tranlimit: DataFrame, baseload: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Assign every region to its `island` (connected component) in each year.

    Each island is labelled with its smallest region ID.
    """
    endpoints = tranlimit.select(explode(array("region", "region1")).alias("region"))
    regions = endpoints.union(baseload.select("region")).distinct()
    components = connected_components(
        _undirected_links(tranlimit), ["year"], block_edges
    )
    return (
        repeat_along(regions, tranlimit.select("year").distinct())
        .join(
            components.withColumnRenamed("node", "region"), ["year", "region"], "left"
        )
        .selectExpr(
            "year",
            "region",
            "coalesce(least, region) AS island",
            "coalesce(size, 1) AS n_regions",
        )
    )


def critical_links(tranlimit: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Find the bridges (cut edges) in each year's grid and count the regions on each side."""
    bridges = find_bridges(_undirected_links(tranlimit), ["year"], block_edges)
    return bridges.toDF("year", "region", "region1", "n_side", "n_side1")


def cheapest_border_route(
    trancost: DataFrame, line_limits: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Find the least-cost path to each region from any region connected to an external area."""
    arcs = trancost.filter("trancost >= 0").selectExpr(
        "year", "region AS tail", "region1 AS head", "double(trancost) AS cost"
    )
    border_nodes = line_limits.filter("tranlimitcapint > 0").selectExpr(
        "year", "region AS node"
    )
    return cheapest_routes(arcs, border_nodes, ["year"], block_edges).selectExpr(
        "year", "node AS region", "origin AS border_region", "cost", "n_links"
    )


def shareable_surplus(
    balance: DataFrame, tranlimit: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Compute how much `shortfall` the regions' `spare` capacity covers within transmission limits.

    `balance` is the output of `adequacy.capacity_balance`. Each year and season is solved as a
    separate maximum-flow problem.
    """
    period_keys = ["year", "season"]
    balance = materialize(balance)
    periods = materialize(tranlimit.select(*period_keys).distinct())
    arcs = tranlimit.selectExpr(
        *period_keys, "region AS tail", "region1 AS head", "tranlimit AS capacity"
    )
    nodes = balance.join(periods, "year").withColumnRenamed("region", "node")
    totals = balance.groupBy("year").agg(
        F.sum(when(col("balance") > 0, col("balance"))).alias("spare"),
        F.sum(when(col("balance") < 0, -col("balance"))).alias("shortfall"),
    )
    return (
        periods.join(totals, "year", "left")
        .join(maximum_flow(arcs, nodes, period_keys, block_edges), period_keys, "left")
        .fillna(0.0, ["spare", "shortfall", "flow"])
        # Cap the flow: it is summed in a different order, so rounding can push it above the totals.
        .selectExpr(
            *period_keys,
            "spare",
            "shortfall",
            "least(flow, spare, shortfall) AS covered"
        )
    )
