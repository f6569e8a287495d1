"""Tests for supply, network and dispatch calculations on hand-checkable inputs."""

import pytest

from gridprep.model import (
    SITE_KEYS,
    capacity,
    dispatch,
    network,
    offers,
    renewables,
    technology,
)
from gridprep.operators.days import pack_days
from tests.support import create_df, collect_sorted_rows


def test_tech_membership_requires_at_least_one_truthy_flag(spark):
    flags = [
        (1, "x", " No "),
        (1, "0", None),
        (2, "", "✓"),
        (2, "FALSE", "1"),
        (None, "x", "x"),
    ]
    df = create_df(spark, "tech long, t_re string, t_gen string", flags)
    assert collect_sorted_rows(technology.tech_membership(df, ["T_re", "T_gen"])) == [
        (1, "T_re"),
        (2, "T_gen"),
    ]


def test_tech_attributes_keep_the_largest_finite_value(spark):
    values = [("a", 1, 2), ("a", 1, 3), ("a", 1, float("inf"))]
    values += [("b", 2, None), ("c", 3, 1), ("a", None, 1)]
    df = create_df(spark, "resource string, tech long, value double", values)
    assert collect_sorted_rows(technology.tech_attributes(df, ["a", "b"])) == [
        (1, 3, None),
        (2, None, None),
    ]


def test_reserve_limit_is_null_for_type_without_technologies(table):
    supply = table(
        "supplycurve", (1, 1, 1, 2030, 100), (1, 2, 1, 2030, 40), (2, 3, 1, 2030, 5)
    )
    bounds = table(
        "restechupperbound",
        ("spinning", 1, 0.5),
        ("spinning", 2, 0.25),
        ("standby", 2, 0),
    )
    assert collect_sorted_rows(capacity.reserve_limits(supply, bounds)) == [
        (1, 2030, 60, None, 0)
    ]


def test_hydro_and_subset_totals_count_only_members(spark, table):
    members = create_df(
        spark, "tech long, subset string", [(1, "T_hydro"), (1, "T_re"), (2, "T_re")]
    )
    steps = [
        (1, 1, 1, 2030, 10),
        (1, 1, 2, 2030, 30),
        (1, 2, 1, 2030, 5),
        (2, 1, 1, 2030, 7),
    ]
    supply = table("supplycurve", *steps, (3, 9, 1, 2030, 99))
    factors = table("hydrocapfactor", (1, 1, 0.5), (1, 2, 0), (3, 1, 1))
    result_df = capacity.hydro_availability(supply, factors, members)
    assert collect_sorted_rows(result_df) == [(1, 2030, 1, 20), (1, 2030, 2, 0)]
    assert collect_sorted_rows(
        capacity.capacity_by_subset(supply, members).drop("year")
    ) == [
        ("T_hydro", None, True, 47),
        ("T_hydro", 1, False, 40),
        ("T_hydro", 2, False, 7),
        ("T_re", None, True, 52),
        ("T_re", 1, False, 45),
        ("T_re", 2, False, 7),
    ]


def test_capacity_changes_are_not_netted_across_steps(table):
    supply = table(
        "supplycurve", (1, 1, 1, 2025, 10), (1, 1, 2, 2030, 4), (1, 1, 2, 2035, 4)
    )
    assert collect_sorted_rows(capacity.capacity_changes(supply)) == [
        (1, 1, 2030, 2025, 4, 4, 10),
        (1, 1, 2035, 2030, 4, 0, 0),
    ]


def test_supply_offers_require_capacity_and_price_but_not_hydrogen_price(table):
    result_df = offers.supply_offers(
        table("supplycurve", (1, 1, 1, 2030, 0), (1, 1, 2, 2030, 5)),
        table(
            "supplyprice",
            (1, 1, 1, 1, 2030, -3),
            (1, 2, 1, 1, 2030, 4),
            (1, 1, 1, 3, 2030, 9),
        ),
        table("h2price", (1, 2, 1, 1, 2030, 7)),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, 1, 2030, 0, -3, None),
        (1, 2, 1, 1, 2030, 0, 4, 7),
    ]


def test_renewable_drought_ends_at_threshold_or_missing_hour(table):
    factor_by_hour = {23: 0, 24: 0, 25: 0.375, 26: 0.5, 27: 0, 28: 0, 30: 0}
    df = table(
        "capfactorvre",
        *((1, 1, 1, hour, factor) for hour, factor in factor_by_hour.items())
    )
    supply = table("supplycurve", (1, 1, 1, 2030, 8), (1, 1, 1, 2035, 0))
    result_df = renewables.renewable_droughts(
        pack_days(df, SITE_KEYS, "capfactorvre"), supply, 0.5, 3
    )
    columns = ("year", "start_hour", "end_hour", "n_hours", "mean_factor")
    assert collect_sorted_rows(result_df, *columns) == [(2030, 23, 25, 3, 0.125)]


def test_transmission_link_costs_are_directional(table):
    limits = [
        (1, 2, 1, 2030, 10),
        (2, 1, 1, 2030, 0),
        (1, 2, 2, 2030, 7),
        (3, 3, 1, 2030, 4),
    ]
    result_df = network.transmission_links(
        table("tranlimit", *limits), table("trancost", (1, 2, 2030, 5))
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2, 1, 2030, 10, 5, 0),
        (1, 2, 2, 2030, 7, 5, None),
        (2, 1, 1, 2030, 0, None, 10),
        (3, 3, 1, 2030, 4, None, 4),
    ]


def test_external_supply_is_min_of_limits_and_null_if_either_is_null(table):
    line_limits = [10, 3, None, 5]
    generation_limits = [4, 3, 8, None]
    result_df = network.external_supply(
        table("trancostint", (1, 90, 1, 2030, 20)),
        table(
            "tranlimitcapint",
            *(
                (1, 90, 2030, season, limit)
                for season, limit in enumerate(line_limits, 1)
            )
        ),
        table(
            "tranlimitgenint",
            *(
                (90, 1, 2030, season, limit)
                for season, limit in enumerate(generation_limits, 1)
            )
        ),
    )
    assert collect_sorted_rows(result_df, "season", "deliverable") == [
        (1, 4),
        (2, 3),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize("offers_per_block", [1, 1024])
def test_dispatch_serves_load_in_merit_order_before_importing(table, offers_per_block):
    """Hour 1 dispatches 4 wind and 6 gas. Hour 30 has no wind and uses 8 gas, 2 oil, 3 imports."""
    load = table("baseload", (1, 1, 5), (1, 30, 10), (1, 2, 4), (1, 3, 99), (2, 1, -5))
    factors = table("capfactorvre", (1, 1, 1, 1, 0.5), (4, 1, 1, 9999, 1))
    steps = {1: (8, -1), 2: (8, 10), 3: (2, 50), 4: (99, 0), 5: (-9, 0)}
    result_df = dispatch.unserved_load(
        pack_days(load, ["region"], "load"),
        table("loadscalar", (2030, 2)),
        pack_days(factors, SITE_KEYS, "capfactorvre"),
        table(
            "supplycurve",
            *(
                (1, tech, 1, 2030, step_capacity)
                for tech, (step_capacity, _) in steps.items()
            )
        ),
        table(
            "supplyprice",
            *((1, 7, tech, 1, 2030, price) for tech, (_, price) in steps.items())
        ),
        table("tranlimit", (2, 1, 7, 2030, 3), (1, 1, 7, 2030, 9), (1, 2, 7, 2030, 9)),
        {1: 7, 30: 7, 2: 3},
        offers_per_block,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2030, 3, 8, 0, 0, 8, 0),
        (1, 2030, 7, 30, 20, 3, 7, -4 + 60 + 80 + 100),
        (2, 2030, 7, 0, 0, 0, 0, 0),
    ]
