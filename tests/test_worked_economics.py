"""Tests for costs, prices and load shapes on hand-checkable inputs."""

from gridprep.model import (
    REGION_YEAR,
    SITE_KEYS,
    adequacy,
    costs,
    demand,
    prices,
    renewables,
)
from gridprep.operators.days import pack_days
from tests.support import create_df, collect_sorted_rows


def pack_daily_prices(table, *values, name="baseelecprice"):
    df = table(
        name,
        *(
            (1, 2030, hour, price)
            for hour, price in enumerate(values, 1)
            if price is not None
        )
    )
    return pack_days(df, REGION_YEAR, df.columns[-1])


def test_build_and_retire_candidates_require_switch_equal_to_one(table):
    switches = [(1, 1, 1), (1, 2, 1), (1, 3, 2), (1, 4, 1)]
    fixed_costs = table("fomcost", (1, 1, 1, 3))
    capital_costs = table(
        "capcost", *((1, 1, 2030, step, 100 * step) for step in (1, 2, 3, 5))
    )
    builds_df = costs.build_candidates(
        capital_costs, table("sw_builds", *switches), fixed_costs
    )
    assert collect_sorted_rows(builds_df) == [
        (1, 1, 1, 2030, 100, 3),
        (1, 1, 2, 2030, 200, None),
    ]
    supply = table(
        "supplycurve", *((1, 1, step, 2030, 4 - step) for step in (1, 2, 3, 4))
    )
    retirements_df = costs.retire_candidates(
        supply, table("sw_retires", *switches), fixed_costs
    )
    assert collect_sorted_rows(retirements_df) == [
        (1, 1, 1, 2030, 3, 9),
        (1, 1, 2, 2030, 2, None),
    ]


def test_learning_rate_is_half_when_cost_halves_per_capacity_doubling(table):
    capital_costs = [
        (1, 1, 2025, 1, 8),
        (1, 1, 2030, 1, 2),
        (1, 2, 2025, 1, 8),
        (1, 2, 2030, 1, 0),
    ]
    result_df = costs.fit_learning_rates(
        table("capcost", *capital_costs),
        table("capcostinitial", (1, 1, 1, 8), (1, 2, 1, 8)),
        table(
            "supplycurve",
            *(
                (1, tech, 1, *year_capacity)
                for tech in (1, 2)
                for year_capacity in [(2025, 2), (2030, 8)]
            )
        ),
        table("learningrate", (2, 0.125)),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2, -1, 1, 0.5, None),
        (2, 1, None, None, None, 0.125),
    ]


def test_levelized_cost_curve_breaks_ties_by_site_key(spark, table):
    sites = {1: (0.5, 8660), 2: (0.25, 4280), 3: (0.5, 4280), 4: (0, 1)}
    schema = "region long, tech long, step long, mean_factor double"
    result_df = costs.levelized_cost_curve(
        create_df(
            spark,
            schema,
            [(region, 1, 1, factor) for region, (factor, _) in sites.items()],
        ),
        table("supplycurve", *((region, 1, 1, 2030, 2) for region in sites)),
        table("capcost", *((region, 1, 2030, 1, 400) for region in sites)),
        table(
            "fomcost",
            *((region, 1, 1, fixed_cost) for region, (_, fixed_cost) in sites.items())
        ),
        capital_charge=0.25,
    )
    assert collect_sorted_rows(
        result_df, "position", "region", "cost", "cum_energy"
    ) == [
        (1, 3, 1, 8760),
        (2, 1, 2, 17520),
        (3, 2, 2, 21900),
    ]


def test_price_residual_tolerance_is_inclusive(table):
    base_prices = pack_daily_prices(table, 1, 1, 1, None)
    test_prices = pack_daily_prices(table, 1.5, 0, None, 2, name="testprices")
    assert collect_sorted_rows(
        prices.price_residuals(base_prices, test_prices, 0.5),
        "hour",
        "residual",
        "status",
    ) == [
        (1, 0.5, "match"),
        (2, -1, "differs"),
        (3, None, "base_only"),
        (4, None, "test_only"),
    ]


def test_capture_price_is_generation_weighted_and_null_for_zero_generation(table):
    factors = table(
        "capfactorvre",
        (1, 1, 1, 1, 0.25),
        (1, 1, 1, 2, 0.75),
        (1, 1, 1, 3, 1),
        (2, 1, 1, 1, 0),
    )
    supply = table("supplycurve", (1, 1, 1, 2030, 4), (1, 2, 1, 2030, 4))
    generation = renewables.generation_days(
        pack_days(factors, SITE_KEYS, "capfactorvre"), supply
    )
    assert collect_sorted_rows(
        prices.capture_price(generation, pack_daily_prices(table, 10, 30))
    ) == [
        (1, 1, 2030, 2, 4, 20, 25, 1.25),
        (1, 2, 2030, 1, 0, 10, None, None),
    ]


def test_storage_spread_uses_complete_days_and_rounds_hours_up(table):
    daily_prices = pack_daily_prices(table, *range(24), *[10] * 24, 1000)
    efficiency = table("batteryefficiency", (1, 0.5), (2, 1), (3, 1), (4, 1.5))
    hours = table("hourstobuy", (1, 1.5), (2, 12), (3, 13), (4, 1))
    assert collect_sorted_rows(
        prices.storage_spread(daily_prices, efficiency, hours)
    ) == [
        (1, 2030, 1, 2, 2.875, 10.75),
        (1, 2030, 2, 2, 6, 12),
    ]


def test_coincident_peak_breaks_ties_by_earliest_hour(table):
    load = table(
        "baseload", (1, 1, 6), (1, 2, 3), (2, 1, 2), (2, 2, 4), (3, 2, 1), (4, 1, 0)
    )
    assert collect_sorted_rows(demand.coincident_peak(load)) == [
        (1, 1, 6, 6, 1, 0.75),
        (2, 1, 2, 4, 0.5, 0.25),
        (3, 1, None, 1, None, None),
        (4, 1, 0, 0, None, 0),
    ]


def test_time_slices_wrap_at_day_boundary(table):
    load = table("baseload", (1, 4, 1), (1, 25, 3), (1, 5, 0), (1, 0, 2))
    factor_by_hour = {4: 1, 25: 0.5, 5: 0.25, 0: 0.125, 6: 1}
    factors = table(
        "capfactorvre",
        *((1, 1, 1, hour, factor) for hour, factor in factor_by_hour.items())
    )
    result_df = demand.time_slices(
        pack_days(load, ["region"], "load"),
        pack_days(factors, SITE_KEYS, "capfactorvre"),
    )
    assert collect_sorted_rows(result_df.drop(*SITE_KEYS)) == [
        (1, 2, 2, 0.75, 0.625),
        (2, 1, 0, 0.25, None),
        (6, 1, 2, 0.125, 0.125),
    ]


def test_curtailed_share_is_at_most_one_with_negative_load_or_generation(spark):
    rows = [(1, 2, 8), (1, 4, 4), (2, -3, 5), (2, 1, -1), (3, 1, 0)]
    net_load = create_df(spark, "region long, load double, generation double", rows)
    net_load = net_load.selectExpr("*", "2030 AS year", "load - generation AS net_load")
    assert collect_sorted_rows(
        adequacy.renewable_curtailment(net_load).drop("year")
    ) == [
        (1, 1, 12, 6, 6, 0.5),
        (2, 1, 5, 5, 5, 1),
        (3, 0, 0, 0, 0, None),
    ]
