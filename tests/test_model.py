"""Test the model's formulas on cases small enough to verify by hand."""

import pytest

from gridprep.model import adequacy, costs, demand, offers, prices, renewables
from gridprep.operators.days import pack_days
from gridprep.quality.integrity import check_coverage
from tests.support import clean, collect_sorted_rows

EXAMPLE = {
    "baseload": [(1, 1, 10), (1, 2, 20), (1, 4, 20)],
    "loadscalar": [(2025, 1), (2026, 1.5)],
    "reservemargin": [(1, 0.25)],
    "supplycurve": [(1, 1, 1, 2025, 16), (1, 13, 1, 2025, 8), (1, 1, 1, 2026, 40)],
    "capfactorvre": [(13, 1, 1, 1, 0.5), (13, 1, 1, 2, 0.25)],
    "supplyprice": [(1, 1, 1, 1, 2025, 30), (1, 1, 13, 1, 2025, 0)],
    "endusebaseshares": [("heat", 0.25), ("other", 0.75)],
    "endusescalar": [(2026, "heat", 0.5)],
    "enduseshapes": [(1, "heat", 0.75), (2, "heat", 0.25)],
    "capcostinitial": [(1, 1, 1, 1000)],
    "learningrate": [(1, 0.2)],
    "supplycurvelearning": [(1, 10)],
    "baseelecprice": [(1, 2025, 1, 30), (1, 2025, 2, 60)],
    "ramprate": [(1, 0.5)],
}


@pytest.fixture
def tables(spark):
    return lambda *names: [clean(spark, name, *EXAMPLE[name]) for name in names]


@pytest.fixture
def daily(tables):
    def pack_table(name):
        (df,) = tables(name)
        return pack_days(df, df.drop("hour").columns[:-1], df.columns[-1])

    return pack_table


@pytest.fixture
def load(tables, daily):
    return demand.project_load(daily("baseload"), *tables("loadscalar"))


def test_end_use_growth_changes_daily_load_shape(tables, daily):
    end_uses = tables("endusebaseshares", "endusescalar", "enduseshapes")
    projected = demand.project_enduse_load(daily("baseload"), *end_uses)
    assert collect_sorted_rows(projected, "hour", "load") == [
        (1, 14.6875),
        (2, 21.5625),
        (4, 20),
    ]


def test_peak_requirement_breaks_ties_by_earliest_hour(tables, load):
    assert collect_sorted_rows(
        adequacy.peak_requirement(load, *tables("reservemargin", "supplycurve"))
    ) == [
        (1, 2025, 2, 20, 25, 24, -1),
        (1, 2026, 2, 30, 37.5, 40, 2.5),
    ]


def test_load_duration_top_n_preserves_exceedance(load):
    curve = demand.load_duration(load, top=2).filter("year = 2025")
    assert collect_sorted_rows(curve, "position", "hour", "exceedance") == [
        (1, 2, 1 / 3),
        (2, 4, 2 / 3),
    ]


def test_generation_requires_capacity_and_capacity_factor(tables, daily):
    generation = renewables.vre_generation(
        daily("capfactorvre"), *tables("supplycurve")
    )
    assert collect_sorted_rows(generation) == [(1, 13, 2025, 1, 4), (1, 13, 2025, 2, 2)]


def test_ramp_is_null_after_missing_hour(tables, daily, load):
    generation = renewables.generation_days(
        daily("capfactorvre"), *tables("supplycurve"), ["region"]
    )
    net_load = adequacy.net_load(load, generation).filter("year = 2025")
    assert collect_sorted_rows(net_load, "net_load", "ramp") == [
        (6, None),
        (18, 12),
        (20, None),
    ]
    ramp_summary = adequacy.ramp_adequacy(net_load, *tables("supplycurve", "ramprate"))
    assert collect_sorted_rows(ramp_summary) == [(1, 2025, 1, 12, 8, 1)]


def test_capacity_credit_treats_missing_factor_as_zero(tables, daily, load):
    credit = adequacy.capacity_credit(
        load, daily("capfactorvre"), *tables("supplycurve"), 2
    )
    assert collect_sorted_rows(credit) == [(1, 13, 2025, 2, 8, 1, 0.125)]


def test_supply_stack_follows_merit_order_and_marginal_offer_sets_price(tables, load):
    stack = offers.supply_stack(*tables("supplycurve", "supplyprice"))
    merit_order = collect_sorted_rows(stack, "position", "tech", "cum_from", "cum_to")
    assert merit_order == [(1, 13, 0, 8), (2, 1, 8, 24)]
    offer_hours = offers.marginal_offers(stack, load)
    assert collect_sorted_rows(
        offer_hours, "tech", "hours_needed", "hours_marginal"
    ) == [(1, 3, 3), (13, 3, 0)]


def test_learning_rate_compounds_per_capacity_doubling(tables):
    inputs = tables(
        "capcostinitial", "supplycurve", "learningrate", "supplycurvelearning"
    )
    assert costs.learning_cost(*inputs).filter(
        "year = 2026"
    ).first().cost == pytest.approx(640)


def test_weighted_price_uses_hours_with_both_price_and_load(daily, load):
    weighted_mean = prices.weighted_price(daily("baseelecprice"), load)
    assert collect_sorted_rows(weighted_mean) == [(1, 2025, 50, 2)]


def test_coverage_defaults_to_all_observed_hours(spark):
    df = clean(spark, "baseload", (1, 1, None), (2, 2, 1), (None, 7, 1), (2, None, 1))
    assert collect_sorted_rows(check_coverage(df, ["region"], "hour")) == [
        (1, 2),
        (1, 7),
        (2, 1),
        (2, 7),
    ]
    assert collect_sorted_rows(check_coverage(df, ["region"], "hour", [1])) == [(2, 1)]
