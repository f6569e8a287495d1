"""Tests for aggregating generation across wind and solar sites."""

import re

from gridprep.model import SITE_KEYS
from gridprep.model.renewables import vre_generation
from gridprep.operators.days import pack_days
from gridprep.workspace import materialize
from tests.support import clean, get_physical_plan, collect_sorted_rows


def test_joins_site_capacity_and_aggregates_without_partitioning_by_step(cluster_like):
    sites = [*((1, step) for step in range(-3, 150)), (2, 1), (2, 700)]
    factors_df = clean(
        cluster_like,
        "capfactorvre",
        *((14, r, step, 5, float(step)) for r, step in sites)
    )
    supply_curve_df = clean(
        cluster_like,
        "supplycurve",
        *((r, 14, step, 2030, float(step)) for r, step in sites[1:])
    )
    generation_df = vre_generation(
        materialize(pack_days(factors_df, SITE_KEYS, "capfactorvre")), supply_curve_df
    )
    assert not re.search(
        r"hashpartitioning\([^)]*step#", get_physical_plan(generation_df)
    )
    assert collect_sorted_rows(generation_df) == [
        (region, 14, 2030, 5, sum(step * step for r, step in sites[1:] if r == region))
        for region in (1, 2)
    ]
