"""Tests for merit-order dispatch with offers partitioned into blocks."""

import re

import pytest

from gridprep.model import dispatch
from gridprep.operators.days import pack_days
from gridprep.operators.ordering import into_blocks
from tests.support import clean, get_physical_plan, collect_sorted_rows


def test_offers_are_ranked_without_their_hourly_factors(table, monkeypatch):
    ranked_schemas = []

    def spy_into_blocks(df, *args):
        ranked_schemas.append(df.schema.simpleString())
        return into_blocks(df, *args)

    monkeypatch.setattr(dispatch, "into_blocks", spy_into_blocks)
    loads_df = table("baseload", (1, 1, 8.0), (1, 2, 30.0), (1, 4, 5.0), (2, 2, -1.0))
    factors_df = table("capfactorvre", (14, 1, 1, 1, 0.5))
    result_df = dispatch.unserved_load(
        pack_days(loads_df, ["region"], "load"),
        table("loadscalar", (2030, 1.0)),
        pack_days(factors_df, ["tech", "region", "step"], "capfactorvre"),
        table("supplycurve", *((1, tech, 1, 2030, 10.0) for tech in (1, 2, 14))),
        table(
            "supplyprice",
            *(
                (1, 1, tech, 1, 2030, price)
                for tech, price in ((14, 1.0), (1, 2.0), (2, 3.0))
            )
        ),
        table("tranlimit", (2, 1, 1, 2030, 4.0)),
        {1: 1, 2: 1, 3: 1, 4: 2},
        offers_per_block=1,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2030, 1, 38, 28, 4, 6, 61),
        (1, 2030, 2, 5, 0, 0, 5, 0),
        (2, 2030, 1, 0, 0, 0, 0, 0),
    ]
    assert ranked_schemas and not any("array" in schema for schema in ranked_schemas)


def dispatch_edge_case_regions(spark, offers_per_block):
    """Run dispatch for regions 1 (offers), 2 (imports only), 3 (neither), 4 (no load) and null."""
    loads = [(region, 1, 25.0) for region in (1, 2, 3, None)] + [
        (1, 1, 3.0),
        (1, 3, 5.0),
    ]
    sites = [(region, tech) for region in (1, 4, None) for tech in (1, 2, 3)]
    years = (2030, 2035)
    return dispatch.unserved_load(
        pack_days(clean(spark, "baseload", *loads), ["region"], "load"),
        clean(spark, "loadscalar", (2030, 1.0), (2035, 2.0)),
        pack_days(
            clean(spark, "capfactorvre", (1, 1, 1, 1, 0.5)),
            dispatch.SITE_KEYS,
            "capfactorvre",
        ),
        clean(
            spark,
            "supplycurve",
            *((r, t, 1, year, 10.0) for r, t in sites for year in years)
        ),
        clean(
            spark,
            "supplyprice",
            *((r, 1, t, 1, year, t) for r, t in sites for year in years)
        ),
        clean(
            spark,
            "tranlimit",
            (1, 2, 1, 2030, 4),
            (2, 1, 1, 2035, 6),
            (1, None, 1, 2030, 9),
        ),
        {1: 1, 2: 1, 3: 1},
        offers_per_block,
    )


@pytest.mark.parametrize("offers_per_block", [1, 2, 1024])
def test_block_size_does_not_affect_results(cluster_like, offers_per_block):
    assert collect_sorted_rows(
        dispatch_edge_case_regions(cluster_like, offers_per_block)
    ) == [
        (None, 2030, 1, 25, 0, 0, 25, 0),
        (None, 2035, 1, 50, 0, 0, 50, 0),
        (1, 2030, 1, 30, 30, 0, 0, 65),
        (1, 2035, 1, 60, 35, 6, 19, 75),
        (2, 2030, 1, 25, 0, 4, 21, 0),
        (2, 2035, 1, 50, 0, 0, 50, 0),
        (3, 2030, 1, 25, 0, 0, 25, 0),
        (3, 2035, 1, 50, 0, 0, 50, 0),
    ]


def test_hourly_demand_per_year_is_not_shuffled(cluster_like, capsys):
    dispatch_edge_case_regions(cluster_like, 1024).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        re.search(r"\b(demand|wanted)#", columns) for columns in shuffle_inputs
    )


def test_shuffle_of_offers_with_factors_is_reused(cluster_like):
    result_df = dispatch_edge_case_regions(cluster_like, 1)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[[^]]*\boffer#", final_plan)
