"""Tests for sketches, sampling and iterative fitting against exact counts and reference code."""

import numpy as np
import pandas as pd
import pytest

from gridprep.operators.sampling import is_sampled
from gridprep.model import enduse
from gridprep.operators.days import pack_days
from gridprep.plans.demand.jobs import balance_enduse_load
from gridprep.plans.economics.jobs import approx_price_quantiles
from gridprep.plans.quality.jobs import approx_key_counts
from tests.support import collect_sorted_rows, select


@pytest.fixture(params=["small", "awkward"])
def package(request):
    return request.getfixturevalue(request.param)


def test_price_quantiles_are_within_rank_error_bound(spark, package):
    prices = select(
        package, "SELECT year, price_wt FROM baseelecprice WHERE isfinite(price_wt)"
    )
    actual = (
        approx_price_quantiles(spark, package).orderBy("year", "percentile").toPandas()
    )
    assert set(actual["year"]) == set(prices["year"].dropna())
    for year, quantiles in actual.groupby("year"):
        values = prices["price_wt"][prices["year"] == year].to_numpy()
        assert quantiles["percentile"].tolist() == [1, 5, 25, 50, 75, 95, 99]
        assert quantiles["price"].is_monotonic_increasing
        for row in quantiles.itertuples():
            assert row.n_prices == len(values) and row.price in values
            assert 100 * np.mean(values < row.price) <= row.percentile + 0.1
            assert 100 * np.mean(values <= row.price) >= row.percentile - 0.1


def test_approx_key_counts_are_within_tolerance(spark, package):
    actual = (
        approx_key_counts(spark, package).toPandas().set_index("resource").sort_index()
    )
    expected = select(
        package,
        f"""SELECT coalesce(resource, 'all') AS name, count(*) AS n_rows,
                   count(DISTINCT (resource, key_text)) AS n_keys,
                   count(DISTINCT region) AS n_regions
            FROM all_raw_rows WHERE key_text IS NOT NULL AND resource IN {tuple(actual.index)}
            GROUP BY ROLLUP (resource) ORDER BY name""",
    ).set_index("name")
    assert len(actual) == 8
    assert actual["n_rows"].tolist() == expected["n_rows"].tolist()
    np.testing.assert_allclose(actual, expected, rtol=0.03)


def test_sample_is_stable_when_regions_are_added(spark):
    small_sample, large_sample = (
        collect_sorted_rows(spark.range(n).where(is_sampled("id", 0.2, 0)))
        for n in (100, 10_000)
    )
    assert small_sample == large_sample[: len(small_sample)]
    assert abs(len(large_sample) - 2000) <= 160


def reference_fit(cells):
    seed_matrix = cells.pivot(index="hour", columns="enduse_cat", values="share")
    loads = cells.groupby("hour")["load"].max()
    shares = cells.groupby("enduse_cat")["base"].max()
    values = seed_matrix.to_numpy(copy=True)
    targets = (loads.sum() * shares / shares.sum()).to_numpy()
    for _ in range(200):
        values *= targets / np.nansum(values, axis=0)
        values *= (loads.to_numpy() / np.nansum(values, axis=1))[:, None]
        if (np.abs(np.nansum(values, axis=0) / targets - 1) <= 1e-9).all():
            break
    return (
        pd.DataFrame(values, seed_matrix.index, seed_matrix.columns)
        .stack(future_stack=True)
        .dropna()
    )


def test_enduse_balancing_matches_per_region_reference_fit(spark, package):
    cells = select(
        package,
        """SELECT region, hour, enduse_cat, l.value AS load, s.value AS share, b.value AS base
           FROM clean_baseload l
           JOIN clean_enduseshapes s USING (hour)
           JOIN clean_endusebaseshares b USING (enduse_cat)
           WHERE least(l.value, s.value, b.value) > 0""",
    )
    expected = pd.concat(
        {region: reference_fit(group) for region, group in cells.groupby("region")}
    )
    actual = balance_enduse_load(spark, package).toPandas()
    loads = actual.set_index(["region", "hour", "enduse_cat"])["load"].sort_index()
    assert loads.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(loads, expected, rtol=1e-8)
    allocated_loads, input_loads = (
        pdf.groupby(["region", "hour"])["load"] for pdf in (actual, cells)
    )
    np.testing.assert_allclose(allocated_loads.sum(), input_loads.max())


def test_strict_balancing_raises_on_infeasible_shares(table):
    days_df = pack_days(table("baseload", (1, 1, 10), (1, 2, 10)), ["region"], "load")
    shares_df = table("endusebaseshares", ("heat", 0.9), ("light", 0.1))
    shapes_df = table("enduseshapes", (1, "heat", 1), (2, "light", 1))
    with pytest.raises(Exception, match="out of balance after 200 passes"):
        enduse.balance_enduse_load(days_df, shares_df, shapes_df).collect()
    unconverged_df = enduse.balance_enduse_load(
        days_df, shares_df, shapes_df, strict=False
    )
    assert collect_sorted_rows(unconverged_df, "load") == [(pytest.approx(10),)] * 2
