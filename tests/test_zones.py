import numpy as np
import pytest

from gridprep.catalog import MODEL_CATALOG
from gridprep.model.zones import merge_regions
from gridprep.operators.days import pack_days
from gridprep.plans.demand.jobs import peak_requirement
from gridprep.plans.network.jobs import reduce_to_zones
from gridprep.plans.supply.jobs import hydro_availability
from tests.support import (
    assert_same_rows,
    clean,
    collect_sorted_rows,
    run_sql,
    select,
    to_tuples,
)
from tests.test_graphs import find_reachable_nodes


def test_merges_only_similar_and_strongly_linked_regions(spark):
    """Region 4 differs in load shape and 5 in prices. Region 6 has a weak link and 7 has none."""
    region_hours = [(region, hour) for region in range(1, 8) for hour in range(1, 25)]
    load = [
        (r, hour, (1 + 40 * (hour == 3)) if r == 4 else 10 * r)
        for r, hour in region_hours
    ]
    prices = [(r, 2030, hour, 300 if r == 5 else 30) for r, hour in region_hours]
    limits = [(1, 2, 50), (3, 2, 50), (3, 4, 50), (1, 5, 50), (1, 6, 0.1)]
    merged_df = merge_regions(
        pack_days(clean(spark, "baseload", *load), ["region"], "load"),
        pack_days(
            clean(spark, "baseelecprice", *prices), ["region", "year"], "price_wt"
        ),
        clean(
            spark,
            "tranlimit",
            *((src, dst, 1, 2030, limit) for src, dst, limit in limits),
        ),
    )
    assert collect_sorted_rows(merged_df) == [(2, 1), (3, 1)]


def test_chain_and_star_graphs_of_similar_regions_each_merge_into_one_zone(spark):
    links = [(r, r + 1) for r in range(1, 32)] + [(100, r) for r in range(101, 140)]
    region_hours = [
        (region, hour)
        for region in {r for link in links for r in link}
        for hour in (1, 2)
    ]
    load = clean(spark, "baseload", *((*key, 10) for key in region_hours))
    prices = clean(
        spark,
        "baseelecprice",
        *((region, 2030, hour, 30) for region, hour in region_hours),
    )
    inputs = (
        pack_days(load, ["region"], "load"),
        pack_days(prices, ["region", "year"], "price_wt"),
        clean(spark, "tranlimit", *((*link, 1, 2030, 5) for link in links)),
    )
    assert collect_sorted_rows(merge_regions(*inputs)) == [
        (dst, 1 if dst < 100 else 100) for _, dst in links
    ]
    assert collect_sorted_rows(merge_regions(*inputs, min_strength=0.6)) == []


@pytest.fixture(scope="module")
def reduced(spark, small, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("zones") / "package"
    regions = reduce_to_zones(spark, small, output_dir).toPandas()
    assert regions["n_regions"].equals(
        regions.groupby("zone")["region"].transform("size")
    )
    return output_dir, regions.set_index("region")["zone"]


def test_zones_reduce_region_count_and_are_connected(small, reduced):
    _, zone_by_region = reduced
    assert zone_by_region.nunique() <= 0.7 * len(zone_by_region)
    links = to_tuples(
        select(small, "FROM clean_tranlimit WHERE value > 0"), "region", "region1"
    )
    intra_zone_links = [
        (src, dst)
        for src, dst in set(links)
        if zone_by_region[src] == zone_by_region[dst]
    ]
    for zone, members in zone_by_region.groupby(zone_by_region):
        assert find_reachable_nodes(zone, intra_zone_links) == set(members.index)


@pytest.mark.parametrize(
    "name", ["baseload", "supplycurve", "tranlimit", "tranlimitcapint"]
)
def test_additive_measures_are_summed_by_zone(small, reduced, name):
    output_dir, zone_by_region = reduced
    before, after = (
        select(folder, f"SELECT * FROM clean_{name}") for folder in (small, output_dir)
    )
    before["region"] = before["region"].map(zone_by_region)
    if name == "tranlimit":
        before = before.assign(region1=before["region1"].map(zone_by_region)).query(
            "region != region1"
        )
    keys = MODEL_CATALOG[name].key_columns
    np.testing.assert_allclose(
        after.sort_values(keys), before.groupby(keys).sum().reset_index()
    )


def test_zones_preserve_seasonal_hydro_availability(spark, small, reduced):
    output_dir, zone_by_region = reduced
    before, after = (
        hydro_availability(spark, folder).toPandas() for folder in (small, output_dir)
    )
    before["region"] = before["region"].map(zone_by_region)
    totals = (
        pdf.groupby(["region", "season"])["available"].sum().to_dict()
        for pdf in (before, after)
    )
    expected, actual = (
        {key: value for key, value in total.items() if value} for total in totals
    )
    assert actual == pytest.approx(expected)


def test_resource_keys_are_preserved_and_means_stay_in_range(small, reduced):
    output_dir, zone_by_region = reduced
    averaged_resources = {
        "capfactorvre",
        "baseelecprice",
        "testprices",
        "supplyprice",
        "capcost",
        "h2price",
    }
    for resource in MODEL_CATALOG.only(
        *averaged_resources, "reservemargin", "tranlimitgenint"
    ):
        keys = resource.key_columns
        before = select(small, f"FROM clean_{resource.name}").replace(
            {"region": zone_by_region.to_dict()}
        )
        after = (
            select(output_dir, f"SELECT * FROM raw_{resource.name}")
            .set_index(keys)
            .sort_index()
        )
        bounds = before.groupby(keys)["value"].agg(["min", "max"])
        assert after.index.equals(bounds.index), resource.name
        assert after["value"].between(bounds["min"] - 1e-9, bounds["max"] + 1e-9).all()


@pytest.mark.parametrize("table", ["model_params", "tech_subsets"])
def test_tables_without_regions_are_copied_unchanged(small, reduced, table):
    assert_same_rows(
        run_sql(reduced[0], f"FROM {table}"), run_sql(small, f"FROM {table}")
    )


def test_jobs_run_on_the_zonal_package(spark, reduced):
    output_dir, zone_by_region = reduced
    assert {row.region for row in peak_requirement(spark, output_dir).collect()} <= set(
        zone_by_region
    )
