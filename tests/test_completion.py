"""Tests for imputing missing parameters with the median of the nearest comparable values."""

import math
import random
from statistics import median

from gridprep.catalog import MODEL_CATALOG
from gridprep.model.completion import complete, gap_report, required_keys
from gridprep.operators import medians
from gridprep.sources.package import Package
from gridprep.sources.store import Store
from tests.support import clean, create_df, collect_sorted_rows

ROWS = {
    "supplycurve": [
        *((region, 1, 9, 2030, 5) for region in (1, 2, 5)),
        (1, 2, 1, 2030, 5),
        (1, 3, 1, 2030, 0),
    ],
    "tranlimit": [
        (1, 2, 1, 2030, 9),
        (2, 1, 1, 2030, 9),
        (2, 3, 1, 2035, 9),
        (5, 4, 1, 2030, 0),
    ],
    "fomcost": [
        *(
            (1, 1, step, cost)
            for step, cost in [(1, 10), (2, 15), (2, 20), (9, math.nan)]
        ),
        (3, 1, 1, 40),
        (4, 1, 1, 80),
    ],
    "trancost": [(1, 2, 2030, 3)],
    "baseload": [(1, 1, 7), (5, 1, 7), (6, 1, None), (7, None, 7)],
    "reservemargin": [(1, 0.25)],
}


def test_imputes_from_nearest_scope_with_donors(spark, tmp_path):
    package = Package(
        spark, MODEL_CATALOG, lambda name: clean(spark, name, *ROWS.get(name, []))
    )
    store = Store(spark, tmp_path)
    keys_by_resource = required_keys(package)
    complete(store, package, keys_by_resource)
    report_df = gap_report(store, MODEL_CATALOG.only(*keys_by_resource))
    assert collect_sorted_rows(
        report_df.filter("resource NOT IN ('supplyprice', 'capcostinitial')")
    ) == [
        ("fomcost", "1|1|9", "region", 2, 15),
        ("fomcost", "1|2|1", "none", 0, None),
        ("fomcost", "2|1|9", "neighbours", 3, 20),
        ("fomcost", "5|1|9", "system", 4, 30),
        ("reservemargin", "5", "system", 1, 0.25),
        ("trancost", "2|1|2030", "neighbours", 1, 3),
        ("trancost", "2|3|2035", "none", 0, None),
    ]
    margins = collect_sorted_rows(store.read("reservemargin"))
    assert margins == [(1, 0.25, "known", None), (5, 0.25, "system", 1)]
    assert collect_sorted_rows(store.read("unfilled").groupBy("resource").count()) == [
        ("capcostinitial", 4),
        ("fomcost", 1),
        ("supplyprice", 16),
        ("trancost", 1),
    ]


def test_pooled_medians_are_exact_without_replicating_large_shared_group(
    cluster_like, monkeypatch
):
    rng = random.Random(0)
    ranked_counts = []
    original_ranked = medians._ranked
    groups = {i: [rng.randint(-9, 60) for _ in range(i % 6)] for i in range(1, 60)}
    groups[0] = [rng.randint(0, 500) / 10 for _ in range(5001)]
    pools = {i: {*rng.sample(range(1, 60), i % 4), *[0] * (i % 3)} for i in range(300)}
    pools[-1] = set(groups)

    def spy_ranked(df, by):
        ranked_df = original_ranked(df, by)
        ranked_counts.append(ranked_df.count())
        return ranked_df

    monkeypatch.setattr(medians, "_ranked", spy_ranked)
    group_rows, pool_rows = (
        [(key, x) for key in mapping for x in mapping[key]]
        for mapping in (groups, pools)
    )
    medians_df = medians.pooled_medians(
        create_df(cluster_like, "stock long, value double", group_rows),
        create_df(cluster_like, "pool long, stock long", pool_rows),
    )
    values = {
        pool: [x for group in members for x in groups[group]]
        for pool, members in pools.items()
    }
    assert collect_sorted_rows(medians_df) == sorted(
        (pool, len(x), median(x)) for pool, x in values.items() if x
    )
    assert sum(ranked_counts) < 2 * sum(map(len, groups.values()))
