"""Test exact medians for small and large pools."""

import random
from statistics import median

from gridprep.operators import medians
from tests.support import create_df, collect_sorted_rows


def test_pooled_medians_ranks_only_groups_in_large_pools(spark, monkeypatch):
    ranked_groups = []
    original_ranked_medians = medians._ranked_medians

    def spy_ranked_medians(values, parts):
        ranked_groups.extend(collect_sorted_rows(values.select("stock").distinct()))
        return original_ranked_medians(values, parts)

    monkeypatch.setattr(medians, "_ranked_medians", spy_ranked_medians)
    rng = random.Random(0)
    sizes = {"a": 1, "b": 4, "c": 7, "d": 60, "e": 30, "f": 0, "g": 2}
    groups = {
        x: [float(rng.randrange(-9, 9)) for _ in range(n)] for x, n in sizes.items()
    }
    pools = ["a", "b", "ab", "bc", "d", "cd", "bf", "f", "g"]
    actual = medians.pooled_medians(
        create_df(
            spark,
            "stock string, value double",
            [(x, y) for x in groups for y in groups[x]],
        ),
        create_df(
            spark,
            "pool string, stock string",
            [(pool, x) for pool in pools for x in pool],
        ),
        small_pool=10,
    )
    pooled = {pool: [value for x in pool for value in groups[x]] for pool in pools}
    assert collect_sorted_rows(actual) == sorted(
        (pool, len(x), median(x)) for pool, x in pooled.items() if x
    )
    assert ranked_groups == [("b",), ("c",), ("d",)]
