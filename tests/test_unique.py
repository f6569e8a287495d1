"""Tests for duplicate key detection without a full group-by, using synthetic defects."""

import math

import pytest

from gridprep.catalog import MODEL_CATALOG
from gridprep.quality import integrity
from gridprep.sources.package import Package
from gridprep.sources.stored import save_package
from tests.support import clean, get_physical_plan, collect_sorted_rows


def package(spark, **rows):
    return Package(
        spark, MODEL_CATALOG.only(*rows), lambda name: clean(spark, name, *rows[name])
    )


def find_duplicate_keys(source):
    return integrity.check_unique(source.long_tables(source.catalog))


@pytest.mark.parametrize("shared_table", [False, True])
def test_duplicate_counts_are_exact_for_edge_case_keys_and_measures(
    spark, tmp_path, shared_table
):
    values_by_year = {
        -(2**62): [1, 2],
        -1: [0.0, -0.0],
        0: [math.nan, math.nan, None],
        1: [7],
        15: [0.0, -0.0, math.nan, math.inf],
        16: [None, None],
        63: [7],
        None: [1, 1],
    }
    source = package(
        spark,
        loadscalar=[
            (year, value) for year, values in values_by_year.items() for value in values
        ],
        endusebaseshares=[
            ("a", 1),
            ("a", 2),
            ("A", 1),
            ("a ", 1),
            (None, 1),
            (None, 1),
        ],
        ramprate=[(1, 1), *[(2, 1)] * 100],
    )
    assert collect_sorted_rows(
        find_duplicate_keys(
            save_package(source, f"{tmp_path}/p") if shared_table else source
        )
    ) == [
        ("endusebaseshares", "a", 2, 2),
        ("loadscalar", "-1", 2, 1),
        ("loadscalar", str(-(2**62)), 2, 2),
        ("loadscalar", "0", 3, 1),
        ("loadscalar", "15", 4, 3),
        ("loadscalar", "16", 2, 0),
        ("ramprate", "2", 100, 1),
    ]


def test_tables_without_duplicates_skip_aggregation(spark):
    duplicates_df = find_duplicate_keys(
        package(spark, baseload=[(1, hour, 1) for hour in range(99)], loadscalar=[])
    )
    assert duplicates_df.columns == ["resource", "key_text", "n_rows", "n_values"]
    assert "Aggregate" not in get_physical_plan(duplicates_df)
    assert collect_sorted_rows(duplicates_df) == []


def test_duplicate_prefilter_uses_shuffled_hash_join_without_sort(cluster_like):
    duplicates_df = find_duplicate_keys(
        package(cluster_like, baseload=[(1, hour, 1) for hour in (*range(99), 5)])
    )
    plan = get_physical_plan(duplicates_df)
    assert "ShuffledHashJoin [_stretch" in plan
    assert "Sort" not in plan and "Broadcast" not in plan
    assert collect_sorted_rows(duplicates_df) == [("baseload", "1|5", 2, 1)]
