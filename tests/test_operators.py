import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from gridprep.operators.axes import collect_bounded, repeat_along
from gridprep.operators.days import (
    filter_complete_days,
    hourly_vectors,
    unpack_non_null_hours,
    pack_days,
)
from gridprep.operators.keys import conform_keys, max_per_key, latest_per_key
from gridprep.operators.ordering import (
    exact_median,
    into_blocks,
    median_bracket,
    running_minimum,
    running_total,
    versions,
)
from gridprep.operators.series import hourly_runs, interpolate
from gridprep.operators.skew import (
    grid_join,
    range_salted_join,
    salt_by,
    salted_join,
    with_group_aggregates,
)
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def skewed(cluster_like):
    """Return a 3,000-row DataFrame in which hot key 0 has more than half the rows."""
    return cluster_like.range(1, 3001).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 41) AS key", "double(pmod(hash(id), 50)) AS value"
    )


def count_hot_key_tasks(df):
    key_partitions = df.select("key", spark_partition_id()).collect()
    return len({partition_id for key, partition_id in key_partitions if key == 0})


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5)) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_bounded(spark.range(6), 5)


def test_repeat_along_replicates_rows_per_axis_value(spark):
    axis = create_df(
        spark, "year long, scalar double", [(2**60 + 1, 0.1), (2030, None)]
    )
    assert collect_sorted_rows(repeat_along(spark.range(1), axis)) == [
        (0, 2030, None),
        (0, 2**60 + 1, 0.1),
    ]
    assert repeat_along(spark.range(3), axis.limit(0)).count() == 0


def test_strict_conform_keys_raises_even_on_count(spark):
    df = create_df(spark, "tech double", [(13.0,), (None,), (13.5,)])
    assert collect_sorted_rows(conform_keys(df, ["tech"])) == [(None,), (None,), (13,)]
    assert collect_sorted_rows(conform_keys(df.limit(2), ["tech"], strict=True)) == [
        (None,),
        (13,),
    ]
    with pytest.raises(Exception, match="key tech is not a whole number: 13.5"):
        conform_keys(df, ["tech"], strict=True).count()


def test_max_per_key_keeps_largest_finite_value(spark):
    rows = [
        (1.0, 2.0),
        (1.0, 3.0),
        (1.0, math.nan),
        (1.5, 9.0),
        (None, 9.0),
        (2.0, math.inf),
    ]
    df = create_df(spark, "key double, value double", rows)
    assert collect_sorted_rows(max_per_key(df, ["key"], "value")) == [(1, 3.0)]
    assert collect_sorted_rows(max_per_key(df, ["key"], "value", True)) == [
        (1, 3.0),
        (2, None),
    ]


def test_latest_per_key_keeps_latest_row_with_null_value(spark):
    rows = [(1, 5.0, 1), (1, None, 2), (1, 9.0, None)]
    df = create_df(spark, "key long, value double, at long", rows)
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["at"])) == [(1, None, 2)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    cluster_like, skewed, how
):
    lookup_df = cluster_like.range(30).selectExpr("id AS key", "id * 2 AS fact")
    joined = salted_join(skewed, lookup_df, ["key"], salt_by("id", 100), how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert count_hot_key_tasks(joined) > 1


def test_grid_join_matches_plain_join_and_distributes_only_hot_key(skewed):
    right_df = skewed.filter("id < 60").selectExpr("key", "id AS other")
    joined = grid_join(skewed, right_df, ["key"], n_salts=4)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(right_df, "key")
    )
    assert count_hot_key_tasks(joined) > 1
    assert joined.filter("key = 7").select(spark_partition_id()).distinct().count() == 1


def test_range_salted_join_preserves_rows_and_distributes_hot_key(skewed):
    df = skewed.replace({1: -5, 3: 10**15}, subset="id")
    groups = df.groupBy("key").agg(F.max("id").alias("last"))
    joined = range_salted_join(df, groups, ["key"], "id", "last", 100)
    assert collect_sorted_rows(joined, *df.columns) == collect_sorted_rows(df)
    assert count_hot_key_tasks(joined) > 1


def test_group_aggregates_match_window_function(skewed):
    actual = with_group_aggregates(
        skewed, ["key"], salt_by("id"), F.sum("value").alias("total")
    )
    expected = skewed.select("id", F.sum("value").over(Window.partitionBy("key")))
    assert collect_sorted_rows(actual, "id", "total") == collect_sorted_rows(expected)
    assert count_hot_key_tasks(actual) > 1


def test_blocks_have_bounded_size_and_follow_sort_order(skewed):
    rows = collect_sorted_rows(
        into_blocks(skewed, ["key", "id"], 70), "key", "id", "block"
    )
    blocks = [block for _, _, block in rows]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) == 70


def test_running_total_matches_window_function(skewed):
    order = [desc("value"), "id"]
    window = Window.partitionBy("key").orderBy(*order)
    cum_sum = F.sum("value").over(window)
    expected = skewed.select(
        "id", row_number().over(window), cum_sum - col("value"), cum_sum
    )
    actual = running_total(skewed, ["key"], order, "value", block_rows=70)
    assert collect_sorted_rows(
        actual, "id", "position", "cum_from", "cum_to"
    ) == collect_sorted_rows(expected)


def test_running_minimum_matches_window_function(skewed):
    df = skewed.withColumn("value", col("value") * 20 - col("id"))
    preceding_window = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    actual = running_minimum(df, [], ["id"], "value", block_rows=70)
    expected = df.select("id", F.min("value").over(preceding_window))
    assert collect_sorted_rows(actual, "id", "least_before") == collect_sorted_rows(
        expected
    )


def test_versions_continue_across_blocks(cluster_like):
    rng, rows, expected = random.Random(0), [], []
    for key in range(5):
        runs = [
            [rng.choice([None, 1.0, 2.0])] * rng.choice([1, 2, 20]) for _ in range(40)
        ]
        values = [value for run in runs for value in run]
        rows += [(key, i, value) for i, value in enumerate(values)]
        starts = [
            i for i, value in enumerate(values) if i == 0 or value != values[i - 1]
        ]
        intervals = enumerate(zip(starts, [*starts[1:], None]), 1)
        expected += [
            (key, start, values[start], version, end)
            for version, (start, end) in intervals
        ]
    history = create_df(cluster_like, "key long, at long, value double", rows)
    assert (
        collect_sorted_rows(versions(history, ["key"], "at", "value", block_rows=7))
        == expected
    )


def test_exact_median_handles_varied_group_sizes_and_ties(spark):
    rng = random.Random(0)
    groups = [
        [rng.gauss(0, 1) for _ in range(size)] for size in (1, 2, 3, 1000, 1001, 20_000)
    ]
    groups += [[0.0] * 5000 + [1.0] * 5000, [7.0] * 3001, [-0.0, 0.0, 1.0]]
    rows = [(group, value) for group, members in enumerate(groups) for value in members]
    df = create_df(spark, "group long, value double", rows).repartition(7)
    brackets = df.groupBy("group").agg(median_bracket("value").alias("bracket"))
    medians = exact_median(df, ["group"], "value", brackets)
    assert collect_sorted_rows(medians) == list(
        enumerate(map(statistics.median, groups))
    )


def test_pack_days_round_trips_any_hour(spark):
    hours = [-(2**63), -24, -1, 0, *range(1, 26), 9999, 2**63 - 1]
    rows = [(1, hour, float(i)) for i, hour in enumerate(hours)]
    df = create_df(spark, "key long, hour long, value double", [*rows, (1, 0, -9.0)])
    days = pack_days(df, ["key"], "value")
    assert collect_sorted_rows(unpack_non_null_hours(days, "value")) == rows
    assert collect_sorted_rows(filter_complete_days(days, "value"), "day") == [(0,)]
    vectors = hourly_vectors(days, ["key"], "value", [0, 25, 26, 70])
    assert collect_sorted_rows(vectors) == [(1, [3, 28, None, None])]


def test_hourly_runs_split_at_missing_hour(spark):
    df = create_df(
        spark,
        "key long, hour long",
        [(1, hour) for hour in (-1, 0, 1, 3, 4, 6, 7, 8, 9)],
    )
    assert collect_sorted_rows(hourly_runs(df, ["key"], 3)) == [
        (1, -1, 1, 3),
        (1, 6, 9, 4),
    ]


def test_interpolation_uses_neighbours_outside_the_domain(spark):
    observed = [(1, -1, 0.0), (1, 3, 8.0), (2, 9, 5.0), (2, 11, 6.0)]
    df = create_df(spark, "key long, at long, value double", observed)
    assert collect_sorted_rows(
        interpolate(df, ["key"], "at", "value", range(1, 5))
    ) == [
        (1, 1, 4.0, "interpolated"),
        (1, 2, 6.0, "interpolated"),
        (1, 3, 8.0, "observed"),
        (1, 4, 8.0, "extended"),
        *((2, i, 5.0, "extended") for i in range(1, 5)),
    ]
