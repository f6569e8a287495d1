"""Test splitting of oversized cells in nearest-neighbour search."""

import random

from pyspark.sql.functions import count_distinct, lit

from gridprep.operators.learning import neighbours
from tests.support import create_df, collect_sorted_rows


def test_single_split_has_sufficient_fanout_and_writes_each_point_once(spark):
    rng, n = random.Random(0), 2000
    rows = [(0, i, i, [rng.random(), rng.random()]) for i in range(n)]
    points = create_df(
        spark, "cell long, point long, number long, vector array<double>", rows
    )
    children = neighbours._split_oversized_cells(
        points.withColumn("size", lit(n)), points.columns, 0, 48
    )
    cell_counts = collect_sorted_rows(
        children.groupBy("number").agg(count_distinct("cell"))
    )
    assert cell_counts == [(i, neighbours.CELLS_PER_POINT) for i in range(n)]
    assert children.select("cell").distinct().count() > 400
    assert spark.read.parquet(*children.inputFiles()).count() == n
