"""Test that load series are repaired in partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from gridprep.quality.anomalies import repair_load
from tests.support import collect_sorted_rows


def test_partition_size_stays_bounded_with_many_regions(table):
    loads = (
        (region, hour, float(hour)) for region in range(40) for hour in (1, 2, 4, 5)
    )
    repaired = repair_load(table("baseload", *loads), range(1, 6), hours_per_task=20)
    assert collect_sorted_rows(repaired, "region", "hour", "load", "repair") == [
        (region, hour, hour, "missing" if hour == 3 else None)
        for region in range(40)
        for hour in range(1, 6)
    ]
    partition_sizes = (
        repaired.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) <= 40
