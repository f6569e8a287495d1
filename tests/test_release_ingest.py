"""Test CSV package ingestion. The malformed record is synthetic test data."""

from gridprep.operators.keys import find_duplicate_buckets, key_bucket
from tests.support import create_df, collect_sorted_rows


def test_finds_only_buckets_with_duplicate_keys(spark):
    keys = ["region", "hour"]
    unique_rows = [(1, hour) for hour in range(-70, 200)]
    df = create_df(spark, "region long, hour long", [*unique_rows, (2, 63), (2, 63)])
    expected = df.filter("region = 2").select(key_bucket(keys, "hour")).distinct()
    assert collect_sorted_rows(
        find_duplicate_buckets(df, keys, "hour")
    ) == collect_sorted_rows(expected)
