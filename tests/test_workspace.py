"""Tests for the lifecycle and cleanup of materialized intermediate tables."""

import pytest

from gridprep.sources.files import Location
from gridprep.workspace import materialize, short_lived_folder


def test_temp_folder_is_deleted_on_failure_without_affecting_other_tables(spark):
    with pytest.raises(InterruptedError), short_lived_folder(spark) as folder:
        materialized_df = materialize(
            materialize(spark.range(5), folder).filter("id > 1")
        )
        assert Location(spark, folder).names()
        raise InterruptedError
    assert not Location(spark, folder).exists()
    assert materialized_df.count() == 3
