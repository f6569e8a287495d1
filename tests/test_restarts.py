"""Test that loading jobs are idempotent and recover from an interruption at any commit."""

import pytest

from gridprep.plans.loading import jobs
from gridprep.plans.statements import get_all_statements
from gridprep.sources.store import Store
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["resume_ingest", "upsert_baseload", "refresh_changed_regions"]
)
def test_job_is_idempotent_across_interruptions_and_reruns(
    spark, tiny, tmp_path, monkeypatch, name
):
    job = getattr(jobs, name)
    original_commit = Store.commit
    for failing_version in (1, 2):

        def commit_or_fail(store, failing_version=failing_version):
            if (
                store.next_version == failing_version
                and store._manifest != store._published
            ):
                raise InterruptedError
            original_commit(store)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Store, "commit", commit_or_fail)
            job(spark, tiny, tmp_path)
        assert Store(spark, tmp_path).version == failing_version - 1

    expected = run_sql(tiny, get_all_statements()[name])
    for _ in range(2):
        assert_same_rows(job(spark, tiny, tmp_path).toArrow(), expected)
        assert Store(spark, tmp_path).version == 2
