"""Tests for backfilling a stream with small state from large deliveries."""

from gridprep.plans.streams.jobs import stream_daily_quality
from gridprep.streaming.inbox import Inbox
from gridprep.streaming.monitors import SMALL_STATE_PARTITIONS


def test_partition_limit_applies_only_to_stream_state(
    cluster_like, awkward, tmp_path, monkeypatch
):
    partition_counts = []
    drop_by_arrival = Inbox.drop_by_arrival

    def spy_drop_by_arrival(inbox, lines_df, *args):
        partition_counts.append(
            lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        drop_by_arrival(inbox, lines_df, *args)

    monkeypatch.setattr(Inbox, "drop_by_arrival", spy_drop_by_arrival)
    assert not stream_daily_quality(cluster_like, awkward, str(tmp_path)).isEmpty()
    assert partition_counts == [cluster_like.conf.get("spark.sql.shuffle.partitions")]
    assert (
        len(list(tmp_path.glob("_progress/state/0/[0-9]*"))) == SMALL_STATE_PARTITIONS
    )
