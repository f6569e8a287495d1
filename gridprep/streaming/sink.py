"""A `foreachBatch` sink that writes to a store with one commit per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridprep.sources.store import Store


def create_store_writer(
    stream: DataFrame, output: str, update: Callable[[Store, DataFrame], object]
) -> DataStreamWriter:
    """Return an unstarted writer that runs and commits `update(store, batch)` for each batch.

    The caller sets the trigger. Spark replays a batch whose completion was not checkpointed, so
    `update` must be idempotent. One that begins with `take_in` is, because the replayed files are
    already recorded as ingested.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        store = Store(spark, output)
        update(store, batch)
        store.commit()

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{output}/_progress"
    )
