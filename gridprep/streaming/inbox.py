"""The landing folder that streaming jobs read delivered files from.

An inbox holds file drops: folders of Parquet files containing delivered lines. A drop is staged
under a hidden name and renamed when complete, and a micro-batch consumes all available drops. A
file delivered in one drop is therefore read in one micro-batch, however many tasks wrote it.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from gridprep.catalog import Catalog
from gridprep.deliveries import FILE_KEY, records
from gridprep.sources.files import Location
from gridprep.sources.store import Store
from gridprep.sources.stored import LINES_SCHEMA

StreamingJob = Callable[[DataFrame, Catalog, str], DataStreamWriter]


class Inbox:
    """A landing folder for drops of delivered lines, readable as a stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._root = Location(spark, folder)
        self._root.make_folder()

    def stream(self, session: SparkSession | None = None) -> DataFrame:
        reader = (session or self._spark).readStream.schema(LINES_SCHEMA)
        return reader.parquet(self._root.uri, recursiveFileLookup=True)

    def _without_known_files(self, lines: DataFrame) -> DataFrame:
        """Filter out lines from files already present in an earlier drop."""
        if all(name.startswith(".") for name in self._root.names()):
            return lines
        reader = self._spark.read.schema(LINES_SCHEMA)
        seen_files = (
            reader.parquet(self._root.uri, recursiveFileLookup=True)
            .select(*FILE_KEY)
            .distinct()
        )
        new_files = records.aggregate_by_file(lines).join(
            seen_files, FILE_KEY, "left_anti"
        )
        return records.join_file_lines(lines, new_files).select(*lines.columns)

    def drop(self, lines: DataFrame) -> None:
        """Publish complete files to the stream, skipping any that were already published."""
        staging = self._new_drop().draft()
        self._without_known_files(lines).write.parquet(staging.uri)
        staging.move_to(self._new_drop())

    def drop_by_arrival(
        self, lines: DataFrame, n_drops: int, on_publish: Callable[[], None]
    ) -> None:
        """Publish historical files in arrival order, in drops that span equal time intervals."""
        lines = self._without_known_files(lines)
        received_ts = unix_seconds("received_at")
        min_ts, max_ts = lines.agg(F.min(received_ts), F.max(received_ts)).first()
        if min_ts is None:
            self.drop(lines)
            on_publish()
            return
        drop_index = floor(
            (unix_seconds("arrived_at") - min_ts) * n_drops / (max_ts - min_ts + 1)
        )
        with_arrival = records.join_file_lines(lines, records.aggregate_by_file(lines))
        staging = self._new_drop().draft()
        with_drop_index = with_arrival.select(*lines.columns, drop_index.alias("drop"))
        with_drop_index.write.partitionBy("drop").parquet(staging.uri)
        for folder in (staging / f"drop={i}" for i in range(n_drops)):
            if folder.exists():
                folder.move_to(self._new_drop())
                on_publish()

    def _new_drop(self) -> Location:
        return self._root / uuid.uuid4().hex


def replay(
    job: StreamingJob,
    lines: DataFrame,
    catalog: Catalog,
    output: str,
    n_drops: int = 3,
    stream_session: SparkSession | None = None,
) -> Store:
    """Backfill a streaming job from historical deliveries and return its store.

    The job stops after every drop and restarts from its checkpoint, as it would under a
    scheduler. Files loaded by an earlier backfill into `output` are skipped.
    Only the job runs in `stream_session`; the drops are written using the session of `lines`.
    """
    spark = lines.sparkSession
    inbox = Inbox(spark, f"{output}/inbox")

    def process_available() -> None:
        writer = job(inbox.stream(stream_session), catalog, output)
        writer.trigger(availableNow=True).start().awaitTermination()

    inbox.drop_by_arrival(
        records.filter_declared_files(lines, catalog), n_drops, process_available
    )
    return Store(spark, output)
