"""Memory-mapped arrays that are built once and shared by all tasks on an executor.

A broadcast would be collected on the driver and deserialized by every Python worker. Instead, Spark
writes each bundle of arrays to a file and distributes it to the executors, whose workers memory-map
it. The operating system caches one copy per machine and evicts it under memory pressure.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from gridprep.sources.files import Location
from gridprep.workspace import create_temp_folder


def serialize_arrays(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize named one-dimensional numeric arrays as a single Arrow IPC stream."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(x)], x)
        for name, x in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def share(bundles: DataFrame) -> list[str]:
    """Distribute each `bundle` to all executors and return the file names.

    The files remain available for the lifetime of the application.
    """
    spark = bundles.sparkSession
    folder = Location(spark, create_temp_folder(spark))
    # The text writer preserves raw bytes, and its newline comes after the end-of-stream marker.
    writer = bundles.selectExpr("string(bundle)").write.option("maxRecordsPerFile", 1)
    writer.mode("append").text(folder.uri, compression="none")
    names = [
        name
        for name in folder.names()
        if name.startswith("part-") and (folder / name).size()
    ]
    for name in names:
        spark.sparkContext.addFile((folder / name).uri)
    return names


def mapped(name: str) -> dict[str, np.ndarray]:
    """Memory-map a shared bundle as read-only, zero-copy arrays. Call from within a task."""
    batch = pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()
    return {column: batch[column].values.to_numpy() for column in batch.schema.names}
