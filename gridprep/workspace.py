"""Intermediate tables and default outputs on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridprep.sources.files import Location

CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridprep-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = Location(spark, generate_unique_path(spark, "scratch"))
    folder.make_temporary_folder()
    return folder.uri


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temp folder for one step's large tables and delete it when the block exits."""
    with Location(spark, get_shared_folder(spark)).short_lived_subfolder() as folder:
        yield folder.uri


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Write `rows` to shared storage once and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, freezes nondeterministic
    values, and gives the optimizer accurate size statistics. The data lasts until the application
    exits, or until the `short_lived_folder` passed as `within` is deleted.
    """
    spark = rows.sparkSession
    folder = f"{within}/{uuid.uuid4().hex}" if within else create_temp_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
