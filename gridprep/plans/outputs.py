"""Helpers for resolving job output locations."""

from pyspark.sql import SparkSession

from gridprep.sources.store import Store
from gridprep.workspace import generate_unique_path


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return `output` if provided, otherwise a unique path in the shared workspace."""
    return str(output) if output else generate_unique_path(spark, label)


def open_store(spark: SparkSession, output: str | None, label: str) -> Store:
    """Open the store in the folder returned by `resolve_output_folder`."""
    return Store(spark, resolve_output_folder(spark, output, label))
