"""Registry for discovering jobs and running them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from gridprep import plans


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage's `jobs` module, keyed by name."""
    subpackages = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.jobs")
        for subpackage in subpackages
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def run_job(
    spark: SparkSession, name: str, folder: str, **options: object
) -> DataFrame:
    """Run the named job on a CSV package, an ingested store or a stored package."""
    jobs = get_all_jobs()
    if name not in jobs:
        raise KeyError(f"there is no job {name!r}")
    return jobs[name](spark, folder, **options)
