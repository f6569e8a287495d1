"""Projected load, a shared input for jobs in several domains."""

from pyspark.sql import DataFrame

from gridprep.model.demand import project_load
from gridprep.sources.package import Package


def load_days(package: Package) -> DataFrame:
    """Project a package's load to every model year, with one row per region, year and day."""
    return project_load(package.daily("baseload"), package.clean("loadscalar"))
