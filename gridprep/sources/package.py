"""The package interface used by jobs, independent of storage format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridprep.catalog import Catalog, Resource
from gridprep.functions.numbers import is_finite
from gridprep.operators.days import unpack_non_null_hours, pack_days
from gridprep.operators.keys import conform_keys, max_per_key, filter_valid_keys
from gridprep.workspace import run_concurrently, materialize


def is_hourly_series(resource: Resource) -> bool:
    """Return whether a resource is keyed by region and hour, and is therefore cleaned per day."""
    return {"region", "hour"} <= set(resource.key_columns)


class Package:
    """Access to a catalog's resources. `get_rows(name)` reads a resource's declared columns."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        get_rows: Callable[[str], DataFrame],
        get_lines: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.catalog = catalog
        self._rows_of = get_rows
        self._lines_of = get_lines
        self._cleaned: dict[str, DataFrame] = {}

    def lines(self) -> DataFrame:
        """Return the contents of the delivered files, one row per line."""
        if self._lines_of is None:
            raise LookupError(
                "this job reads the text of CSV files, which this package lacks"
            )
        return self._lines_of()

    def as_typed(self, name: str) -> DataFrame:
        """Return all rows of a resource's declared columns, unvalidated, in their stored types."""
        return self._rows_of(self.catalog[name].name)

    def raw(self, name: str) -> DataFrame:
        """Return the `as_typed` rows with the measure cast to double, the model's numeric type."""
        df = self.as_typed(name)
        measure = self.catalog[name].measure
        if measure is None or measure.type == "number":
            return df
        return df.withColumn(measure.column, col(measure.column).cast("double"))

    def clean(self, name: str) -> DataFrame:
        """Conform a resource's keys to integers and deduplicate, keeping the max finite measure."""
        resource = self.catalog[name]
        keys = resource.key_columns
        measure = resource.measure.column
        if is_hourly_series(resource):
            return unpack_non_null_hours(self.daily(name), measure).select(
                *resource.columns
            )
        if name in self._cleaned:
            return self._cleaned[name]
        return max_per_key(self.raw(name), keys, measure)

    def usable(self, name: str) -> DataFrame:
        """Return a resource for downstream use: `clean` if it has a measure, otherwise `raw`."""
        return self.clean(name) if self.catalog[name].measure else self.raw(name)

    def daily(self, name: str) -> DataFrame:
        """Return an hourly resource's `clean` values, packed into one row per series and day."""
        resource = self.catalog[name]
        if is_hourly_series(resource) and name in self._cleaned:
            return self._cleaned[name]
        keys = resource.key_columns
        measure = resource.measure.column
        valid_df = filter_valid_keys(self.raw(name), keys).filter(is_finite(measure))
        return pack_days(valid_df, [key for key in keys if key != "hour"], measure)

    def compact(self, name: str) -> DataFrame:
        """Return the most compact cleaned form: `daily` for an hourly series, otherwise `clean`."""
        return (
            self.daily(name)
            if is_hourly_series(self.catalog[name])
            else self.clean(name)
        )

    def clean_once(self, *names: str) -> None:
        """Materialize the cleaned form of resources that a job will read several times."""
        tables = run_concurrently(
            self.spark, lambda name: materialize(self.compact(name)), names
        )
        self._cleaned |= zip(names, tables, strict=True)

    def long_tables(self, catalog: Catalog) -> list[tuple[Catalog, DataFrame]]:
        """Return raw rows as long-format tables, each paired with the catalog of its resources.

        Each table takes one scan. The columns are `resource`, the conformed dimensions (null
        where a resource does not declare one) and the measure as `value`.
        """
        return [
            (Catalog([resource]), self._in_long_form(resource)) for resource in catalog
        ]

    def _in_long_form(self, resource: Resource) -> DataFrame:
        keys = resource.key_columns
        measure = resource.measure
        value = col(measure.column) if measure else lit(None)
        return conform_keys(self.raw(resource.name), keys).select(
            lit(resource.name).alias("resource"),
            *keys,
            value.cast("double").alias("value"),
        )
