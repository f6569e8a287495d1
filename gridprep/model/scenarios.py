"""Scenarios: complete packages derived from the base package by applying ordered overrides."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from gridprep.catalog import Catalog
from gridprep.functions.keys import key_text
from gridprep.operators.axes import literal_dataframe, members, stack
from gridprep.sources.package import Package
from gridprep.sources.stored import (
    STANDALONE_TABLES,
    StoredPackage,
    save_package,
    table_of,
)

BASE = "base"
_CHANGES_SCHEMA = "resource string, key_text string, base_value double, value double, applied array<string>"


def ids_from(start: int) -> range:
    """Return the range of all ids greater than or equal to `start`."""
    return range(start, 2**63)


@dataclass(frozen=True)
class Override:
    """Multiply a resource's measure by `scale`, or replace it with `set_to`, in matching rows.

    `keys` maps key columns to their allowed values; a row must match on all of them.
    """

    resource: str
    keys: Mapping[str, Collection] = field(default_factory=dict)
    scale: float | None = None
    set_to: float | None = None

    def check(self, catalog: Catalog) -> None:
        if self.resource not in catalog.measured().names:
            raise ValueError(
                f"there is no resource {self.resource!r} with a measure to override"
            )
        if unknown := sorted(set(self.keys) - set(catalog[self.resource].key_columns)):
            raise ValueError(
                f"resource {self.resource!r} has no key field {unknown[0]!r}"
            )
        if (self.scale is None) == (self.set_to is None):
            raise ValueError(
                f"an override of {self.resource!r} needs either scale or set_to"
            )

    @property
    def picks(self) -> Column:
        def key_filter(name: str, values: Collection) -> Column:
            if isinstance(values, range) and values.step == 1:
                return col(name).between(values.start, values.stop - 1)
            return col(name).isin(list(values))

        return reduce(
            lambda acc, item: acc & key_filter(*item), self.keys.items(), lit(True)
        )

    def applied_to(self, value: Column) -> Column:
        if self.scale is None:
            return when(self.picks, float(self.set_to)).otherwise(value)
        return value * when(self.picks, float(self.scale)).otherwise(1.0)


@dataclass(frozen=True)
class Scenario:
    """A parent package with overrides applied in order. No rows are added or removed."""

    parent: str
    overrides: Sequence[Override]


def resolve_lineages(
    scenarios: Mapping[str, Scenario], catalog: Catalog
) -> dict[str, dict[str, Override]]:
    """Map the base and each scenario to its inherited and own overrides, keyed like `stress#2`."""

    def resolve(name: str, descendants: tuple[str, ...] = ()) -> dict[str, Override]:
        if name == BASE:
            return {}
        if name not in scenarios:
            raise ValueError(
                f"scenario {descendants[-1]!r} has the unknown parent {name!r}"
            )
        if name in descendants:
            raise ValueError(f"the parents of scenario {name!r} form a cycle")
        own = {
            f"{name}#{i}": override
            for i, override in enumerate(scenarios[name].overrides, 1)
        }
        return resolve(scenarios[name].parent, (*descendants, name)) | own

    for name, scenario in scenarios.items():
        if name == BASE or not re.fullmatch(r"[^\W_][\w-]*", name):
            raise ValueError(f"{name!r} cannot name a scenario")
        for override in scenario.overrides:
            override.check(catalog)
    return {name: resolve(name) for name in (BASE, *scenarios)}


class PublishedScenario(StoredPackage):
    """A scenario's package. `totals` caches the count and sum of each resource a child scanned."""

    def __init__(self, saved: StoredPackage) -> None:
        super().__init__(saved.spark, saved.folder, saved.catalog)
        self.totals: dict[str, tuple[int, float | None]] = {}


def _apply_overrides(
    value: Column, resource: str, overrides: Iterable[Override]
) -> Column:
    for override in overrides:
        value = override.applied_to(value) if override.resource == resource else value
    return value


def _changed_rows(base: Package, overrides: Mapping[str, Override]) -> DataFrame:
    """Return the rows changed by the overrides, with their base and final values."""
    tables = [literal_dataframe(base.spark, [], _CHANGES_SCHEMA)]
    for name in dict.fromkeys(override.resource for override in overrides.values()):
        ((resources, df),) = base.long_tables(base.catalog.only(name))
        labels = (
            when(o.picks, label) for label, o in overrides.items() if o.resource == name
        )
        comparison_df = df.select(
            "resource",
            key_text(resources).alias("key_text"),
            col("value").alias("base_value"),
            _apply_overrides(col("value"), name, overrides.values()).alias("value"),
            array_compact(array(*labels)).alias("applied"),
        )
        tables.append(comparison_df.filter("value != base_value"))
    return stack(tables)


def _build_audit_tables(
    base: Package, overrides: Mapping[str, Override], match_counts: Mapping[str, int]
) -> dict[str, DataFrame]:
    count_rows = [(label, match_counts[label]) for label in overrides]
    return {
        "changes": _changed_rows(base, overrides),
        "overrides": literal_dataframe(
            base.spark, count_rows, "override string, n_rows long"
        ),
    }


def _publish_base(
    source: Package, overrides: Mapping[str, Override], folder: str
) -> tuple[PublishedScenario, dict[str, int]]:
    """Write the cleaned `source`, counting the rows each override matches in the same pass.

    Overrides match on keys only, so each count is valid for every scenario that inherits it.
    """
    counts = {override.resource: Observation() for override in overrides.values()}

    def load_resource(name: str) -> DataFrame:
        df = source.usable(name)
        metrics = [
            count_if(o.picks).alias(label)
            for label, o in overrides.items()
            if o.resource == name
        ]
        return df.observe(counts[name], *metrics) if metrics else df

    cleaned = Package(source.spark, source.catalog, load_resource)
    base = PublishedScenario(
        save_package(cleaned, folder, _build_audit_tables(source, {}, {}))
    )
    return base, {
        label: counts[o.resource].get[label] for label, o in overrides.items()
    }


def _derive_table(
    source: StoredPackage, table: str, resources: Catalog, overrides: Sequence[Override]
) -> tuple[DataFrame, Observation]:
    """Return the table with overrides applied and an observation of its source resource totals."""
    if table in STANDALONE_TABLES:
        df = source.raw(table)
        measure = resources[table].measure.column
        resource_filters = {table: lit(True)}
    else:
        df, measure = source.table(table), "value"
        resource_filters = {name: col("resource") == name for name in resources.names}
    original = value = col(measure)
    totals = []
    for name, condition in resource_filters.items():
        resource_value = when(condition, original)
        totals.append(struct(count(resource_value), F.sum(resource_value)).alias(name))
        if any(override.resource == name for override in overrides):
            value = when(
                condition, _apply_overrides(original, name, overrides)
            ).otherwise(value)
    observation = Observation()
    return df.observe(observation, *totals).withColumn(measure, value), observation


def _publish_child(
    parent: PublishedScenario,
    child_overrides: Sequence[Override],
    base: PublishedScenario,
    lineage: Mapping[str, Override],
    match_counts: Mapping[str, int],
    folder: str,
) -> PublishedScenario:
    """Write a scenario with one scan per table, recording `totals` on the scanned packages."""
    tables, scans = {}, []
    for table, resources in base.catalog.measured().grouped(table_of).items():
        # Integer measures lost their fractional part in the parent, so derive them from the base.
        is_integer = (
            table in STANDALONE_TABLES and resources[table].measure.type == "integer"
        )
        source, overrides = (
            (base, list(lineage.values())) if is_integer else (parent, child_overrides)
        )
        tables[table], observation = _derive_table(source, table, resources, overrides)
        scans.append((source, observation))

    def load_resource(name: str) -> DataFrame:
        return tables[name] if name in tables else parent.raw(name)

    shared = {
        table: df for table, df in tables.items() if table not in STANDALONE_TABLES
    }
    package = Package(base.spark, base.catalog, load_resource)
    saved = save_package(
        package, folder, shared | _build_audit_tables(base, lineage, match_counts)
    )
    for source, observation in scans:
        source.totals |= observation.get
    return PublishedScenario(saved)


def publish_scenarios(
    source: Package, scenarios: Mapping[str, Scenario], folder: str
) -> dict[str, PublishedScenario]:
    """Write the cleaned `source` to `<folder>/base` and each scenario to `<folder>/<name>`.

    Each package includes two audit tables: `changes` lists every key whose measure differs from the
    base and the overrides `applied` to it, and `overrides` gives the `n_rows` each override
    matched. All scenarios are validated before anything is written.
    """
    lineages = resolve_lineages(scenarios, source.catalog)
    overrides = {
        label: o for lineage in lineages.values() for label, o in lineage.items()
    }
    base, match_counts = _publish_base(source, overrides, f"{folder}/{BASE}")
    packages = {BASE: base}

    def publish(name: str) -> PublishedScenario:
        if name not in packages:
            parent = publish(scenarios[name].parent)
            child_overrides = scenarios[name].overrides
            path = f"{folder}/{name}"
            packages[name] = _publish_child(
                parent, child_overrides, base, lineages[name], match_counts, path
            )
        return packages[name]

    return {name: publish(name) for name in lineages}


def find_unmatched_overrides(packages: Mapping[str, StoredPackage]) -> list[str]:
    """Return the labels of overrides that matched no rows."""
    paths = [package.path("overrides") for package in packages.values()]
    unmatched_df = packages[BASE].spark.read.parquet(*paths).filter("n_rows = 0")
    return members(unmatched_df, "override")


def scenario_report(packages: Mapping[str, StoredPackage]) -> DataFrame:
    """Report the row count, changed row count and measure total per published scenario and resource.

    Tables whose totals were observed while writing a child scenario are not scanned again.
    """

    def build_report_input(scenario: str, package: StoredPackage) -> DataFrame:
        measured = package.catalog.measured()
        cached_totals = package.totals if isinstance(package, PublishedScenario) else {}
        totals = [
            (name, *cached_totals.get(name, (0, None))) for name in measured.names
        ]
        totals_df = literal_dataframe(
            package.spark, totals, "resource string, n long, value double"
        )
        changes = package.spark.read.schema(_CHANGES_SCHEMA).parquet(
            package.path("changes")
        )
        uncached = measured.only(
            *(name for name in measured.names if name not in cached_totals)
        )
        value_dfs = (
            df.select("resource", "value", isnotnull("value").cast("long").alias("n"))
            for _, df in package.long_tables(uncached)
        )
        df = stack([*value_dfs, totals_df, changes.select("resource", "base_value")])
        return df.withColumn("scenario", lit(scenario))

    return (
        stack(build_report_input(*entry) for entry in packages.items())
        .groupBy("scenario", "resource")
        .agg(
            F.sum("n").alias("n_rows"),
            count("base_value").alias("n_changed"),
            F.sum("value").alias("total"),
        )
    )
