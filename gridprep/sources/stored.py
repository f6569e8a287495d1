"""A package stored as Parquet tables in one folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gridprep.catalog import MODEL_CATALOG, Catalog, Resource
from gridprep.operators.axes import collect_bounded, literal_dataframe, stack
from gridprep.sources.files import Location
from gridprep.sources.package import Package
from gridprep.workspace import run_concurrently

LINES_SCHEMA = (
    "delivery_id long, path string, line_no long, line string, received_at timestamp"
)

# Large resources have dedicated tables; the others are unioned into two shared tables.
STANDALONE_TABLES = (
    "baseload",
    "capfactorvre",
    "baseelecprice",
    "testprices",
    "supplycurve",
    "supplyprice",
    "tranlimit",
    "tech_subsets",
)
_SCHEMAS = {
    "region_params": (
        "resource string, region long, region1 long, tech long, step long, year long,"
        " season long, value double"
    ),
    "model_params": (
        "resource string, tech long, step long, year long, hour long, enduse_cat string,"
        " restype string, value double"
    ),
    "resource_catalog": (
        "resource string, path string, scheme string, format string, mediatype string,"
        " encoding string, fields array<struct<name: string, type: string>>"
    ),
    "csv_lines": LINES_SCHEMA,
}


def table_of(resource: Resource) -> str:
    """Return the name of the table that stores a resource."""
    if resource.name in STANDALONE_TABLES:
        return resource.name
    return (
        "region_params"
        if {"region", "region1"} & set(resource.columns)
        else "model_params"
    )


class StoredPackage(Package):
    """The resources and delivered lines under one folder, each table at `<name>.parquet`."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog = MODEL_CATALOG
    ) -> None:
        super().__init__(spark, catalog, self._stored_rows)
        self.folder = str(folder).rstrip("/")

    @classmethod
    def as_declared(cls, spark: SparkSession, folder: str) -> StoredPackage:
        """Open a package using the schemas in its `resource_catalog` table."""
        entries = collect_bounded(cls(spark, folder).table("resource_catalog"))
        resources = (
            row.asDict() | {"name": row.resource, "schema": {"fields": row.fields}}
            for row in sorted(entries)
        )
        return cls(spark, folder, Catalog.from_descriptor({"resources": resources}))

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def table(self, name: str) -> DataFrame:
        """Read a table with its storage schema."""
        schema = _SCHEMAS.get(name) or self.catalog[name].schema
        return self.spark.read.schema(schema).parquet(self.path(name))

    def lines(self) -> DataFrame:
        """Read the delivered files, one row per line."""
        return self.table("csv_lines")

    def _stored_rows(self, name: str) -> DataFrame:
        resource = self.catalog[name]
        df = self.table(table_of(resource))
        if name in STANDALONE_TABLES:
            return df
        resource_df = df.filter(col("resource") == name)
        return resource_df.selectExpr(
            *resource.key_columns, f"value AS `{resource.measure.column}`"
        )

    def long_tables(self, catalog: Catalog) -> list[tuple[Catalog, DataFrame]]:
        tables = catalog.grouped(table_of).items()
        return [
            (resources, self._long_table(table, resources))
            for table, resources in tables
        ]

    def _long_table(self, table: str, resources: Catalog) -> DataFrame:
        if table in STANDALONE_TABLES:
            return self._in_long_form(resources[table])
        df = self.table(table)
        resource_col = col("resource")
        dimensions = (
            when(resource_col.isin(resource_names), col(dimension)).alias(dimension)
            for dimension, resource_names in resources.dimensions.items()
        )
        return df.filter(resource_col.isin(resources.names)).select(
            "resource", *dimensions, "value"
        )


def _build_catalog_table(package: Package) -> DataFrame:
    keys = ("name", "path", "scheme", "format", "mediatype", "encoding")
    entries = package.catalog.entries().values()
    rows = ([*map(entry.get, keys), entry["schema"]["fields"]] for entry in entries)
    return literal_dataframe(package.spark, rows, _SCHEMAS["resource_catalog"])


def save_package(
    package: Package, folder: str, extra_tables: Mapping[str, DataFrame] | None = None
) -> StoredPackage:
    """Write all resources in the storage layout, publishing the folder only when complete.

    `extra_tables` are written unchanged and override any table with the same name.
    """
    spark = package.spark
    target = Location(package.spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    staging = StoredPackage(spark, target.draft().uri)
    resources_by_table = package.catalog.grouped(table_of)
    prebuilt_tables = {
        "resource_catalog": _build_catalog_table(package),
        **(extra_tables or {}),
    }

    def to_long_format(resource: Resource) -> DataFrame:
        df = package.raw(resource.name).withColumnRenamed(
            resource.measure.column, "value"
        )
        return df.withColumn("resource", lit(resource.name))

    def write_table(table: str) -> None:
        if table in prebuilt_tables:
            df = prebuilt_tables[table]
        elif table in STANDALONE_TABLES:
            df = package.raw(table).to(package.catalog[table].schema)
        else:
            df = stack(
                [
                    literal_dataframe(spark, [], _SCHEMAS[table]).limit(0),
                    *map(to_long_format, resources_by_table[table]),
                ]
            )
        df.write.parquet(staging.path(table))

    run_concurrently(spark, write_table, resources_by_table | prebuilt_tables)
    Location(spark, staging.folder).move_to(target)
    return StoredPackage(spark, folder, package.catalog)
