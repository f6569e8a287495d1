"""Detect a folder's storage format and open it as a package."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridprep.catalog import Catalog
from gridprep.sources.csv_package import DESCRIPTOR_FILENAME, CsvPackage
from gridprep.sources.files import Location
from gridprep.sources.package import Package
from gridprep.sources.store import Store
from gridprep.sources.stored import StoredPackage


def _read_delivered_rows(store: Store, name: str) -> DataFrame:
    if name in store.notes.get("lacking", []):
        raise FileNotFoundError(
            f"resource {name!r} was never delivered, or was wholly refused"
        )
    return store.read(name)


def open_package(
    spark: SparkSession, folder: str, as_declared: bool = False
) -> Package:
    """Open a CSV package, an ingested or synced store, or a stored package.

    CSV files are read with strict validation. A stored package uses the model catalog, or its own
    catalog table if `as_declared` is set. Reading a resource that is missing from the files or the
    store raises an error naming that resource.
    """
    if CsvPackage.is_at(spark, folder):
        csv_package = CsvPackage.open(spark, folder)
        return Package(spark, csv_package.catalog, csv_package.read, csv_package.lines)
    store = Store(spark, folder)
    if "resources" in store.notes:
        descriptor = {"resources": store.notes["resources"].values()}
        return Package(
            spark,
            Catalog.from_descriptor(descriptor),
            partial(_read_delivered_rows, store),
        )
    return (
        StoredPackage.as_declared(spark, folder)
        if as_declared
        else StoredPackage(spark, folder)
    )


def read_descriptor(spark: SparkSession, folder: str) -> dict:
    """Return a package's full descriptor, including any properties that its catalog ignores."""
    if CsvPackage.is_at(spark, folder):
        return (Location(spark, folder) / DESCRIPTOR_FILENAME).read_json()
    return open_package(spark, folder, as_declared=True).catalog.to_descriptor()
