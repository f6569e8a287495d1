"""Jobs that ingest delivered files into typed, current-state and versioned tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridprep.deliveries import intake, recovery, revisions
from gridprep.deliveries.refresh import refresh_capacity
from gridprep.model.adequacy import peak_requirement
from gridprep.model.demand import project_load
from gridprep.operators.days import pack_days
from gridprep.plans.outputs import open_store, resolve_output_folder
from gridprep.sources.opening import open_package
from gridprep.sources.store import Store

FIRST_RELEASE = datetime(2025, 3, 1, tzinfo=UTC)


def ingest_package(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all delivered files into one typed table per resource and quarantine invalid records."""
    package = open_package(spark, folder, as_declared=True)
    store = open_store(spark, output, "package")
    intake.ingest_package(store, package.lines(), package.catalog)
    store.commit()
    return intake.resource_report(store, package.catalog)


def resume_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = FIRST_RELEASE,
) -> DataFrame:
    """Ingest files in two runs, simulating a restart of the second, and return a per-file report.

    The first run ingests files that arrived before `cutoff`. The second is aborted after writing
    its data but before committing, and the restart must not lose or duplicate any records.
    """
    package = open_package(spark, folder, as_declared=True)
    output = resolve_output_folder(spark, output, "history")

    def ingest_without_commit(arrived_before: datetime | None = None) -> Store:
        store = Store(spark, output)
        intake.take_in(store, package.lines(), package.catalog, arrived_before)
        return store

    ingest_without_commit(cutoff).commit()
    ingest_without_commit()
    ingest_without_commit().commit()
    return intake.file_report(Store(spark, output))


def recover_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recover records from files rejected at ingestion for their name, delimiter or header."""
    package = open_package(spark, folder, as_declared=True)
    store = open_store(spark, output, "recovery")
    recovery.recover_rejected_files(store, package.lines(), package.catalog)
    store.commit()
    return recovery.build_line_report(store, package.catalog)


def upsert_baseload(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new hours into the base load table and report changes."""
    package = open_package(spark, folder, as_declared=True)
    store = open_store(spark, output, "baseload")
    baseload = package.catalog["baseload"]
    target_df = package.clean(baseload.name)
    if baseload.name not in store:
        target_df = revisions.seed_table(store, baseload, target_df)
        store.commit()
    accepted = intake.take_in(
        store, package.lines(), package.catalog.only(baseload.name)
    )
    revisions.upsert(store, baseload, accepted)
    store.commit()
    return revisions.classify_merge_actions(
        target_df, store.read(baseload.name), baseload
    ).drop("line_no")


def adequacy_from_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest raw deliveries and check whether capacity covers peak load plus the reserve margin."""
    package = open_package(spark, folder, as_declared=True)
    store = open_store(spark, output, "adequacy")
    catalog = package.catalog.only(
        "baseload", "loadscalar", "reservemargin", "supplycurve"
    )
    intake.take_in(store, package.lines(), catalog)
    history_df = store.read("history")
    baseload, loadscalar, reservemargin, supplycurve = (
        intake.current_values(history_df, resource).dropna() for resource in catalog
    )
    load_df = project_load(pack_days(baseload, ["region"], "load"), loadscalar)
    written_df = store.replace(
        "adequacy", peak_requirement(load_df, reservemargin, supplycurve)
    )
    store.commit()
    return written_df


def refresh_changed_regions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = FIRST_RELEASE,
) -> DataFrame:
    """Build regional capacity as of `cutoff`, then refresh it incrementally from later files."""
    package = open_package(spark, folder, as_declared=True)
    store = open_store(spark, output, "capacity")
    catalog = package.catalog.only("supplycurve")
    for arrived_before in (cutoff, None):
        accepted = intake.take_in(store, package.lines(), catalog, arrived_before)
        refresh_capacity(store, catalog["supplycurve"], accepted)
        store.commit()
    in_last_refresh = (col("built_in") == store.version) & (col("built_in") > 1)
    return (
        store.read("capacity").withColumn("rebuilt", in_last_refresh).drop("built_in")
    )


def revision_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    resource: str = "supplycurve",
) -> DataFrame:
    """Store every delivered version of a resource's values so past runs can be reproduced."""
    package = open_package(spark, folder, as_declared=True)
    store = open_store(spark, output, "versions")
    intake.take_in(store, package.lines(), package.catalog.only(resource))
    versions_df = revisions.build_revision_history(
        store.read("history"), package.catalog[resource]
    )
    written_df = store.replace("versions", versions_df)
    store.commit()
    return written_df


def package_diff(
    spark: SparkSession, folder: str, cutoff: datetime = FIRST_RELEASE
) -> DataFrame:
    """Return the values added or changed by files that arrived at or after `cutoff`."""
    package = open_package(spark, folder, as_declared=True)
    return revisions.diff_against_release(package.lines(), package.catalog, cutoff)


def suspect_revisions(
    spark: SparkSession, folder: str, resource: str = "baseload"
) -> DataFrame:
    """Find delivered values that differ from the stored ones by a power of ten or only in sign."""
    package = open_package(spark, folder, as_declared=True)
    lines_df = package.lines()
    current_df = package.clean(resource)
    return revisions.find_suspect_revisions(
        lines_df, current_df, package.catalog[resource]
    )
