"""Streaming backfills that replay historical files in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from gridprep.deliveries.intake import outcome_report
from gridprep.plans.outputs import resolve_output_folder
from gridprep.sources.opening import open_package
from gridprep.sources.store import Store
from gridprep.streaming import loading, monitors, reconciliation
from gridprep.streaming.inbox import StreamingJob, replay


def _backfill(
    job: StreamingJob,
    spark: SparkSession,
    folder: str,
    output: str | None,
    *resources: str,
    stream_session: SparkSession | None = None,
) -> Store:
    package = open_package(spark, folder, as_declared=True)
    catalog = package.catalog.only(*resources) if resources else package.catalog
    output = resolve_output_folder(spark, output, job.__name__)
    return replay(job, package.lines(), catalog, output, stream_session=stream_session)


def stream_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route incoming records to a typed store or quarantine and count them by outcome."""
    return outcome_report(_backfill(loading.ingest, spark, folder, output))


def stream_upsert_supplycurve(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert supply curve revisions, handling late-arriving and duplicate records."""
    return _backfill(loading.keep_current, spark, folder, output, "supplycurve").read(
        "supplycurve"
    )


def stream_daily_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor the daily volume of incoming and malformed data for each resource."""
    output = resolve_output_folder(spark, output, "daily_quality")
    session = monitors.create_small_state_session(spark)
    _backfill(monitors.daily_quality, spark, folder, output, stream_session=session)
    return Store(spark, output).read("daily_quality")


def stream_profile_completeness(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track whether and when each region reaches full hourly coverage as load files arrive."""
    store = _backfill(monitors.profile_completeness, spark, folder, output, "baseload")
    return store.read("completeness").drop("covered", "batch")


def stream_price_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile base and test prices that arrive within 14 days of each other."""
    job = reconciliation.reconcile_prices
    store = _backfill(job, spark, folder, output, "baseelecprice", "testprices")
    return reconciliation.summarize_discrepancies(store.read("pairs"))
