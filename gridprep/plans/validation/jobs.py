"""Jobs that inspect delivered files and report validation errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from gridprep.deliveries import checks, inference, resends, routing
from gridprep.operators.axes import stack
from gridprep.plans.outputs import open_store
from gridprep.sources.opening import open_package


def check_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Find column headers in delivered files that do not match the declared schema."""
    package = open_package(spark, folder, as_declared=True)
    return checks.check_headers(package.lines(), package.catalog)


def check_cells(spark: SparkSession, folder: str) -> DataFrame:
    """List every malformed record and cell type error in the delivered files."""
    package = open_package(spark, folder, as_declared=True)
    return checks.check_cells(package.lines(), package.catalog)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each resource's header, cell and key errors and report whether it is valid."""
    package = open_package(spark, folder, as_declared=True)
    return checks.build_validation_report(package.lines(), package.catalog)


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each delivered file's column types and return them alongside the declared types."""
    package = open_package(spark, folder, as_declared=True)
    return inference.infer_schema(package.lines(), package.catalog)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that duplicate previously delivered content, to avoid reprocessing them."""
    return resends.find_duplicate_files(open_package(spark, folder).lines())


def split_valid(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    resource: str = "supplycurve",
) -> DataFrame:
    """Split all of a resource's delivered records into typed valid rows and raw invalid lines."""
    package = open_package(spark, folder, as_declared=True)
    store = open_store(spark, output, "split")
    routing.split_valid(store, package.lines(), package.catalog[resource])
    store.commit()
    routed_df = stack(
        store.read(name).withColumn("side", lit(name)) for name in ("good", "bad")
    )
    columns = package.catalog[resource].columns
    n_errors = zeroifnull("n_errors").alias("n_errors")
    return routed_df.select(
        "delivery_id", "line_no", "side", *columns, "record", n_errors
    )


def delivery_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Release only fully valid deliveries and flag out-of-order arrivals."""
    package = open_package(spark, folder, as_declared=True)
    store = open_store(spark, output, "gate")
    results_df = routing.route_deliveries(store, package.lines(), package.catalog)
    store.commit()
    return results_df
