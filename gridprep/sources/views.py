"""SQL queries over a package's resources."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridprep.catalog import Catalog


def query_resources(
    spark: SparkSession,
    catalog: Catalog,
    read_resource: Callable[[str], DataFrame],
    sql: str,
) -> DataFrame:
    """Register each resource as a temp view with its declared name and labels, then run `sql`."""
    for resource in catalog:
        read_resource(resource.name).toDF(*resource.labels).createOrReplaceTempView(
            resource.name
        )
    return spark.sql(sql)
