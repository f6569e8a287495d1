"""Incremental refresh of the derived capacity table from new deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from gridprep.catalog import Resource
from gridprep.deliveries import ISSUE_SORT_COLUMNS
from gridprep.deliveries.revisions import upsert
from gridprep.sources.store import Store
from gridprep.workspace import materialize


def refresh_capacity(
    store: Store, supplycurve: Resource, accepted_df: DataFrame
) -> None:
    """Upsert new supply-curve records and recompute `capacity` for the affected regions.

    Null measures are treated as missing, and resending an unchanged value triggers no recompute.
    Each row's `built_in` is the store version that computed it. The caller must commit.
    """
    existing_df = store.read(supplycurve.name) if supplycurve.name in store else None
    incoming_df = upsert(store, supplycurve, accepted_df)
    issue_order = struct(*ISSUE_SORT_COLUMNS)
    previous_df = (incoming_df.limit(0) if existing_df is None else existing_df).select(
        *supplycurve.key_columns,
        col("supplycurve").alias("previous"),
        issue_order.alias("replaces")
    )
    changed_df = (
        incoming_df.join(previous_df, supplycurve.key_columns, "left")
        .filter(isnull("replaces") | (issue_order > col("replaces")))
        .filter("supplycurve IS DISTINCT FROM previous")
    )
    # Spark pushes this semi join below the aggregation only if it can broadcast the regions.
    capacity_df = (
        store.read(supplycurve.name)
        .groupBy("region", "year")
        .agg(
            F.sum("supplycurve").alias("capacity"),
            count("supplycurve").alias("n_steps"),
        )
        .join(
            materialize(changed_df.select("region").distinct()), "region", "left_semi"
        )
        .withColumn("built_in", lit(store.next_version))
    )
    store.upsert(
        "capacity", capacity_df, ["region", "year"], ["built_in"], live="n_steps > 0"
    )
