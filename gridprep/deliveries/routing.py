"""Route valid and invalid data to separate tables, per record or per delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    size,
    when,
    zeroifnull,
)

from gridprep.catalog import Catalog, Resource
from gridprep.deliveries import ISSUE_SORT_COLUMNS, records
from gridprep.deliveries.typed import with_declared_fields
from gridprep.operators.ordering import running_minimum
from gridprep.operators.skew import range_salted_join
from gridprep.sources.store import Store


def split_valid(
    store: Store, lines_df: DataFrame, resource: Resource
) -> tuple[DataFrame, DataFrame]:
    """Write a resource's records to the `good` and `bad` tables, and return both.

    Valid records are cast to their declared types and may contain nulls. Invalid records keep the
    raw `record` and an error count, in which a header mismatch counts as one error. Every record
    is written to exactly one table.
    """
    n_errors = col("n_malformed") + (~col("header_ok")).cast("long")
    classified_df = records.classify_records(lines_df, Catalog([resource])).withColumn(
        "n_errors", n_errors
    )
    is_valid = col("n_errors") == 0
    routed_df = with_declared_fields(classified_df, resource, is_valid).select(
        when(is_valid, "good").otherwise("bad").alias("table"),
        *ISSUE_SORT_COLUMNS,
        *resource.columns,
        when(~is_valid, col("line")).alias("record"),
        "n_errors",
    )
    table_columns = {
        "good": [*ISSUE_SORT_COLUMNS, *resource.columns],
        "bad": [*ISSUE_SORT_COLUMNS, "record", "n_errors"],
    }
    store.forget(*table_columns)
    tables = store.route(routed_df, table_columns)
    return tables["good"], tables["bad"]


def _evaluate_deliveries(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return validation counts and the `passed` and `late` flags for each delivery.

    A delivery is late if one that was issued after it had fully arrived before it.
    """
    file_stats_df = records.aggregate_by_file(
        records.with_defects(lines_df, catalog),
        records.header_matches(catalog).alias("header_ok"),
        count_if(records.is_record()).alias("n_records"),
        count_if(size("defects") > 0).alias("n_defective"),
    )
    is_declared = col("path").isin(catalog.paths)
    n_rejected = when(col("header_ok"), col("n_defective")).when(
        is_declared, col("n_records")
    )
    delivery_stats_df = file_stats_df.groupBy("delivery_id").agg(
        count("*").alias("n_files"),
        count_if(~is_declared).alias("n_undeclared"),
        count_if(is_declared & ~col("header_ok")).alias("n_bad_headers"),
        zeroifnull(F.sum(when(is_declared, col("n_records")))).alias("n_records"),
        zeroifnull(F.sum(n_rejected)).alias("n_rejected"),
        F.max("arrived_at").alias("arrived_at"),
        F.max("last_line").alias("last_line"),
    )
    return (
        running_minimum(delivery_stats_df, [], [desc("delivery_id")], "arrived_at")
        .withColumn(
            "passed", greatest("n_undeclared", "n_bad_headers", "n_rejected") == 0
        )
        .withColumn("late", expr("(least_before < arrived_at) IS TRUE"))
        .drop("arrived_at", "least_before")
    )


def route_deliveries(store: Store, lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Route each delivery as a whole and return the validation results.

    Deliveries that pass validation are written to `released`; the rest are quarantined in `held`.
    """
    validation_df = store.replace("verdicts", _evaluate_deliveries(lines_df, catalog))
    target_table = when(col("passed"), "released").otherwise("held")
    targets_df = validation_df.select(
        "delivery_id", "last_line", target_table.alias("table")
    )
    routed_df = range_salted_join(
        lines_df,
        targets_df,
        ["delivery_id"],
        "line_no",
        "last_line",
        records.LINES_PER_TASK,
    )
    store.forget("released", "held")
    store.route(routed_df, {"released": lines_df.columns, "held": lines_df.columns})
    return validation_df.drop("last_line")
