"""Upserts and change tracking for values revised by later deliveries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    log10,
    rint,
    struct,
    try_divide,
    when,
)

from gridprep.catalog import Catalog, Resource
from gridprep.deliveries import ISSUE_SORT_COLUMNS, records
from gridprep.deliveries.typed import (
    select_resource_records,
    get_shared_column_mapping,
    with_shared_fields,
)
from gridprep.functions.keys import key_text
from gridprep.operators.keys import latest_per_key
from gridprep.operators.ordering import versions
from gridprep.sources.store import Store


def seed_table(store: Store, resource: Resource, df: DataFrame) -> DataFrame:
    """Seed a resource's table with rows that have no delivery ID; any revision overwrites them."""
    seed_df = df.withColumns(dict.fromkeys(ISSUE_SORT_COLUMNS, lit(None).cast("long")))
    return store.upsert(
        resource.name, seed_df, resource.key_columns, ISSUE_SORT_COLUMNS
    )


def upsert(store: Store, resource: Resource, accepted_df: DataFrame) -> DataFrame:
    """Upsert accepted records into the resource's table; write and return one row per input key.

    Each row stores its source delivery and line number, so a late or duplicate record never
    overwrites one that was issued after it.
    """
    updates_df = select_resource_records(accepted_df, resource, *ISSUE_SORT_COLUMNS)
    return store.upsert(
        resource.name, updates_df, resource.key_columns, ISSUE_SORT_COLUMNS
    )


def classify_merge_actions(
    before_df: DataFrame, after_df: DataFrame, resource: Resource
) -> DataFrame:
    """Add an `action` column to `after_df` describing how each row changed from `before_df`.

    The action is 'kept' if no record was ever delivered for the key, otherwise 'inserted',
    'unchanged' or 'updated'.
    """
    keys = resource.key_columns
    measure = resource.measure.column
    old = col("_old")
    old_values_df = before_df.select(*keys, struct(measure).alias("_old"))
    action = (
        when(old.isNull(), "inserted")
        .when(isnull("delivery_id"), "kept")
        .when(old[measure].eqNullSafe(col(measure)), "unchanged")
        .otherwise("updated")
    )
    return after_df.join(old_values_df, keys, "left").select(
        *after_df.columns, action.alias("action")
    )


def build_revision_history(accepted_df: DataFrame, resource: Resource) -> DataFrame:
    """Build an SCD Type 2 history of each key's measure.

    Versions are numbered and valid from `from_delivery` until `to_delivery`. Only the last record
    per key in each delivery is used, and a new version starts whenever the measure changes.
    """
    keys = resource.key_columns
    measure = resource.measure.column
    revisions_df = select_resource_records(accepted_df, resource, *ISSUE_SORT_COLUMNS)
    deduped_df = latest_per_key(revisions_df, [*keys, "delivery_id"], ["line_no"])
    return versions(
        deduped_df.drop("line_no"), keys, "delivery_id", measure
    ).selectExpr(
        *keys,
        "version",
        measure,
        "delivery_id AS from_delivery",
        "until AS to_delivery",
    )


def diff_against_release(
    lines_df: DataFrame, catalog: Catalog, released_at: datetime
) -> DataFrame:
    """Return the values 'added' or 'changed' since a previous release.

    That release consists of the files that arrived before `released_at`. Both releases are
    resolved in one aggregation, so the records are parsed and shuffled only once.
    """
    catalog = catalog.measured()
    measures = sorted(
        {get_shared_column_mapping(resource)[resource.measure] for resource in catalog}
    )
    record = struct(*ISSUE_SORT_COLUMNS, struct(*measures).alias("measure"))
    latest_df = (
        with_shared_fields(records.get_accepted_records(lines_df, catalog), catalog)
        .groupBy("resource", *catalog.dimensions)
        .agg(
            F.max(when(col("arrived_at") < released_at, record))["measure"].alias(
                "old"
            ),
            F.max(record)["measure"].alias("new"),
        )
    )

    def get_measure_value(release: str) -> Column:
        value = coalesce(*(col(release)[name] for name in measures))
        return value.cast("double").alias(f"{release}_value")

    return latest_df.filter("old IS DISTINCT FROM new").select(
        "resource",
        key_text(catalog).alias("key_text"),
        when(isnull("old"), "added").otherwise("changed").alias("change"),
        get_measure_value("old"),
        get_measure_value("new"),
    )


def find_suspect_revisions(
    lines_df: DataFrame,
    stored_df: DataFrame,
    resource: Resource,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return the latest delivered values that are likely scale or sign errors.

    Each value is compared with its clean counterpart in `stored_df`. `suspicion` is 'scale' if the
    two differ by a power of ten, and 'sign' if they differ only in sign. The log10 of the ratio may
    deviate from an integer by up to `tolerance`, since the value may also have been revised.
    """
    keys = resource.key_columns
    measure = resource.measure.column
    catalog = Catalog([resource])
    accepted_df = with_shared_fields(
        records.get_accepted_records(lines_df, catalog), catalog
    )
    latest_df = latest_per_key(
        select_resource_records(accepted_df, resource, *ISSUE_SORT_COLUMNS),
        keys,
        ISSUE_SORT_COLUMNS,
    )
    ratio = try_divide("delivered", "stored")
    log_ratio = log10(F.abs(ratio))
    suspicion = when(rint(log_ratio) != 0, "scale").when(ratio < 0, "sign")
    return (
        latest_df.withColumnRenamed(measure, "delivered")
        .join(stored_df.withColumnRenamed(measure, "stored"), keys)
        .filter(F.abs(log_ratio - rint(log_ratio)) <= tolerance)
        .select(
            *keys,
            *ISSUE_SORT_COLUMNS,
            "stored",
            "delivered",
            suspicion.alias("suspicion"),
        )
        .dropna(subset="suspicion")
    )
