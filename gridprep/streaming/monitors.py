"""Streaming monitors for data volume, quality and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from gridprep.catalog import Catalog
from gridprep.deliveries import records
from gridprep.deliveries.intake import take_in
from gridprep.deliveries.typed import select_resource_records
from gridprep.functions.arrays import typed_literal
from gridprep.functions.clock import utc_date
from gridprep.model import HOURS
from gridprep.sources.store import Store
from gridprep.streaming.sink import create_store_writer
from gridprep.workspace import materialize

SMALL_STATE_PARTITIONS = 4


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for a stream whose state does not grow with data volume.

    Spark maintains and checkpoints one state store per shuffle partition, which means thousands
    on a cluster.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", SMALL_STATE_PARTITIONS)
    return session


def compute_daily_counts(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Count headers, records and malformed records per UTC day and resource (batch or stream)."""
    validated = records.with_defects(
        records.filter_declared_files(lines, catalog), catalog
    )
    day = utc_date("received_at")
    resource = records.resource_name(catalog)
    return (
        validated.groupBy(day.alias("day"), resource.alias("resource"))
        .agg(
            count_if(records.is_header()).alias("n_headers"),
            count_if(records.is_record()).alias("n_records"),
            count_if(col("n_malformed") > 0).alias("n_malformed"),
        )
        .withColumn("malformed_share", try_divide("n_malformed", "n_records"))
    )


def daily_quality(lines: DataFrame, catalog: Catalog, output: str) -> DataStreamWriter:
    """Maintain the results of `compute_daily_counts` in the `daily_quality` table.

    The state is one row per day and resource, so no watermark is needed and late data is kept.
    """
    counts = compute_daily_counts(lines, catalog)
    writer = create_store_writer(
        counts, output, lambda store, batch: store.replace("daily_quality", batch)
    )
    return writer.outputMode("complete")


def _compute_completeness(coverage: DataFrame, hours: range) -> DataFrame:
    first_seen = coverage.groupBy("region", "hour").agg(
        F.min("received_at").alias("received_at")
    )
    missing_hours = array_except(
        typed_literal(list(hours), "array<long>"), "covered.hour"
    )
    return (
        first_seen.groupBy("region")
        .agg(
            count("*").alias("n_hours"),
            when(count("*") == len(hours), F.max("received_at")).alias("completed_at"),
            collect_list(struct("hour", "received_at")).alias("covered"),
        )
        .withColumn("first_missing", array_min(missing_hours))
        .select("region", "n_hours", "first_missing", "completed_at", "covered")
    )


def profile_completeness(
    lines: DataFrame, catalog: Catalog, output: str, hours: range = HOURS
) -> DataStreamWriter:
    """Maintain the `completeness` table: each region's count of load hours and completion time.

    A region's state is `covered`: its hours, each with the time a load value first arrived. It is
    stored with the status, and each batch upserts only the regions that it contains.
    """

    def update_completeness(store: Store, batch: DataFrame) -> None:
        accepted = take_in(store, batch, catalog.only("baseload"))
        loads = select_resource_records(accepted, catalog["baseload"], "received_at")
        in_range = col("hour").between(hours[0], hours[-1])
        coverage = loads.filter(isnotnull("load") & in_range).drop("load")
        if "completeness" in store:
            regions = materialize(coverage.select("region").distinct())
            existing = store.read("completeness").join(regions, "region", "left_semi")
            coverage = coverage.unionByName(
                existing.select("region", inline("covered"))
            )
        status = _compute_completeness(coverage, hours).withColumn(
            "batch", lit(store.next_version)
        )
        store.upsert("completeness", status, ["region"], ["batch"])

    return create_store_writer(lines, output, update_completeness)
