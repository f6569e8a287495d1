"""Streaming ingestion of delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridprep.catalog import Catalog
from gridprep.deliveries.intake import take_in
from gridprep.deliveries.revisions import upsert
from gridprep.sources.store import Store
from gridprep.streaming.sink import create_store_writer


def ingest(lines: DataFrame, catalog: Catalog, output: str) -> DataStreamWriter:
    """Append each incoming record exactly once to the typed `history` table or to `quarantine`."""
    return create_store_writer(
        lines, output, lambda store, batch: take_in(store, batch, catalog)
    )


def keep_current(lines: DataFrame, catalog: Catalog, output: str) -> DataStreamWriter:
    """Like `ingest`, but also upsert each batch into one table of current values per resource."""

    def upsert_batch(store: Store, batch: DataFrame) -> None:
        accepted = take_in(store, batch, catalog)
        for resource in catalog:
            upsert(store, resource, accepted)

    return create_store_writer(lines, output, upsert_batch)
