"""Streaming reconciliation of base and test prices.

Each batch is joined with the stored history rather than with streaming state. A watermark would
drop late records along with their matches. The history retains every record and is read only for
the batch's lookback window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from gridprep.catalog import Catalog, Resource
from gridprep.deliveries.intake import take_in
from gridprep.deliveries.typed import select_resource_records
from gridprep.functions.numbers import floor_div
from gridprep.model import REGION_YEAR, REGION_YEAR_HOUR
from gridprep.operators.skew import grid_join
from gridprep.sources.store import Store
from gridprep.streaming.sink import create_store_writer

MAX_DELAY = timedelta(days=14)
SALTS_PER_SIDE = 32


def _read_matchable_history(
    store: Store, incoming: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Read earlier batches, starting from the first that could contain a match for `incoming`."""
    min_ts = incoming.agg(F.min(unix_seconds("received_at"))).scalar()
    in_lookback = unix_seconds("arrived_at") >= min_ts - max_delay.total_seconds() - 1
    first_run = store.read("files").filter(in_lookback).agg(F.min("run")).first()[0]
    return store.read(
        "history", range(first_run or store.next_version, store.next_version)
    )


def _aggregate_side_prices(
    accepted: DataFrame, resource: Resource, side: str
) -> DataFrame:
    """Deduplicate one side's prices into rows with a count, to avoid join fan-out."""
    prices = select_resource_records(
        accepted, resource, f"received_at AS {side}_at", f"is_new AS new_{side}"
    )
    return prices.dropna().groupBy(*prices.columns).agg(count("*").alias(f"n_{side}"))


def _join_new_pairs(
    incoming: DataFrame, history: DataFrame, catalog: Catalog, max_delay: timedelta
) -> DataFrame:
    """Join new base prices with all test prices, and historical base prices with new test prices.

    Timestamps are bucketed into periods of `max_delay`; only equal or adjacent periods are joined.
    """
    combined = incoming.withColumn("is_new", lit(True)).union(
        history.withColumn("is_new", lit(False))
    )
    base = _aggregate_side_prices(combined, catalog["baseelecprice"], "base")
    test = _aggregate_side_prices(combined, catalog["testprices"], "test")
    max_delay_micros = max_delay // timedelta(microseconds=1)
    base_at = unix_micros("base_at")
    test_at = unix_micros("test_at")
    period = floor_div(test_at, max(max_delay_micros, 1))
    base = base.withColumn("period", floor_div(base_at, max(max_delay_micros, 1)))
    test = test.withColumn(
        "period", explode(sequence(period - 1, period + 1))
    ).withColumn(
        "new_base", explode(expr("if(new_test, array(true, false), array(true))"))
    )
    return (
        grid_join(base, test, [*REGION_YEAR_HOUR, "period", "new_base"], SALTS_PER_SIDE)
        .filter(F.abs(base_at - test_at) <= max_delay_micros)
        .withColumn("n_pairs", col("n_base") * col("n_test"))
        .select(*REGION_YEAR_HOUR, "price_wt", "base_at", "dual", "test_at", "n_pairs")
    )


def reconcile_prices(
    lines: DataFrame, catalog: Catalog, output: str, max_delay: timedelta = MAX_DELAY
) -> DataStreamWriter:
    """Append to `pairs` each hour's base and test prices received at most `max_delay` apart.

    A pair is written by the batch containing its second record; `n_pairs` counts its occurrences.
    """

    def reconcile_batch(store: Store, batch: DataFrame) -> None:
        incoming = take_in(store, batch, catalog.only("baseelecprice", "testprices"))
        history = _read_matchable_history(store, incoming, max_delay)
        store.append("pairs", _join_new_pairs(incoming, history, catalog, max_delay))

    return create_store_writer(lines, output, reconcile_batch)


def summarize_discrepancies(pairs: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the pair count, mismatch count and maximum absolute difference per region and year."""
    abs_diff = F.abs(col("dual") - col("price_wt"))
    return pairs.groupBy(*REGION_YEAR).agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.sum(when(abs_diff > tolerance, col("n_pairs")).otherwise(0)).alias(
            "n_differs"
        ),
        F.max(abs_diff).alias("max_gap"),
    )
