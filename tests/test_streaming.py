from datetime import timedelta

from gridprep.catalog import MODEL_CATALOG
from gridprep.sources.store import Store
from gridprep.streaming import loading, monitors, reconciliation
from gridprep.streaming.inbox import Inbox, replay
from tests.support import (
    NEW_YEAR,
    delivered,
    make_file_lines,
    make_baseload_file,
    collect_sorted_rows,
)

BASELOAD_CATALOG = MODEL_CATALOG.only("baseload")


def feed(spark, job, catalog, output_dir, *files, **options):
    """Write files to the inbox, run the job on all available input, and return its store."""
    inbox = Inbox(spark, output_dir / "inbox")
    if files:
        inbox.drop(delivered(spark, *files).repartition(2))
    writer = job(inbox.stream(), catalog, str(output_dir), **options)
    writer.trigger(availableNow=True).start().awaitTermination()
    return Store(spark, output_dir)


def remove_checkpoint_commit(output_dir, batch_id):
    """Simulate a failure between the store commit and the checkpoint commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "_progress" / "commits" / name).unlink(
            missing_ok=name.startswith(".")
        )


def test_ingest_is_idempotent_on_batch_retry(spark, tmp_path):
    feed(
        spark,
        loading.ingest,
        BASELOAD_CATALOG,
        tmp_path,
        make_baseload_file(1, "1,1,1", "1,1"),
    )
    remove_checkpoint_commit(tmp_path, 0)
    store = feed(spark, loading.ingest, BASELOAD_CATALOG, tmp_path)
    assert store.version == 1
    assert (store.read("history").count(), store.read("quarantine").count()) == (1, 1)


def test_streaming_upsert_keeps_latest_records_with_late_deliveries(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox")
    query = loading.keep_current(
        inbox.stream(), BASELOAD_CATALOG, str(tmp_path)
    ).start()
    try:
        for file in (
            make_baseload_file(5, "1,1,50"),
            make_baseload_file(2, "1,1,20", "1,2,20"),
        ):
            inbox.drop(delivered(spark, file))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        Store(spark, tmp_path).read("baseload"), "hour", "load"
    ) == [(1, 50), (2, 20)]


def test_daily_quality_includes_late_lines_without_double_counting(spark, tmp_path):
    job = monitors.daily_quality
    feed(
        spark,
        job,
        BASELOAD_CATALOG,
        tmp_path,
        make_baseload_file(1, "1,1,1"),
        make_baseload_file(2, day=100),
    )
    remove_checkpoint_commit(tmp_path, 0)
    store = feed(spark, job, BASELOAD_CATALOG, tmp_path, make_baseload_file(3, "1,1"))
    assert collect_sorted_rows(store.read("daily_quality").drop("day", "resource")) == [
        (1, 0, 0, None),
        (2, 2, 1, 0.5),
    ]


def test_duplicate_file_is_counted_once(spark, tmp_path):
    for _ in range(2):
        store = feed(
            spark,
            monitors.daily_quality,
            BASELOAD_CATALOG,
            tmp_path,
            make_baseload_file(1, "1,1,1"),
        )
    assert collect_sorted_rows(
        store.read("daily_quality"), "n_headers", "n_records"
    ) == [(1, 1)]


def test_second_backfill_into_the_same_output_adds_only_new_files(spark, tmp_path):
    old_file = make_baseload_file(1, "1,1,1")
    new_file = make_baseload_file(2, "1,1,1")
    for files in ([old_file], [old_file, new_file]):
        store = replay(
            monitors.daily_quality,
            delivered(spark, *files),
            BASELOAD_CATALOG,
            str(tmp_path),
        )
    assert collect_sorted_rows(store.read("daily_quality"), "n_records") == [(2,)]


def test_out_of_order_file_backdates_completion_time(spark, tmp_path):
    def ingest_and_get_status(file):
        store = feed(
            spark,
            monitors.profile_completeness,
            BASELOAD_CATALOG,
            tmp_path,
            file,
            hours=range(1, 4),
        )
        (row,) = store.read("completeness").toArrow().to_pylist()
        return row["n_hours"], row["first_missing"], row["completed_at"]

    assert ingest_and_get_status(
        make_baseload_file(1, "1,1,5", "1,2,", "1,3,5", "1,9,5")
    ) == (2, 2, None)
    assert ingest_and_get_status(make_baseload_file(2, "1,2,5", day=9)) == (
        3,
        None,
        NEW_YEAR + timedelta(days=9),
    )
    assert ingest_and_get_status(make_baseload_file(3, "1,2,5", day=4)) == (
        3,
        None,
        NEW_YEAR + timedelta(days=4),
    )


def test_prices_join_across_batches_regardless_of_arrival_order(spark, tmp_path):
    def make_base_file(delivery_id, day, *records):
        header = "region,year,hour,price_wt"
        return make_file_lines(
            delivery_id, "BaseElecPrice.csv", header, *records, day=day
        )

    def make_dual_file(delivery_id, day, *records):
        return make_file_lines(
            delivery_id, "testPrices.csv", "region,year,hour,Dual", *records, day=day
        )

    batches = [
        [
            make_base_file(1, 0, "1,2030,1,10", "1,2030,1,10"),
            make_dual_file(1, 0, "2,2030,1,5"),
        ],
        [
            make_dual_file(2, 14, "1,2030,1,13"),
            make_dual_file(3, 15, "1,2030,1,99"),
            make_base_file(4, 90, "2,2030,1,99"),
        ],
        [make_base_file(5, 1, "2,2030,1,5")],
    ]
    for files in batches:
        feed(spark, reconciliation.reconcile_prices, MODEL_CATALOG, tmp_path, *files)
    remove_checkpoint_commit(tmp_path, 2)
    store = feed(spark, reconciliation.reconcile_prices, MODEL_CATALOG, tmp_path)
    assert collect_sorted_rows(
        reconciliation.summarize_discrepancies(store.read("pairs"))
    ) == [
        (1, 2030, 2, 2, 3.0),
        (2, 2030, 1, 0, 0.0),
    ]
