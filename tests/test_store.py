import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from gridprep.sources.store import Store
from gridprep.workspace import materialize, get_shared_folder
from tests.support import collect_sorted_rows


def test_writes_are_visible_to_other_readers_only_after_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append("a", spark.range(2))
    store.commit()
    store.append("a", spark.range(2, 3))
    store.replace("b", spark.range(1))
    assert store.read("a").count() == 3
    assert Store(spark, tmp_path).read("a").count() == 2
    assert "b" not in Store(spark, tmp_path)

    store.commit()
    assert Store(spark, tmp_path).read("a").count() == 3
    assert Store(spark, tmp_path, version=1).read("a").count() == 2


def test_append_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append("t", spark.range(1))
    store.append("t", spark.range(1, 2).selectExpr("array('x') AS tags", "id"))
    assert collect_sorted_rows(store.read("t")) == [(0, None), (1, ["x"])]
    with pytest.raises(ValueError, match="cannot become string"):
        store.append("t", spark.range(1).selectExpr("string(id) AS id"))


def test_concurrent_commit_of_same_version_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_opens_latest_version_when_older_manifest_is_missing(spark, tmp_path):
    store = Store(spark, tmp_path)
    for size in (1, 2, 3):
        store.replace("t", spark.range(size))
        store.commit()
    (tmp_path / "_manifests" / "00000001.json").unlink()
    reopened = Store(spark, tmp_path)
    assert (reopened.version, reopened.read("t").count()) == (3, 3)
    reopened.append("t", spark.range(1))
    reopened.commit()
    assert Store(spark, tmp_path).version == 4


def test_empty_append_does_not_create_new_version(spark, tmp_path):
    for size in (2, 0):
        store = Store(spark, tmp_path)
        store.append("t", spark.range(size))
        store.commit()
    assert Store(spark, tmp_path).version == 1


def test_upsert_writes_only_changes_and_compaction_preserves_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gridprep.sources.store.MAX_PARTS", 3)
    store = Store(spark, tmp_path)

    def upsert(df, issue, value):
        changes = df.selectExpr("id", f"{issue} AS issue", f"{value} AS value")
        written = store.upsert("t", changes, ["id"], ["issue"], live="value >= 0")
        store.commit()
        return written

    base_files = set(upsert(spark.range(50_000), 0, 0).inputFiles())
    for key, issue, value in [
        (1, 5, 50),
        (1, 4, 40),
        (2, 1, -1),
        (3, 1, 30),
        (-1, 1, 10),
    ]:
        assert upsert(spark.range(key, key + 1), issue, value).count() == 1
    table = Store(spark, tmp_path).read("t")
    assert collect_sorted_rows(table.filter("id < 4"), "id", "value") == [
        (-1, 10),
        (0, 0),
        (1, 50),
        (3, 30),
    ]
    assert (
        base_files < set(table.inputFiles())
        and len(table.inputFiles()) <= len(base_files) + 2
    )


def test_route_creates_all_tables_even_when_empty(spark, tmp_path):
    df = spark.range(2).selectExpr("'left' AS table", "id", "-id AS other")
    routed = Store(spark, tmp_path).route(df, {"left": ["id"], "right": ["other"]})
    assert collect_sorted_rows(routed["left"]) == [(0,), (1,)]
    assert (routed["right"].dtypes, routed["right"].count()) == (
        [("other", "bigint")],
        0,
    )


def test_copied_store_reads_from_new_location(spark, tmp_path):
    store = Store(spark, tmp_path / "old")
    store.append("t", spark.range(1))
    store.commit()
    shutil.copytree(tmp_path / "old", tmp_path / "new")
    assert all(
        "/new/" in file
        for file in Store(spark, tmp_path / "new").read("t").inputFiles()
    )


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert Path(get_shared_folder(spark)).name in Path(file).parts


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
