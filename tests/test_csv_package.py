"""Tests for reading and writing CSV files on disk. The malformed files are synthetic."""

import csv
import math
import random

import pytest
from pyspark.sql.functions import col, expr

from gridprep.catalog import MODEL_CATALOG, Catalog, declare_resource
from gridprep.deliveries.checks import build_validation_report
from gridprep.sources.csv_package import CsvPackage
from gridprep.sources.lines import read_deliveries, read_lines, write_csv_files
from gridprep.sources.quoting import scan_records
from tests.support import (
    delivered,
    make_file_lines,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def make_csv_package(spark, root, content):
    (root / "BaseLoad.csv").write_bytes(content.encode())
    return CsvPackage(spark, root, MODEL_CATALOG)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    lines_df = read_lines(session, [str(tmp_path)])
    assert collect_sorted_rows(lines_df, "line_no", "line") == list(enumerate(lines, 1))


def test_reads_delivery_directories_as_lines(spark, tmp_path):
    (tmp_path / "7000000001").mkdir()
    (tmp_path / "7000000001" / "Ä + b (copy).csv").write_text("x\r\ny\r\n")
    assert collect_sorted_rows(
        read_deliveries(spark, str(tmp_path)).drop("received_at")
    ) == [
        (7000000001, "Ä + b (copy).csv", 1, "x"),
        (7000000001, "Ä + b (copy).csv", 2, "y"),
    ]


def test_bom_quotes_and_spaces_do_not_change_values(spark, tmp_path):
    package = make_csv_package(
        spark, tmp_path, '\ufeff"region",hour,Load\n"1", +2 ,3.5\n\n,,\n1,5,'
    )
    assert collect_sorted_rows(package.read("baseload")) == [
        (None, None, None),
        (1, 2, 3.5),
        (1, 5, None),
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("hour,region,Load\n1,2,3", "wrong header in line 1"),
        ("region,hour,load\n", "wrong header in line 1"),
        ("", "wrong header in line 1"),
        ("region,hour,Load\n1,2,3\n1,2,NaN", "malformed record in line 3"),
        ("region,hour,Load\n1,2", "malformed record in line 2"),
    ],
)
def test_strict_read_rejects_malformed_input(spark, tmp_path, content, problem):
    with pytest.raises(Exception, match=f"{problem} of .*BaseLoad.csv"):
        make_csv_package(spark, tmp_path, content).read("baseload").count()


def test_strict_read_of_split_file_uses_single_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    text = "region,hour,Load\n" + "".join(f"1,{hour},2\n" for hour in range(600))
    df = make_csv_package(session, tmp_path, text).read("baseload")
    assert collect_sorted_rows(df.filter("hour > 0"), "hour") == [
        (hour,) for hour in range(1, 600)
    ]
    assert (
        get_physical_plan(df).count("FileScan"),
        "Exchange" in get_physical_plan(df),
    ) == (1, False)
    assert "Python" not in get_physical_plan(df)
    with pytest.raises(
        Exception, match=r"malformed record in line \d+ after byte 4000"
    ):
        make_csv_package(session, tmp_path, text + "region,hour,Load").read(
            "baseload"
        ).count()


def test_directory_read_validates_each_header_and_coalesces_small_files(
    spark, tmp_path
):
    (table_dir := tmp_path / "T.csv").mkdir()
    for i in range(30):
        (table_dir / f"{i}.csv").write_text(f"a,b\na,b\n{i},x")
    package = CsvPackage(
        spark, tmp_path, Catalog([declare_resource("T.csv", "a:string b:string")])
    )
    df = package.read("t")
    assert collect_sorted_rows(df) == sorted(
        [("a", "b")] * 30 + [(str(i), "x") for i in range(30)]
    )
    assert df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert df.sparkSession is spark
    (table_dir / "17.csv").write_text("17,x\na,b")
    with pytest.raises(Exception, match="wrong header in line 1 of .*17.csv"):
        package.read("t").filter("a = '3'").count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_cells_are_preserved_across_input_splits(
    cluster_like, tmp_path, line_end
):
    session = cluster_like.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.files.maxPartitionBytes", "397")
    fragments = ["\n", "\r\n", "\r", '"', ",", "é", "Name,Note,Value", "1,2,3", " "]
    cells = [
        "x" + "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(300)
    ]
    cells[100:160] = ["plain"] * 59 + ["over,several,9\nsplits,too,8\n" * 50]
    rows = [(*cells[i : i + 2], i) for i in range(0, 300, 2)]
    with (tmp_path / "T.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("Name", "Note", "Value"), *rows]
        )
    catalog = Catalog([declare_resource("T.csv", "Name:string Note:string Value")])
    package = CsvPackage(session, tmp_path, catalog)
    assert collect_sorted_rows(package.read("t")) == sorted(rows)
    assert collect_sorted_rows(
        build_validation_report(package.lines(), catalog), "n_rows", "valid"
    ) == [(150, True)]


def test_unmatched_quotes_and_oversized_records_do_not_merge_lines(spark, tmp_path):
    lines = ['"a', 'b",1', 'stray"', "c,2", 'quote"s']
    lines += ['"too', *["long"] * 9, 'end",3', '"open', "d,4"]
    (tmp_path / "T.csv").write_text("\n".join(lines))
    records_df = scan_records(spark, [str(tmp_path)], max_record_bytes=500)
    assert collect_sorted_rows(records_df, "row", "line") == list(
        enumerate(['"a\nb",1', "", *lines[2:]], 1)
    )


def test_strict_read_rejects_unterminated_quote(spark, tmp_path):
    (tmp_path / "T.csv").write_text('a,b\n"x\ny",1\n"z,2\nw,3')
    with pytest.raises(Exception, match="malformed record in line 4"):
        CsvPackage(
            spark, tmp_path, Catalog([declare_resource("T.csv", "a:string b")])
        ).read("t").count()


@pytest.mark.parametrize("name", ["type", "scheme", "format", "mediatype"])
def test_unsupported_resource_is_rejected(name):
    (entry,) = MODEL_CATALOG.only("baseload").to_descriptor()["resources"]
    with pytest.raises(ValueError, match=f"'baseload' has the {name} 'xlsx'"):
        Catalog.from_descriptor({"resources": [entry | {name: "xlsx"}]})


def test_declared_encoding_is_used(spark, tmp_path):
    descriptor = MODEL_CATALOG.only("endusebaseshares").to_descriptor()
    descriptor["resources"][0]["encoding"] = "iso-8859-1"
    (tmp_path / "EnduseBaseShares.csv").write_text(
        "enduse_cat,base_year_share\nkühl,1", "latin-1"
    )
    package = CsvPackage(spark, tmp_path, Catalog.from_descriptor(descriptor))
    assert collect_sorted_rows(package.read("endusebaseshares")) == [("kühl", 1.0)]

    CsvPackage(spark, tmp_path / "out", package.catalog.in_utf8()).publish(package.read)
    assert "kühl" in "".join(
        part.read_text("utf-8") for part in tmp_path.rglob("part-*")
    )


def test_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="leaves the package"):
        CsvPackage(
            spark, tmp_path, Catalog([declare_resource("../x.csv", "k v")])
        ).read("../x")


def test_large_export_writes_header_in_every_part_file(spark, tmp_path):
    lines = [f"1,{hour},0.5" for hour in range(10)]
    lines_df = delivered(
        spark, make_file_lines(1, "BaseLoad.csv", "region,hour,Load", *lines)
    )
    write_csv_files(
        lines_df.repartition(3), str(tmp_path / "BaseLoad.csv"), lines_per_part=4
    )
    parts = [part.read_text().splitlines() for part in sorted(tmp_path.rglob("part-*"))]
    assert [part[0] for part in parts] == ["region,hour,Load"] * 3
    assert [line for part in parts for line in part[1:]] == lines


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_published_values_round_trip_exactly(spark, tmp_path, compression):
    catalog = Catalog([declare_resource("T.csv", "Name:string Count Value:number")])
    preserved_rows = [
        (' a, "b" ', 2.0**62, 0.1 + 0.2),
        ("#ü\\", -1.0, 5e-324),
        ('"', 0.0, 1.7e308),
        ("\t", 1.0, -1.0),
        ("two\nlines", 2.0, 2.0),
        ('\n\n"\r\n1,2,3\r', 3.0, 3.0),
    ]
    nulled_rows = [("", 1.5, math.nan), ("  ", math.inf, -math.inf), (None, None, None)]
    df = create_df(
        spark, "name string, count double, value double", preserved_rows + nulled_rows
    )
    CsvPackage(spark, tmp_path / "p", catalog).publish(lambda _: df, compression)

    published = CsvPackage.open(spark, tmp_path / "p")
    assert collect_sorted_rows(published.scan("t")) == [
        (None, None, None)
    ] * 3 + sorted(preserved_rows)
    assert collect_sorted_rows(published.read("t")) == collect_sorted_rows(
        published.scan("t")
    )
    assert bool(list(tmp_path.rglob("*.gz"))) == (compression == "gzip")
    with pytest.raises(FileExistsError):
        published.publish(lambda _: df)


def test_failed_publish_leaves_no_readable_package(spark, tmp_path):
    failing_df = spark.range(9).select(
        col("id").alias("k"), expr("9 div (id - 5)").alias("v")
    )
    package = CsvPackage(
        spark, tmp_path / "p", Catalog([declare_resource("T.csv", "k v")])
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        package.publish(lambda _: failing_df)
    assert not (tmp_path / "p" / "T.csv").exists()
    with pytest.raises(FileNotFoundError, match="not a complete package"):
        CsvPackage.open(spark, tmp_path / "p")
