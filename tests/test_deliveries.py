"""Tests for ingesting small hand-written deliveries with synthetic defects."""

import pytest

from gridprep.catalog import MODEL_CATALOG
from gridprep.deliveries import checks, routing
from gridprep.deliveries.resends import find_duplicate_files
from gridprep.quality.rules import in_range, required
from gridprep.sources.store import Store
from tests.support import (
    clean,
    delivered,
    make_file_lines,
    make_baseload_file,
    collect_sorted_rows,
)

BASELOAD = MODEL_CATALOG["baseload"]
SUPPLYCURVE = MODEL_CATALOG["supplycurve"]


def make_supplycurve_file(delivery_id, *lines):
    return make_file_lines(
        delivery_id, "SupplyCurve.csv", ",".join(SUPPLYCURVE.labels), *lines
    )


def test_header_errors_are_reported_by_position(spark):
    headers = [
        "hour,region,Load",
        "region,hour",
        "region,hour,Load,",
        "\ufeffregion,hour,Load",
    ]
    lines_df = delivered(
        spark, *(make_file_lines(n, "BaseLoad.csv", h) for n, h in enumerate(headers))
    )
    assert collect_sorted_rows(
        checks.check_headers(lines_df, MODEL_CATALOG).drop("path")
    ) == [
        (0, 1, "region", "hour", "wrong_label"),
        (0, 2, "hour", "region", "wrong_label"),
        (1, 3, "Load", None, "missing_label"),
        (2, 4, None, "", "extra_label"),
    ]


def test_report_counts_custom_rule_violations(spark):
    lines_df = delivered(
        spark, make_baseload_file(1, "1,1,-3", "1,2,", "1,3,x", "1,4,5")
    )
    rules = {"baseload": [required("load"), in_range("load", 0)]}
    report_df = checks.build_validation_report(
        lines_df, MODEL_CATALOG.only("baseload", "ramprate"), rules
    )
    assert collect_sorted_rows(report_df) == [
        ("baseload", 1, 4, 0, 1, 2, False, False),
        ("ramprate", 0, 0, 0, 0, 0, True, False),
    ]


def test_routing_releases_or_quarantines_entire_deliveries(spark, tmp_path):
    valid_file = make_baseload_file(1, "1,1,1", "", day=9)
    quarantined_files = [
        make_baseload_file(2, "1,1,1", "1,2,x"),
        make_baseload_file(3, "1,1,1"),
        make_file_lines(3, "notes.txt", "hi"),
    ]
    store = Store(spark, tmp_path)
    status_df = routing.route_deliveries(
        store, delivered(spark, valid_file, *quarantined_files), MODEL_CATALOG
    )
    assert collect_sorted_rows(status_df, "delivery_id", "passed", "late") == [
        (1, True, True),
        (2, False, False),
        (3, False, False),
    ]
    assert collect_sorted_rows(store.read("released")) == collect_sorted_rows(
        delivered(spark, valid_file)
    )
    assert collect_sorted_rows(store.read("held")) == collect_sorted_rows(
        delivered(spark, *quarantined_files)
    )


def test_duplicate_files_require_same_lines_in_same_order(spark):
    lines_df = delivered(
        spark,
        make_file_lines(1, "b.csv", "x", "y"),
        make_file_lines(1, "B.csv", "x", None, "y"),
        make_file_lines(2, "b.csv", "y", "x"),
        make_file_lines(3, "b.csv", "x", "y", ""),
    )
    assert collect_sorted_rows(find_duplicate_files(lines_df)) == [
        (1, "b.csv", 1, "B.csv", 2, 2)
    ]
