"""Tests for data quality checks and repairs on hand-checkable inputs with synthetic defects."""

import math
from datetime import timedelta

import pytest

from gridprep.catalog import MODEL_CATALOG
from gridprep.deliveries import checks, inference, revisions, routing
from gridprep.plans.loading.jobs import adequacy_from_csv
from gridprep.plans.quality import jobs as quality_jobs
from gridprep.quality import anomalies, integrity, rules
from gridprep.sources.package import Package
from gridprep.sources.store import Store
from gridprep.sources.stored import save_package
from tests.support import (
    NEW_YEAR,
    clean,
    delivered,
    make_file_lines,
    create_df,
    make_baseload_file,
    collect_sorted_rows,
)

BASELOAD = MODEL_CATALOG["baseload"]


def package(spark, **rows):
    return Package(
        spark, MODEL_CATALOG.only(*rows), lambda name: clean(spark, name, *rows[name])
    )


def long_tables(spark, **rows):
    return package(spark, **rows).long_tables(MODEL_CATALOG.only(*rows))


def test_cell_errors_are_reported_and_invalid_records_quarantined(spark, tmp_path):
    records = ["1,1,5", "1.0,2,1d", "1,3", ", ,", "", ",4,", '1,"5,6']
    lines = delivered(
        spark,
        make_baseload_file(1, *records),
        make_file_lines(2, "BaseLoad.csv", "x", "1,1,5"),
    )
    errors_df = checks.check_cells(lines, MODEL_CATALOG)
    assert collect_sorted_rows(
        errors_df, "line_no", "position", "field", "value", "error"
    ) == [
        (3, 1, "region", "1.0", "type_error"),
        (3, 3, "Load", "1d", "type_error"),
        (4, 0, None, None, "wrong_width"),
        (5, 0, None, None, "blank_row"),
        (8, 0, None, None, "wrong_width"),
    ]
    valid_df, invalid_df = routing.split_valid(Store(spark, tmp_path), lines, BASELOAD)
    assert collect_sorted_rows(valid_df) == [(1, 2, 1, 1, 5), (1, 7, None, 4, None)]
    assert collect_sorted_rows(invalid_df.drop("record")) == [
        (1, 3, 2),
        (1, 4, 1),
        (1, 5, 1),
        (1, 8, 1),
        (2, 2, 1),
    ]


def test_infer_schema_selects_narrowest_compatible_type(spark):
    csv_lines = ["region,hour,Load,note", f"1,{2**63},NaN,", " ,2,3,", "x,x"]
    result_df = inference.infer_schema(
        delivered(spark, make_file_lines(1, "BaseLoad.csv", *csv_lines)), MODEL_CATALOG
    )
    assert collect_sorted_rows(result_df.drop("delivery_id", "path")) == [
        (1, "region", "integer", 1, "integer"),
        (2, "hour", "number", 0, "integer"),
        (3, "Load", "string", 0, "number"),
        (4, "note", "string", 2, None),
    ]


def test_null_violates_only_required_rule(spark):
    rows = [
        (1, 0, "a"),
        (2, 1, "b"),
        (3, None, None),
        (4, math.nan, "a\n"),
        (5, 1.5, "c"),
    ]
    validation_rules = [
        rules.required("x"),
        rules.in_range("x", 0, 1),
        rules.allowed("name", "a", "b"),
        rules.matches("name", "[a-z]"),
    ]
    violations_df = rules.check_rules(
        create_df(spark, "id long, x double, name string", rows),
        ["id"],
        validation_rules,
    )
    assert collect_sorted_rows(violations_df, "id", "rule") == [
        (3, "required"),
        *[(4, "allowed"), (4, "pattern"), (4, "range")],
        *[(5, "allowed"), (5, "range")],
    ]


def test_check_unique_distinguishes_exact_duplicates_from_conflicts(spark):
    values_by_year = {1: [5, 5], 2: [5, 6, 6, 7], 3: [None, None], 4: [5], None: [1, 1]}
    scalars = [
        (year, value) for year, values in values_by_year.items() for value in values
    ]
    duplicates_df = integrity.check_unique(long_tables(spark, loadscalar=scalars))
    assert collect_sorted_rows(duplicates_df.drop("resource")) == [
        ("1", 2, 1),
        ("2", 4, 3),
        ("3", 2, 0),
    ]


def test_check_references_ignores_null_and_fractional_keys(spark):
    child = create_df(spark, "region1 double", [(1,), (2,), (2,), (3.5,), (None,)])
    parent = create_df(spark, "region long", [(1,), (None,)])
    assert collect_sorted_rows(
        integrity.check_references(child, parent, {"region1": "region"})
    ) == [(2, 2)]


def test_check_coverage_handles_large_inferred_domain(spark):
    hours = spark.range(-70, 150_000).selectExpr(
        "id AS hour", "explode(array(1, 2)) AS site"
    )
    missing_df = integrity.check_coverage(
        hours.filter("site = 1 OR abs(hour) != 65"), ["site"], "hour"
    )
    assert collect_sorted_rows(missing_df) == [(2, -65), (2, 65)]


def test_dimension_members_and_region_readiness(spark):
    resources = {
        "baseload": [(1, 1, 5), (2, None, 5), (None, 1, 5)],
        "reservemargin": [(1, 0), (3, 0)],
    }
    tables = long_tables(spark, **resources)
    assert collect_sorted_rows(
        integrity.build_dimension_members(tables, MODEL_CATALOG.only(*resources))
    ) == [
        ("hour", "1", 1, True),
        ("region", "1", 2, True),
        ("region", "2", 1, False),
        ("region", "3", 1, False),
    ]
    assert collect_sorted_rows(
        integrity.check_region_readiness(tables, ["reservemargin", "baseload"])
    ) == [
        (1, 2, "", True),
        (2, 0, "baseload, reservemargin", False),
        (3, 1, "baseload", False),
    ]


def test_check_shares_tolerance_is_inclusive(spark):
    shares = [("a", 0.5), ("a", 0.75), ("b", 0.5), ("b", None), ("c", None)]
    result_df = integrity.check_shares(
        create_df(spark, "use string, x double", shares), ["use"], "x", 0.25
    )
    assert collect_sorted_rows(result_df) == [("a", 1.25, True), ("b", 0.5, False)]


def test_outlier_detection_skips_regions_with_zero_median_absolute_deviation(table):
    loads = {1: [9, 10, 11, 12, 111], 2: [5, 5, 5, 5, 500]}
    df = table(
        "baseload",
        *(
            (region, hour, load)
            for region in loads
            for hour, load in enumerate(loads[region], 1)
        ),
    )
    assert collect_sorted_rows(anomalies.find_load_outliers(df)) == [
        (1, 5, 111, 11, pytest.approx(67.45))
    ]


def test_repair_load_interpolates_each_anomaly_type(table):
    loads = [10, None, 30, -1, 50, 9000, *[20] * 6, 50, 40, 60, 70]
    df = table(
        "baseload",
        *((1, hour, load) for hour, load in enumerate(loads, 1) if load is not None),
    )
    repaired_df = anomalies.repair_load(df, range(1, 17)).filter("repair IS NOT NULL")
    assert collect_sorted_rows(repaired_df.drop("region")) == [
        (2, 20, None, "missing"),
        (4, 40, -1, "negative"),
        (6, 35, 9000, "outlier"),
        *((hour, pytest.approx(5 * hour - 15), 20, "stuck") for hour in range(8, 13)),
    ]


def test_duplicate_profiles_require_identical_hours_and_factors(table):
    profiles = {1: {1: 0.5, 2: 1}, 2: {1: 0.5, 2: 1}, 3: {1: 1, 2: 0.5}, 4: {1: 0.5}}
    rows = [
        (7, region, 1, *hour_factor)
        for region, profile in profiles.items()
        for hour_factor in profile.items()
    ]
    duplicates_df = anomalies.find_duplicate_profiles(table("capfactorvre", *rows))
    assert collect_sorted_rows(duplicates_df) == [
        (1, 7, 1, 1, 7, 1, 2, 2),
        (2, 7, 1, 1, 7, 1, 2, 2),
    ]


def test_only_latest_revision_is_flagged_as_suspect(spark, table):
    stored_df = table("baseload", *((1, hour, 4) for hour in range(1, 6)), (1, 6, 0))
    records = ["1,1,400", "1,2,-4", "1,3,8", "1,4,", "1,5,40", "1,5,4", "1,6,10"]
    suspect_df = revisions.find_suspect_revisions(
        delivered(spark, make_baseload_file(1, *records)), stored_df, BASELOAD
    )
    assert collect_sorted_rows(suspect_df, "hour", "suspicion") == [
        (1, "scale"),
        (2, "sign"),
    ]


def test_diff_against_release_reports_only_effective_changes(spark):
    lines = delivered(
        spark,
        make_baseload_file(5, "1,1,4", "1,2,4", "1,3,4"),
        make_baseload_file(6, "1,1,4.0", "1,2,", "1,4,", day=10),
        make_baseload_file(2, "1,3,9", day=20),
    )
    diff_df = revisions.diff_against_release(
        lines, MODEL_CATALOG, NEW_YEAR + timedelta(days=10)
    )
    assert collect_sorted_rows(diff_df.drop("resource")) == [
        ("1|2", "changed", 4, None),
        ("1|4", "added", None, None),
    ]


def test_adequacy_uses_latest_deliveries(spark, tmp_path):
    lines = delivered(
        spark,
        make_baseload_file(1, "1,1,80", "1,2,80", "1,3,500", "2,1,8"),
        make_baseload_file(2, "1,3,", "1,4,oops"),
        make_file_lines(1, "LoadScalar.csv", "year,scalar", "2030,1.25"),
        make_file_lines(1, "ReserveMargin.csv", "region,ReserveMargin", "1,0.5"),
        make_file_lines(
            1, "SupplyCurve.csv", "region,tech,step,year,SupplyCurve", "1,1,1,2030,150"
        ),
    )
    empty_package = package(
        spark, baseload=[], loadscalar=[], reservemargin=[], supplycurve=[]
    )
    save_package(empty_package, tmp_path / "package", {"csv_lines": lines})
    assert collect_sorted_rows(adequacy_from_csv(spark, tmp_path / "package")) == [
        (1, 2030, 1, 100, 150, 150, 0),
        (2, 2030, 1, 10, None, 0, None),
    ]


def test_quality_jobs_profile_measures_and_detect_stuck_readings(spark, tmp_path):
    loads = [(1, hour, 4) for hour in (1, 2, 3, 4, 5, 6, 6, 8)] + [
        (None, 1, -4),
        (2, 1, -8),
    ]
    loads += [(1, 7, None), (1, 3, math.inf), (1, 9, math.nan)]
    rows = {"baseload": loads, "ramprate": [(1, 1), (1, 2)]}
    source = Package(
        spark,
        MODEL_CATALOG.measured(),
        lambda name: clean(spark, name, *rows.get(name, [])),
    )
    folder = save_package(source, str(tmp_path / "package")).folder
    assert collect_sorted_rows(quality_jobs.stuck_readings(spark, folder)) == [
        (1, 1, 6, 6, 4)
    ]
    profiles = {
        name: stats
        for name, *stats in quality_jobs.profile_measures(spark, folder).collect()
    }
    assert profiles["baseload"] == pytest.approx(
        [13, 1, 2, 2, -8, 4, 2, 4, math.sqrt(16.8)]
    )
    assert profiles["ramprate"] == [2, 0, 0, 0, 1, 2, 1.5, 1.5, 0.5]
    assert profiles["fomcost"] == [0, 0, 0, 0, *[None] * 5]
