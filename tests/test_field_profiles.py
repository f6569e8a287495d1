"""Tests for profiling the fields of a package."""

from gridprep.catalog import Catalog, declare_resource
from gridprep.quality.profiling import profile_fields
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_profiling_avoids_per_cell_structs_and_distinguishes_zero_from_null(spark):
    catalog = Catalog(
        [
            declare_resource("a.csv", "id x:number"),
            declare_resource("b.csv", "name:string y:number"),
        ]
    )
    numeric_rows = [(2**60, 0.0), (2**60 + 1, None), (None, -1.5), (2**60, -0.0)]
    string_rows = [("", None), (None, None), ("x", None)]
    tables = {
        r.name: create_df(spark, r.schema, rows)
        for r, rows in zip(catalog, (numeric_rows, string_rows))
    }
    profile_df = profile_fields(tables, catalog)
    assert "inline(array(" not in get_physical_plan(profile_df)
    assert collect_sorted_rows(profile_df) == [
        ("a", 1, "id", "integer", 4, 1, 2, 2.0**60, 2.0**60),
        ("a", 2, "x", "number", 4, 1, 2, -1.5, 0),
        ("b", 1, "name", "string", 3, 1, 2, None, None),
        ("b", 2, "y", "number", 3, 3, 0, None, None),
    ]
