"""Test helpers for building small inputs and comparing results."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridprep.catalog import MODEL_CATALOG
from gridprep.plans.statements import build_standalone_query
from gridprep.sources.stored import LINES_SCHEMA

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def clean(spark, name, *rows):
    """Create a resource's model input DataFrame from tuples in declared column order."""
    resource = MODEL_CATALOG[name]
    keys = (
        f"{key.column} {'long' if key.is_numeric else 'string'}"
        for key in resource.keys
    )
    return create_df(
        spark, f"{', '.join(keys)}, {resource.measure.column} double", rows
    )


def make_file_lines(delivery_id, path, *lines, day=0):
    """Build the line rows of a delivered file; a None entry skips that line number."""
    received_at = NEW_YEAR + timedelta(days=day)
    numbered = enumerate(lines, 1)
    return [
        (delivery_id, path, line_no, line, received_at)
        for line_no, line in numbered
        if line is not None
    ]


def make_baseload_file(delivery_id, *lines, day=0):
    """Build the line rows of a delivered base load file with a valid header."""
    return make_file_lines(
        delivery_id, "BaseLoad.csv", "region,hour,Load", *lines, day=day
    )


def delivered(spark, *files):
    return create_df(spark, LINES_SCHEMA, [line for file in files for line in file])


def write_csv_package(package_dir, **records):
    """Write a descriptor and, for each named resource, a CSV file with a header and its records."""
    catalog = MODEL_CATALOG.only(*records)
    package_dir.mkdir(exist_ok=True)
    (package_dir / "datapackage.json").write_text(json.dumps(catalog.to_descriptor()))
    for resource in catalog:
        lines = [",".join(resource.labels), *records[resource.name]]
        (package_dir / resource.path).write_text("\n".join(lines))
    return package_dir


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_tuples(pdf, *columns):
    """Return the given columns of a pandas DataFrame as a list of tuples."""
    return list(pdf[list(columns)].itertuples(index=False, name=None))


def run_sql(package_dir, sql):
    """Run a DuckDB query against a stored package and return an Arrow table."""
    connection = duckdb.connect()
    for table_path in Path(package_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def select(package_dir, sql):
    """Run SQL that may use the raw and clean resource views and return a pandas DataFrame."""
    return run_sql(package_dir, build_standalone_query(sql)).to_pandas()


def make_altered_package(source_dir, target_dir, table_name, replacement):
    """Mirror a package in `target_dir`, replacing one column of one table with an expression."""
    for source_path in Path(source_dir).glob("*.parquet"):
        if source_path.stem != table_name:
            (target_dir / source_path.name).symlink_to(source_path)
    altered_table = run_sql(
        source_dir, f"SELECT * REPLACE ({replacement}) FROM {table_name}"
    )
    pq.write_table(altered_table, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def _normalize_for_comparison(table):
    def normalize_type(column):
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64())
        return (
            column.cast(pa.string())
            if pa.types.is_large_string(column.type)
            else column
        )

    table = pa.table({name: normalize_type(table[name]) for name in table.column_names})
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match in columns, types and rows, within float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )
