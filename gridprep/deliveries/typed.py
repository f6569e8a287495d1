"""Parse the raw text of validated records into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    raise_error,
    replace,
    when,
)

from gridprep.catalog import SPARK_TYPES, Catalog, FieldSpec, Resource
from gridprep.deliveries import records


def _cast_cell_sql(cell: str, declared_type: str) -> str:
    """Build the SQL to cast a cell that is known to be blank or valid for its declared type."""
    if declared_type == "string":
        return f"CASE WHEN trim({cell}) != '' THEN {cell} END"
    return f"try_cast({cell} AS {SPARK_TYPES[declared_type].simpleString()})"


def _cells(condition: Column | None) -> Column:
    cells = records.line_cells()
    return cells if condition is None else when(condition, cells)


def _declared_field_sql(cells_column: str, resource: Resource, field: FieldSpec) -> str:
    cell = f"get({cells_column}, {resource.fields.index(field)})"
    return f"{_cast_cell_sql(cell, field.type)} AS `{field.column}`"


def with_declared_fields(
    df: DataFrame, resource: Resource, condition: Column | None = None
) -> DataFrame:
    """Add a resource's fields as typed columns; `condition` identifies the well-formed records."""
    field_exprs = (
        _declared_field_sql("_cells", resource, field) for field in resource.fields
    )
    return df.withColumn("_cells", _cells(condition)).selectExpr(
        *df.columns, *field_exprs
    )


def parse_numeric_fields(df: DataFrame, resource: Resource) -> DataFrame:
    """Parse well-formed, all-numeric records, whose cells cannot contain a comma.

    Each cell is extracted as a substring of the line, which avoids array allocation and regexes.
    """

    def build_field_sql(position: int, field: FieldSpec) -> str:
        cell = f"substring_index(substring_index(line, ',', {position}), ',', -1)"
        return f"{_cast_cell_sql(cell, field.type)} AS `{field.column}`"

    unquoted_df = df.select(replace("line", lit('"')).alias("line"))
    return unquoted_df.selectExpr(
        *(build_field_sql(*entry) for entry in enumerate(resource.fields, 1))
    )


def get_shared_column_mapping(resource: Resource) -> dict[FieldSpec, str]:
    """Map a resource's key and measure fields to their columns in a multi-resource table."""
    measure_mapping = (
        {resource.measure: f"{resource.measure.type}_value"} if resource.measure else {}
    )
    return {key: key.column for key in resource.keys} | measure_mapping


def with_shared_fields(
    df: DataFrame, catalog: Catalog, condition: Column | None = None
) -> DataFrame:
    """Add the columns from `get_shared_column_mapping` for every resource in the catalog.

    `condition` identifies the accepted records. Numeric keys are cast to integers, and a column is
    null for resources with no field mapped to it. Records of flag tables also keep their cells in
    the `flags` column.
    """
    typed_columns = list(
        dict.fromkeys(
            (c, f.type)
            for r in catalog
            for f, c in get_shared_column_mapping(r).items()
        )
    )
    for column, declared_type in typed_columns:
        if declared_type != "string" and (column, "string") in typed_columns:
            raise ValueError(
                f"resources that are loaded together disagree on the type of {column}"
            )

    def get_field_indices(resource: Resource) -> list[int | None]:
        field_indices = {
            (c, f.type): resource.fields.index(f)
            for f, c in get_shared_column_mapping(resource).items()
        }
        return [field_indices.get(typed_column) for typed_column in typed_columns]

    exprs_by_column: dict[str, list[str]] = {}
    for index, (column, declared_type) in enumerate(typed_columns):
        value_sql = _cast_cell_sql(f"get(_cells, _layout[{index}])", declared_type)
        is_numeric_key = declared_type == "number" and column in catalog.dimensions
        exprs_by_column.setdefault(column, []).append(
            f"bigint({value_sql})" if is_numeric_key else value_sql
        )
    field_exprs = [
        expr(f"coalesce({', '.join(exprs)})").alias(c)
        for c, exprs in exprs_by_column.items()
    ]
    if flag_files := [resource.path for resource in catalog if not resource.measure]:
        field_exprs.append(
            when(col("path").isin(flag_files), col("_cells")).alias("flags")
        )

    # One lookup per record returns all field indices, regardless of the number of resources.
    temp_columns = {
        "_cells": _cells(condition),
        "_layout": records.lookup_by_path(catalog, get_field_indices, "array<int>"),
    }
    return df.withColumns(temp_columns).select(*df.columns, *field_exprs)


def select_resource_records(
    df: DataFrame, resource: Resource, *extra_columns: str
) -> DataFrame:
    """Select one resource's rows from `with_shared_fields` output, using its own column names."""
    column_mapping = get_shared_column_mapping(resource)
    field_exprs = (
        (
            f"`{column_mapping[f]}` AS `{f.column}`"
            if f in column_mapping
            else _declared_field_sql("flags", resource, f)
        )
        for f in resource.fields
    )
    return df.filter(col("resource") == resource.name).selectExpr(
        *field_exprs, *extra_columns
    )


def get_records_or_fail(
    lines_df: DataFrame, catalog: Catalog, location: Column
) -> DataFrame:
    """Return the records from lines of declared files, failing on any invalid header or record.

    Validation runs in a filter, so it applies even to queries that read no columns, such as a
    count. `location` identifies the line in the error message.
    """
    header_matches = records.line_labels() == records.declared_labels(catalog)
    is_valid = when(records.is_header(), header_matches).otherwise(
        records.is_well_formed()
    )
    error_reason = when(records.is_header(), "wrong header").otherwise(
        "malformed record"
    )
    error = raise_error(format_string("%s in %s", error_reason, location))
    checked_df = records.with_defects(lines_df, catalog)
    valid_df = checked_df.filter(when(is_valid, records.is_record()).otherwise(error))
    return valid_df.select("path", "line")
