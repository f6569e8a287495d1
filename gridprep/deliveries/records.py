"""Validation of delivered lines against the catalog, for all resources in a single pass."""

from collections.abc import Callable
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    expr,
    forall,
    get,
    lit,
    size,
    struct,
    try_element_at,
    when,
    zip_with,
)

from gridprep.catalog import Catalog, Resource
from gridprep.deliveries import FILE_KEY
from gridprep.functions.arrays import typed_literal
from gridprep.functions.cells import matches_type, header_labels, is_blank, split_cells
from gridprep.functions.numbers import whole
from gridprep.operators.skew import range_salted_join

ACCEPTED = "accepted"
LINES_PER_TASK = 1 << 20

# Regexes that match only values guaranteed to be valid, by type, for key and non-key fields.
_FAST_PATH_KEY_PATTERNS = {
    "integer": "[0-9]{1,18}+",
    "number": "[0-9]{1,18}+(?:[.]0)?+",
    "string": '[^", ][^",]*+',
}
_FAST_PATH_VALUE_PATTERNS = {
    "integer": "-?[0-9]{1,18}+",
    "number": "-?[0-9]{1,18}+(?:[.][0-9]*+)?+",
    "string": '[^",]*+',
}
_FIELD_SPECS_SCHEMA = (
    "array<struct<position: long, name: string, type: string, key: boolean>>"
)
_DEFECTS_SCHEMA = (
    "array<struct<position: long, field: string, value: string, error: string>>"
)


def is_header() -> Column:
    """Return whether a line is the header, which is always line 1 regardless of content."""
    return expr("line_no = 1")


def is_record() -> Column:
    """Return whether a line is a data record, i.e. a non-empty line after the header."""
    return expr("line_no > 1 AND line != ''")


# Cache large expressions: building them takes longer than reading a small file.
@cache
def line_cells() -> Column:
    return split_cells(col("line"))


@cache
def line_labels() -> Column:
    return header_labels(col("line"))


def lookup_by_path(
    catalog: Catalog, value_func: Callable[[Resource], object], value_type: str
) -> Column:
    """Look up `value_func(resource)` by each line's path, returning null for undeclared paths."""
    lookup = {resource.path: value_func(resource) for resource in catalog}
    return try_element_at(
        typed_literal(lookup, f"map<string, {value_type}>"), col("path")
    )


def resource_name(catalog: Catalog) -> Column:
    """Return the name of the resource that a line belongs to."""
    return lookup_by_path(catalog, lambda resource: resource.name, "string")


def declared_labels(catalog: Catalog) -> Column:
    """Return the expected header labels for a line's file."""
    return lookup_by_path(catalog, lambda resource: resource.labels, "array<string>")


def filter_declared_files(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the lines whose path exactly matches one declared in the catalog."""
    return lines.filter(col("path").isin(catalog.paths))


@lru_cache
def header_matches(catalog: Catalog) -> Column:
    """Return an aggregate that checks whether a file's header has exactly the declared labels."""
    labels_match = line_labels().eqNullSafe(declared_labels(catalog))
    return bool_or(when(is_header(), labels_match).otherwise(False))


def _build_fast_path_pattern(resource: Resource) -> str:
    patterns = (
        (_FAST_PATH_KEY_PATTERNS if f in resource.keys else _FAST_PATH_VALUE_PATTERNS)[
            f.type
        ]
        for f in resource.fields
    )
    return rf"\A{','.join(patterns)}\z"


def _matches_fast_path(catalog: Catalog) -> Column:
    """Return whether one full-line regex proves a line valid, avoiding nearly all cell checks."""
    matches = (
        when(col("path").isin(group.paths), col("line").rlike(pattern))
        for pattern, group in catalog.grouped(_build_fast_path_pattern).items()
    )
    return coalesce(*matches, lit(None).cast("boolean"))


def _field_specs(resource: Resource) -> list[dict]:
    return [
        {
            "position": pos,
            "name": field.name,
            "type": field.type,
            "key": field in resource.keys,
        }
        for pos, field in enumerate(resource.fields, 1)
    ]


def _validate_cell(cell: Column, field: Column) -> Column:
    is_fractional = (field["type"] == "number") & whole(
        cell.try_cast("double")
    ).isNull()
    is_bad_key = field["key"] & (is_blank(cell) | is_fractional)
    return struct(
        field["position"].alias("position"),
        field["name"].alias("field"),
        cell.alias("value"),
        when(~matches_type(cell, field["type"]), "type_error")
        .when(is_bad_key, "bad_key")
        .alias("error"),
    )


@cache
def _validate_record() -> Column:
    """Validate `line` against `_fields` and return an array of defects."""
    wrong_width, blank_row = (
        typed_literal([{"position": 0, "error": error}], _DEFECTS_SCHEMA)
        for error in ("wrong_width", "blank_row")
    )

    def find_defects(cells: Column, fields: Column) -> Column:
        cell_results = zip_with(cells, fields, _validate_cell)
        return (
            when(cells.isNull() | (size(cells) != size(fields)), wrong_width)
            .when(forall(cells, is_blank), blank_row)
            .otherwise(
                F.filter(cell_results, lambda defect: defect["error"].isNotNull())
            )
        )

    # Bind both as lambda arguments so they are evaluated once, and only for lines being validated.
    return zip_with(array(line_cells()), array("_fields"), find_defects)[0]


def with_defects(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate each record of a declared file against its schema by position, ignoring the header.

    Adds `defects`, an array of (position, field, value, error). Record-level errors are
    'wrong_width' (which includes invalid quoting) and 'blank_row'. Otherwise, cells are checked
    for 'type_error' and 'bad_key' (a null key, or a numeric key that is not a whole number).
    Also adds `n_malformed`, the number of defects other than bad keys.
    """
    defects = when(
        is_record() & ~_matches_fast_path(catalog), _validate_record()
    ).otherwise(array())
    return (
        lines.withColumn(
            "_fields", lookup_by_path(catalog, _field_specs, _FIELD_SPECS_SCHEMA)
        )
        .withColumn("defects", defects)
        .drop("_fields")
        .selectExpr("*", "size(array_remove(defects.error, 'bad_key')) AS n_malformed")
    )


def is_well_formed() -> Column:
    """Return whether a line from `with_defects` has the declared column count and types.

    Null cells are valid for any type.
    """
    return expr("NOT arrays_overlap(defects.error, array('wrong_width', 'type_error'))")


def most_severe_defect() -> Column:
    """Return the most severe error of a line from `with_defects`, or null if there is none.

    A type error takes precedence over a bad key.
    """
    errors = col("defects.error")
    return when(array_contains(errors, "type_error"), "type_error").otherwise(
        get(errors, 0)
    )


def aggregate_by_file(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per file with `last_line`, `arrived_at` (latest arrival) and `aggregates`."""
    return lines.groupBy(*FILE_KEY).agg(
        F.max("line_no").alias("last_line"),
        F.max("received_at").alias("arrived_at"),
        *aggregates,
    )


def aggregate_declared_files(
    lines: DataFrame, catalog: Catalog, *aggregates: Column
) -> DataFrame:
    """Apply `aggregate_by_file` to the declared files, adding `resource` and `header_ok`."""
    header_ok = header_matches(catalog).alias("header_ok")
    resource = resource_name(catalog).alias("resource")
    return aggregate_by_file(
        filter_declared_files(lines, catalog), resource, header_ok, *aggregates
    )


def join_file_lines(lines: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join lines to the given files, salting the key to spread very large files across tasks."""
    return range_salted_join(
        lines, files_df, FILE_KEY, "line_no", "last_line", LINES_PER_TASK
    )


def classify_records(
    lines: DataFrame, catalog: Catalog, files_df: DataFrame | None = None
) -> DataFrame:
    """Return the records of the files in `files_df`, each with its validation `outcome`.

    `files_df` defaults to all files from `aggregate_declared_files`. The outcome is the first
    applicable of 'bad_header', 'wrong_width', 'blank_row', 'type_error' and 'bad_key', or
    'accepted' if none applies.
    """
    files_df = (
        aggregate_declared_files(lines, catalog) if files_df is None else files_df
    )
    records_df = join_file_lines(
        filter_declared_files(lines, catalog).filter(is_record()), files_df
    )
    outcome = coalesce(
        when(~col("header_ok"), "bad_header"), most_severe_defect(), lit(ACCEPTED)
    )
    return with_defects(records_df, catalog).withColumn("outcome", outcome)


def get_accepted_records(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the records that `classify_records` marks as accepted."""
    return classify_records(lines, catalog).filter("header_ok AND size(defects) = 0")
