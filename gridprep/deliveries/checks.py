"""Validation reports for delivered files. Checks collect all errors instead of failing fast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from gridprep.catalog import Catalog
from gridprep.deliveries import FILE_KEY, records
from gridprep.deliveries.typed import with_declared_fields
from gridprep.functions.cells import header_labels
from gridprep.operators.axes import literal_dataframe, stack
from gridprep.quality.rules import Rule, check_rules

_ERROR_COUNT_COLUMNS = ("n_header_errors", "n_cell_errors", "n_rule_errors")


def _find_label_mismatches(found: Column, expected: Column) -> Column:
    pairs = arrays_zip(expected.alias("expected"), found.alias("found"))
    indexed = transform(
        pairs, lambda pair, idx: pair.withField("position", idx.cast("long") + 1)
    )
    return F.filter(indexed, lambda pair: ~pair["expected"].eqNullSafe(pair["found"]))


def check_headers(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per missing, extra or incorrect header label in each declared file."""
    lines = records.filter_declared_files(lines, catalog)
    headers_df = (
        lines.select(*FILE_KEY)
        .distinct()
        .join(lines.filter(records.is_header()), FILE_KEY, "left")
    )
    mismatches = _find_label_mismatches(
        header_labels(col("line")), records.declared_labels(catalog)
    )
    error = (
        when(isnull("found"), "missing_label")
        .when(isnull("expected"), "extra_label")
        .otherwise("wrong_label")
    )
    return headers_df.select(*FILE_KEY, inline(mismatches)).select(
        *FILE_KEY, "position", "expected", "found", error.alias("error")
    )


def check_cells(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per malformed record or mistyped cell in a declared file.

    The raw line is included as `record`.
    """
    return (
        records.with_defects(records.filter_declared_files(lines, catalog), catalog)
        .select(*FILE_KEY, "line_no", inline("defects"), col("line").alias("record"))
        .filter("error != 'bad_key'")
    )


def filter_valid_files(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the lines of files with a matching header and no column count or type errors."""
    validated_df = records.with_defects(lines, catalog)
    readable = bool_and(records.is_well_formed()).alias("readable")
    valid_files_df = records.aggregate_declared_files(
        validated_df, catalog, readable
    ).filter("header_ok AND readable")
    return records.join_file_lines(
        records.filter_declared_files(lines, catalog), valid_files_df
    ).select(*lines.columns)


def build_validation_report(
    lines: DataFrame,
    catalog: Catalog,
    rules: Mapping[str, Sequence[Rule]] | None = None,
) -> DataFrame:
    """Return a validation summary for every catalog resource, including those not delivered.

    `n_rule_errors` counts bad keys and violations of any additional `rules` (keyed by resource
    name) in well-formed records. A resource is `valid` if it has at least one file and no errors.
    """
    validated_df = records.with_defects(
        records.filter_declared_files(lines, catalog), catalog
    )
    well_formed = col("n_malformed") == 0
    expected = records.declared_labels(catalog)
    n_mismatches = size(_find_label_mismatches(header_labels(col("line")), expected))
    n_header_errors = coalesce(
        F.max(when(records.is_header(), n_mismatches)), size(expected)
    )
    count_dfs = [
        literal_dataframe(
            lines.sparkSession, [[name] for name in catalog.names], "resource string"
        ),
        validated_df.groupBy(*FILE_KEY).agg(
            records.resource_name(catalog).alias("resource"),
            lit(1).alias("n_files"),
            count_if(records.is_record()).alias("n_rows"),
            n_header_errors.alias("n_header_errors"),
            F.sum("n_malformed").alias("n_cell_errors"),
            F.sum(when(well_formed, size("defects"))).alias("n_rule_errors"),
        ),
    ]
    for name, resource_rules in (rules or {}).items():
        matches_resource = col("path") == catalog[name].path
        resource_df = validated_df.filter(
            matches_resource & records.is_record() & well_formed
        )
        failures_df = check_rules(
            with_declared_fields(resource_df, catalog[name]), [], resource_rules
        )
        count_dfs.append(
            failures_df.withColumns({"resource": lit(name), "n_rule_errors": lit(1)})
        )

    totals = (
        zeroifnull(F.sum(c)).alias(c)
        for c in ("n_files", "n_rows", *_ERROR_COUNT_COLUMNS)
    )
    return (
        stack(count_dfs)
        .groupBy("resource")
        .agg(*totals)
        .withColumn("missing_file", col("n_files") == 0)
        .withColumn(
            "valid", ~col("missing_file") & (greatest(*_ERROR_COUNT_COLUMNS) == 0)
        )
    )
