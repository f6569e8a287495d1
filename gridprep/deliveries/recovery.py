"""Recovery of records from files rejected at ingestion because of their name, separator or header.

Each file's layout (its resource, separator and field positions) is inferred from the first line
alone and stored in the `readings` table. Its lines are then conformed to the declared schema, and
validated and cast by the same rules as any delivered record. Ambiguous files that match several
resources are not recovered.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    expr,
    forall,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from gridprep.catalog import Catalog
from gridprep.deliveries import FILE_KEY, records
from gridprep.deliveries.typed import (
    select_resource_records,
    get_shared_column_mapping,
    with_shared_fields,
)
from gridprep.functions.arrays import typed_literal
from gridprep.functions.cells import header_labels, join_cells, split_cells, strip_bom
from gridprep.functions.keys import key_text
from gridprep.operators.axes import members, stack
from gridprep.sources.store import Store
from gridprep.workspace import run_concurrently

SEPARATORS = (",", ";", "\t")
LINE_KEY = [*FILE_KEY, "line_no"]
_RESOURCES_SCHEMA = "array<struct<name: string, labels: array<string>>>"
_FILE_LAYOUT_SCHEMA = (
    "struct<resource: string, separator: string, has_header: boolean, width: int,"
    " positions: array<long>, ignored: array<struct<position: int, label: string>>>"
)


def _normalize_labels(labels: Column) -> Column:
    """Trim surrounding spaces from each label and lowercase its ASCII letters."""
    case_mapping = string.ascii_uppercase, string.ascii_lowercase
    return transform(labels, lambda label: translate(trim(label), *case_mapping))


def _infer_layout_from_header(
    labels: Column, normalized: Column, separator: str, candidates: Column
) -> Column:
    """Return the file layout if exactly one candidate resource matches the header, else null.

    A resource matches if each of its fields appears exactly once in the normalized labels.
    """

    def matches_header(resource: Column) -> Column:
        n_other_labels = size(normalized) - 1
        return forall(
            resource["labels"],
            lambda x: size(array_remove(normalized, x)) == n_other_labels,
        )

    def build_layout(resource: Column) -> Column:
        positions = transform(
            resource["labels"], lambda label: array_position(normalized, label)
        )
        columns = transform(
            labels, lambda label, idx: struct((idx + 1).alias("at"), label)
        )
        ignored = F.filter(
            columns, lambda column: ~array_contains(positions, column["at"])
        )
        layout_fields = (
            resource["name"],
            lit(separator),
            lit(True),
            size(labels),
            positions,
            ignored,
        )
        return struct(*layout_fields).cast(_FILE_LAYOUT_SCHEMA)

    layouts = transform(F.filter(candidates, matches_header), build_layout)
    return transform(
        array(layouts), lambda matches: when(size(matches) == 1, matches[0])
    )[0]


def _candidate_resources(catalog: Catalog) -> Column:
    """Return the file's declared resource (`own`), or else all of them, with normalized labels."""
    entries = typed_literal(
        [{"name": r.name, "labels": r.labels} for r in catalog], _RESOURCES_SCHEMA
    )
    candidates = F.filter(
        entries, lambda entry: isnull("own") | (entry["name"] == col("own"))
    )
    return transform(
        candidates,
        lambda entry: entry.withField("labels", _normalize_labels(entry["labels"])),
    )


def _infer_headerless_layout(catalog: Catalog) -> Column:
    """Return the declared layout if a declared file's first line is a valid record, else null."""
    width = size(records.declared_labels(catalog))
    layout_fields = "own", lit(","), lit(False), width, sequence(lit(1), width), array()
    is_headerless = expr("own IS NOT NULL AND line != '' AND size(defects) = 0")
    return when(is_headerless, struct(*layout_fields).cast(_FILE_LAYOUT_SCHEMA))


def infer_file_layouts(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Infer the layout of each file with an undeclared path or a mismatched header.

    Uses the first of `SEPARATORS` for which exactly one resource matches the labels; a declared
    path can only match its own resource. Failing that, a declared file is treated as headerless if
    line 1 is a valid record. `positions` holds the 1-based column positions of the declared fields,
    and `ignored` the remaining columns. All layout columns are null if no layout can be inferred.
    """
    headers_df = lines.filter(records.is_header()).select(*FILE_KEY, "line")
    header_ok = header_labels(col("line")).eqNullSafe(records.declared_labels(catalog))
    rejected_df = (
        records.aggregate_by_file(lines)
        .join(headers_df, FILE_KEY, "left")
        .filter(~header_ok)
    )
    record_overrides = {"line": strip_bom(col("line")), "line_no": lit(2)}
    first_lines_df = (
        records.with_defects(rejected_df.withColumns(record_overrides), catalog)
        .withColumn("own", records.resource_name(catalog))
        .withColumn("allowed", _candidate_resources(catalog))
        .withColumn(
            "splits", array(*(split_cells(col("line"), sep) for sep in SEPARATORS))
        )
        .withColumn("folded", transform("splits", _normalize_labels))
    )
    header_layouts = (
        _infer_layout_from_header(
            col("splits")[idx], col("folded")[idx], separator, col("allowed")
        )
        for idx, separator in enumerate(SEPARATORS)
    )
    layout = coalesce(*header_layouts, _infer_headerless_layout(catalog))
    return first_lines_df.select(*FILE_KEY, "last_line", inline(array(layout)))


def _conform_to_schema(
    lines: DataFrame, layouts_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Rewrite lines in their resource's declared format, keeping the originals in `given`."""
    text = when(records.is_header(), strip_bom(col("line"))).otherwise(col("line"))
    joined_df = records.join_file_lines(lines, layouts_df.drop("ignored")).withColumn(
        "text", text
    )
    splits = (
        when(col("separator") == sep, split_cells(col("text"), sep))
        for sep in SEPARATORS
    )
    ordered_cells = transform(
        "positions", lambda pos: get("cells", (pos - 1).cast("int"))
    )
    paths = typed_literal(
        dict(zip(catalog.names, catalog.paths, strict=True)), "map<string, string>"
    )
    return (
        joined_df.filter("text != '' AND (line_no = 1 AND has_header) IS NOT TRUE")
        .withColumn("cells", coalesce(*splits))
        .select(
            struct(*LINE_KEY, "line").alias("given"),
            "resource",
            try_element_at(paths, col("resource")).alias("path"),
            lit(2).alias("line_no"),
            when(size("cells") == col("width"), join_cells(ordered_cells)).alias(
                "line"
            ),
        )
    )


def recover_rejected_files(store: Store, lines: DataFrame, catalog: Catalog) -> None:
    """Recover or quarantine every non-empty line of the rejected files, except recognized headers.

    Writes the inferred layouts to `readings`, valid records to `recovered` and to one typed table
    per resource that has any, and all other lines to `quarantine` with a `reason`. Records are not
    deduplicated. Tables from an earlier recovery are overwritten. The caller must commit.
    """
    layouts_df = store.replace("readings", infer_file_layouts(lines, catalog))
    validated_df = records.with_defects(
        _conform_to_schema(lines, layouts_df, catalog), catalog
    )
    parse_error = when(isnull("resource"), "unreadable_file").when(
        isnull("line"), "wrong_width"
    )
    reason = coalesce(parse_error, records.most_severe_defect()).alias("reason")
    classified_df = validated_df.select("given", "resource", "path", "line", reason)
    is_valid = isnull("reason")
    typed_df = with_shared_fields(classified_df, catalog, is_valid)
    fields = [name for name in typed_df.columns if name not in classified_df.columns]
    target_table = when(is_valid, "recovered").otherwise("quarantine").alias("table")
    routed_df = typed_df.select(target_table, "given.*", "resource", "reason", *fields)
    columns_by_table = {
        "recovered": [*LINE_KEY, "resource", *fields],
        "quarantine": [*LINE_KEY, "resource", "line", "reason"],
    }
    store.forget(*columns_by_table, *catalog.names)
    routed_df = routed_df.withColumn("line", when(~is_valid, col("line")))
    recovered_df = store.route(
        routed_df.sortWithinPartitions("table", "resource"), columns_by_table
    )["recovered"]

    def write_resource_table(name: str) -> None:
        store.replace(
            name, select_resource_records(recovered_df, catalog[name], *LINE_KEY)
        )

    run_concurrently(
        store.spark, write_resource_table, members(recovered_df, "resource")
    )


def build_line_report(store: Store, catalog: Catalog) -> DataFrame:
    """Return each stored line's recovery `status`, plus the key and measure of recovered lines."""
    measures = sorted(
        {get_shared_column_mapping(r)[r.measure] for r in catalog.measured()}
    )
    value = coalesce(
        *(col(name).cast("double") for name in measures), expr("double(NULL)")
    )
    recovered_df = store.read("recovered").select(
        *LINE_KEY,
        "resource",
        lit("recovered").alias("status"),
        key_text(catalog).alias("key_text"),
        value.alias("value"),
    )
    status = "nvl2(resource, 'rejected', 'unreadable') AS status"
    return stack(
        [
            recovered_df,
            store.read("quarantine").selectExpr(*LINE_KEY, "resource", status),
        ]
    )
