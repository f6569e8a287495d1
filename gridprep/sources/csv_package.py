"""Read and write the model's input format: a package of CSV files with a JSON descriptor."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    dense_rank,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from gridprep.catalog import Catalog, FieldSpec, Resource
from gridprep.deliveries.records import resource_name
from gridprep.deliveries.typed import (
    parse_numeric_fields,
    get_records_or_fail,
    with_declared_fields,
    with_shared_fields,
)
from gridprep.functions.cells import is_blank
from gridprep.functions.numbers import finite_or_null, whole
from gridprep.operators.axes import literal_dataframe, stack
from gridprep.sources.files import Location
from gridprep.sources.lines import add_line_numbers, compute_split_offsets
from gridprep.sources.quoting import scan_records
from gridprep.sources.splits import TEXT_SCHEMA, scan_text
from gridprep.workspace import run_concurrently

DESCRIPTOR_FILENAME = "datapackage.json"

_LINE_LOCATION_EXPR = (
    "'line ' || row || if(split > 0, ' after byte ' || split, '') || ' of ' || file"
)
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Compressed files are not splittable, so keep each one small.
_COMPRESSED_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1 << 19,
    "zlib.compress.level": "THREE",
}


class CsvPackage:
    """Resources under one root, each a CSV file or a folder of CSV files at its declared path."""

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.catalog = catalog

    @staticmethod
    def is_at(spark: SparkSession, root: str) -> bool:
        """Return whether `root` holds a complete package. The descriptor is always written last."""
        return (Location(spark, root) / DESCRIPTOR_FILENAME).exists()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> CsvPackage:
        """Open a complete package using its descriptor."""
        if not cls.is_at(spark, root):
            raise FileNotFoundError(
                f"{root} is not a complete package: it has no {DESCRIPTOR_FILENAME}"
            )
        descriptor = Location(spark, root) / DESCRIPTOR_FILENAME
        return cls(spark, root, Catalog.from_descriptor(descriptor.read_json()))

    def location(self, name: str) -> Location:
        """Return a resource's location, rejecting paths that could escape the package root."""
        path = self.catalog[name].path
        if path.startswith("/") or ":" in path or ".." in path.split("/"):
            raise ValueError(
                f"the path of resource {name!r} leaves the package: {path}"
            )
        return self.root / path

    def _present(self, names: Sequence[str] | None) -> Catalog:
        resources = self.catalog if names is None else self.catalog.only(*names)
        return Catalog(
            resource for resource in resources if self.location(resource.name).exists()
        )

    def split_lines(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named resources (default: all) in `scan_text` format, skipping missing ones.

        `line_no` is 1 only for headers. Only string fields can contain line breaks, so only
        resources with a string field are checked for multiline records.
        """
        resource_groups = self._present(names).grouped(
            lambda r: (r.encoding, _has_text_fields(r))
        )
        scans = [
            (scan_records if has_text else scan_text)(
                self.spark, [self.location(name).uri for name in group.names], encoding
            )
            for (encoding, has_text), group in resource_groups.items()
        ]
        lines = stack(scans or [literal_dataframe(self.spark, [], TEXT_SCHEMA)])
        return lines.withColumn("line_no", expr("row + if(split > 0, 1, 0)"))

    def declared_path(self) -> Column:
        """Map `file` to its resource's declared path. Evaluate this per file, not per line."""
        file_contains = concat("file", lit("/")).contains
        resource_paths = (
            (self.location(r.name).absolute_path(), r.path) for r in self.catalog
        )
        matches = (
            when(file_contains(f"{abs_path}/"), path)
            for abs_path, path in resource_paths
        )
        return coalesce(*matches, lit(None).cast("string"))

    def lines(self, names: Sequence[str] | None = None, after_id: int = 0) -> DataFrame:
        """Read resources as delivered lines, numbering each one's files from `after_id + 1`."""
        text_df = self.split_lines(names)
        file_number = (
            dense_rank().over(Window.partitionBy("path").orderBy("file")).cast("long")
        )
        splits = compute_split_offsets(text_df).withColumn("path", self.declared_path())
        numbered_df = add_line_numbers(
            text_df, splits.withColumn("delivery_id", file_number + after_id)
        )
        return numbered_df.select(
            "delivery_id", "path", "line_no", "line", "received_at"
        )

    def _records(self, catalog: Catalog, path: Column) -> DataFrame:
        for name in catalog.names:
            if not (location := self.location(name)).exists():
                raise FileNotFoundError(
                    f"resource {name!r} has no file at {location.uri}"
                )
        lines = self.split_lines(catalog.names).withColumn("path", path)
        return get_records_or_fail(lines, catalog, expr(_LINE_LOCATION_EXPR))

    def read(self, name: str) -> DataFrame:
        """Read a resource as a typed table. A bad header or malformed record fails the query."""
        resource = self.catalog[name]
        records = self._records(Catalog([resource]), lit(resource.path)).select("line")
        if not _has_text_fields(resource):
            return parse_numeric_fields(records, resource)
        return with_declared_fields(records, resource).select(*resource.columns)

    def read_together(self, names: Sequence[str]) -> DataFrame:
        """Read several small resources in one scan, returning `resource` and the shared fields.

        Validation is as strict as in `read`.
        """
        catalog = self.catalog.only(*names)
        # Wrap the path in a generator expression so that it is not recomputed for each reference.
        records = self._records(catalog, explode(array(self.declared_path())))
        tagged_df = records.withColumn("resource", resource_name(catalog))
        return with_shared_fields(tagged_df, catalog).drop("path", "line")

    def scan(self, name: str) -> DataFrame:
        """Read a resource we wrote using Spark's CSV reader, in one pass with no shuffle."""
        resource = self.catalog[name]
        df = self.spark.read.options(**_DIALECT).csv(
            self.location(name).uri,
            schema=StructType(
                [StructField(f.name, f.spark_type) for f in resource.fields]
            ),
            encoding=resource.encoding,
            enforceSchema=False,
            mode="FAILFAST",
            multiLine=_has_text_fields(resource),
        )
        return df.toDF(*resource.columns)

    def publish(
        self, get_rows: Callable[[str], DataFrame], compression: str | None = None
    ) -> None:
        """Write a new package, calling `get_rows` for each resource. Fails if the root exists."""
        if self.root.exists():
            raise FileExistsError(self.root.uri)
        self.write_missing(self.catalog.names, get_rows, compression)
        self.write_descriptor()

    def write_missing(
        self,
        names: list[str],
        get_rows: Callable[[str], DataFrame],
        compression: str | None = None,
    ) -> None:
        """Write the named resources concurrently, skipping any that are already complete."""

        def write(name: str) -> None:
            if not self.location(name).exists():
                self._draft(name, get_rows(name), compression).move_to(
                    self.location(name)
                )

        run_concurrently(self.spark, write, names)

    def revise(
        self,
        name: str,
        df: DataFrame,
        archive: Location,
        compression: str | None = None,
    ) -> None:
        """Replace a resource and move its old files to `archive`. `df` may read those files."""
        staging = self._draft(name, df, compression)
        archive.make_folder()
        self.location(name).move_to(archive / name)
        staging.move_to(self.location(name))

    def write_descriptor(self) -> None:
        """Write the descriptor if it is missing, marking the package as complete."""
        descriptor = self.root / DESCRIPTOR_FILENAME
        if not descriptor.exists():
            descriptor.write_json(self.catalog.to_descriptor())

    def _draft(self, name: str, df: DataFrame, compression: str | None) -> Location:
        """Write a resource to a staging path, so its declared path never holds partial output."""
        resource = self.catalog[name]
        dtypes = dict(df.dtypes)
        cells = (
            _to_csv_cell(f, dtypes[f.column]).alias(f.name) for f in resource.fields
        )
        staging = self.location(name).draft()
        write_options = _COMPRESSED_WRITE_OPTIONS if compression else {}
        df.select(*cells).write.options(**_DIALECT, **write_options).csv(
            staging.uri, encoding=resource.encoding, compression=compression
        )
        return staging


def filter_complete_rows(df: DataFrame, resource: Resource) -> DataFrame:
    """Keep only the rows that would be published with no empty cells."""
    for field in resource.fields:
        df = df.filter(_to_csv_cell(field, dict(df.dtypes)[field.column]).isNotNull())
    return df


def _has_text_fields(resource: Resource) -> bool:
    return not all(field.is_numeric for field in resource.fields)


def _to_csv_cell(field: FieldSpec, stored_type: str) -> Column:
    """Return the field's value, or null (an empty cell) if blank or invalid for its type."""
    value = col(field.column)
    if field.type == "string":
        return when(~is_blank(value), value)
    if stored_type not in ("double", "float"):
        return value
    return whole(value) if field.type == "integer" else finite_or_null(value)
