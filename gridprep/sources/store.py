"""Versioned Parquet tables with atomic multi-table commits."""

import copy
import re
import uuid
from collections.abc import Container, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gridprep.operators.keys import latest_per_key
from gridprep.sources.files import Location

MAX_PARTS = 16
_MAX_LABEL_LENGTH = 100


class Store:
    """A versioned store for one job's tables under a root folder.

    Every write goes to a new folder, and `commit` publishes a versioned manifest of the folders
    that make up each table. Uncommitted writes are visible only to this instance, so a job that
    fails midway leaves the previous version readable. Nothing is overwritten or deleted, and any
    earlier `version` can be reopened. Concurrent writers are not supported.

    The parts of a table are numbered by the version that appended them. Once there are more than
    `MAX_PARTS`, a commit compacts the newest ones to keep the manifest small.
    """

    def __init__(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._root = Location(spark, folder)
        if version is None:
            matches = (
                re.fullmatch(r"(\d+)\.json", x)
                for x in (self._root / "_manifests").names()
            )
            version = max((int(match[1]) for match in matches if match), default=0)
        self.version = version
        self._published = self._manifest_file(version).read_json() if version else {}
        self._manifest = {"tables": {}, "notes": {}} | copy.deepcopy(self._published)
        self._tables = self._manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def notes(self) -> dict:
        """Small JSON metadata committed atomically with the tables."""
        return self._manifest["notes"]

    @property
    def next_version(self) -> int:
        """The version that the next commit will publish."""
        return self.version + 1

    def commit(self) -> None:
        """Atomically publish all pending writes. The version is unchanged if there are none."""
        if self._manifest == self._published:
            return
        for name, table in self._tables.items():
            if len(table["parts"]) > MAX_PARTS:
                self._compact(name)
        self._manifest_file(self.next_version).write_json(self._manifest)
        self._published = copy.deepcopy(self._manifest)
        self.version += 1

    def read(self, name: str, parts: Container[int] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given parts."""
        table = self._tables[name]
        folders = [
            folder for part, folder in table["parts"] if parts is None or part in parts
        ]
        return self._resolved(table, folders).filter(table.get("live", "true"))

    def forget(self, *names: str) -> None:
        """Drop tables from the next version."""
        for name in names:
            self._tables.pop(name, None)

    def append(self, name: str, df: DataFrame, page_format: str = "v1") -> DataFrame:
        """Append `df` to a table and return a scan of the appended rows.

        Parquet's `page_format` 'v2' delta-encodes increasing integers such as line numbers.
        """
        folders = [self._write([name], df, page_format=page_format)]
        is_empty = self._scan(df.schema, folders).isEmpty()
        return self._add(name, df.schema, [] if is_empty else folders)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with `df` and return a scan of the table."""
        self.forget(name)
        return self.append(name, df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        live: str = "true",
    ) -> DataFrame:
        """Upsert `df`. Reads return each key's latest row by `order_by`, if it satisfies `live`.

        Writes only the new rows and returns a scan of them. Keys are deduplicated on read.
        """
        appended = self.append(name, latest_per_key(df, keys, order_by))
        self._tables[name] |= {
            "keys": list(keys),
            "order": list(order_by),
            "live": live,
        }
        return appended

    def route(
        self, df: DataFrame, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Append each row to the table named in its `table` column, in a single pass.

        `columns` maps each table to its columns. Returns a scan of the appended rows per table.
        """
        folder = self._write(columns, df, "table")
        partitions = (self._root / folder).names()
        appended = {}
        for name, table_columns in columns.items():
            folders = [
                f"{folder}/{p}" for p in partitions if unquote(p) == f"table={name}"
            ]
            appended[name] = self._add(
                name, StructType([df.schema[c] for c in table_columns]), folders
            )
        return appended

    def _compact(self, name: str) -> None:
        """Compact the newest parts, stopping at one larger than all later parts combined."""
        table = self._tables[name]
        folders = [folder for _, folder in table["parts"]]
        sizes = [(self._root / folder).size() for folder in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        del table["parts"][start:]
        self.append(name, self._resolved(table, folders[start:]))

    def _manifest_file(self, version: int) -> Location:
        return self._root / f"_manifests/{version:08d}.json"

    def _write(
        self,
        names: Iterable[str],
        df: DataFrame,
        *partition_by: str,
        page_format: str = "v1",
    ) -> str:
        """Write to a new folder, sanitizing table names because they may come from a descriptor."""
        label = "-".join(re.sub(r"\W", "_", name) for name in names)[:_MAX_LABEL_LENGTH]
        folder = f"{label}/v{self.next_version}-{uuid.uuid4().hex}"
        writer = df.write.option("parquet.writer.version", page_format).partitionBy(
            *partition_by
        )
        writer.parquet((self._root / folder).uri, compression="zstd")
        return folder

    def _add(self, name: str, schema: StructType, folders: list[str]) -> DataFrame:
        """Register new parts. New columns extend the schema and are null in older parts."""
        table = self._tables.setdefault(name, {"columns": {}, "parts": []})
        for field in schema:
            dtype = field.dataType.simpleString()
            if table["columns"].setdefault(field.name, dtype) != dtype:
                raise ValueError(
                    f"column {field.name} of table {name} cannot become {dtype}"
                )
        table["parts"] += [[self.next_version, folder] for folder in folders]
        return self._scan(schema, folders)

    def _resolved(self, table: dict, folders: list[str]) -> DataFrame:
        ddl = ", ".join(
            f"`{column}` {dtype}" for column, dtype in table["columns"].items()
        )
        df = self._scan(StructType.fromDDL(ddl), folders)
        if "keys" in table and len(folders) > 1:
            return latest_per_key(df, table["keys"], table["order"])
        return df

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._root.uri}/{folder}" for folder in folders]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        nulls = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
        return self.spark.range(0).select(*nulls).limit(0)
