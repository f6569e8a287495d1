"""Helpers for small metadata files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = str(uri).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def draft(self) -> Location:
        """Return a unique, hidden sibling path for staging a write. Commit it with `move_to`."""
        folder = posixpath.dirname(self.uri)
        return Location(
            self._spark, posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def absolute_path(self) -> str:
        """Return the path as it appears in Spark's input file URIs, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getRawPath()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def short_lived_subfolder(self) -> Iterator[Location]:
        """Yield a new temporary subfolder and delete it recursively when the context exits."""
        temp_folder = self / f"scratch-{uuid.uuid4().hex}"
        temp_folder.make_temporary_folder()
        try:
            yield temp_folder
        finally:
            self._files.delete(temp_folder._path, True)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def read_json(self) -> dict:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Create this JSON file atomically, so readers never see a partial write."""
        staging = self.draft()
        stream = self._files.create(staging._path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        staging.move_to(self)
