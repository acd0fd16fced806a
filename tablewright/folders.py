"""Utilities for folders and small text files on any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials.

    Attributes:
        path: The fully qualified path, including its scheme. Independent of the working directory.
        uri: The same path with special characters escaped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        qualified = self._files.makeQualified(self._hadoop_path(path))
        self.path = qualified.toString().rstrip("/")
        self.uri = qualified.toUri().toASCIIString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @contextmanager
    def temporary_path(self) -> Iterator[str]:
        """Yield a unique temporary path in this folder and delete it recursively on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def exists(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._files.globStatus(self._child(pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Encode text as UTF-8 and write it with `publish`."""
        return self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> bool:
        """Create a file atomically via rename. Return False without overwriting if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.exists(name) and self._files.rename(temp_path, self._child(name)):
            return True
        self._files.delete(temp_path, False)
        return False


def resolve_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow file system and path for Python tasks. Paths without a scheme resolve as in Spark."""
    uri = path if "://" in path else Folder(spark, path).uri
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
