"""Utilities for small files and folders on any file system Spark is configured to use."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._claimed: set[str] = set()
        if not re.match(r"/|[\w+.-]+:/", self.path):
            # Qualify relative paths, which the Spark catalog would resolve against the warehouse directory.
            self.path = self._files.makeQualified(self._as_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Returns whether a file or subfolder with the given name exists."""
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Returns the sorted entry names in a subfolder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._child(name)) if self.has(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        """Returns the total size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Reads a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Writes a new file atomically by renaming a temporary file. Returns False if the path already exists."""
        if self.has(name):
            return False
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._files.rename(temp_path, self._child(name))

    def claim(self, name: str) -> bool:
        """Records ownership of a subfolder the caller is about to create. Returns False if the path already exists."""
        is_available = not self.has(name)
        if is_available:
            self._claimed.add(name)
        return is_available

    def remove_own(self, name: str) -> bool:
        """Deletes a folder only if this instance claimed it or its parent. Returns whether it was deleted."""
        is_owned = not self._claimed.isdisjoint([name, name.rpartition("/")[0]])
        self._claimed.discard(name)
        return is_owned and self._files.delete(self._child(name), True)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Creates a randomly named subfolder, yields its path and deletes only that subfolder on exit."""
        name = f"run-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")
