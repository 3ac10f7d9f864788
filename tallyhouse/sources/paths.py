"""Paths on any file system that Spark can read: HDFS, an object store or a local disk."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path with the file operations that jobs need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern."""
        return len(self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry name, in sort order, that matches a glob pattern, or None if none match."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file. It must not exist yet."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: SharedPath) -> bool:
        return self._file_system.rename(self._path, target._path)

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._path, epoch_millis, -1)

    def remove(self) -> None:
        """Delete this path recursively. Only ``Workspace`` and ``PathCleaner`` call this, on paths they created."""
        self._file_system.delete(self._path, True)

    def _matches(self, pattern: str):
        """Return Hadoop's sorted array of glob matches. The array stays in the JVM regardless of its size."""
        escaped_path = SharedPath(
            self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)
        )
        return self._file_system.globStatus((escaped_path / pattern)._path) or []
