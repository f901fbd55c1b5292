"""Directory listing and small metadata file I/O on any file system that Spark supports."""

from __future__ import annotations

import re
from contextlib import closing
from uuid import uuid4

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, independent of the working directory."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def can_open(self, name: str) -> bool:
        """Return False if Hadoop parses a colon in the name as a URI scheme separator, as on local disks."""
        if ":" in name:
            try:
                self._fs.open(self._child(name)).close()
            except IllegalArgumentException:
                return False
        return True

    def file_sizes(self) -> dict[str, int]:
        """Map file names to sizes in bytes (non-recursive). Empty if the folder does not exist."""
        if not self._fs.exists(self._root):
            return {}
        files = (entry for entry in self._fs.listStatus(self._root) if entry.isFile())
        return dict(
            sorted((entry.getPath().getName(), entry.getLen()) for entry in files)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None."""
        entries = self._glob(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def first_line(self, name: str) -> str:
        """Read the file up to, but not including, its first line feed."""
        line = getattr(self._jvm, "org.apache.hadoop.io.Text")()
        reader_class = getattr(self._jvm, "org.apache.hadoop.util.LineReader")
        with closing(reader_class(self._fs.open(self._child(name)), b"\n")) as reader:
            reader.readLine(line)
        return line.toString()

    def create(self, name: str, content: str | bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        if self.exists(name):
            return False
        temp_path = self._child(f"_draft-{uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        return self._fs.rename(temp_path, self._child(name))

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(self._new_path(f"{literal_path(self.path)}/{pattern}"))
            or []
        )

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A folder with a unique random name. Only these folders can be deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._root, True)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
