"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Archive directory for replaced output. Parquet, CSV and JSON readers ignore this name.
SUPERSEDED = "_superseded"


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._locate(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._name(status, pattern) for status in self._statuses(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last match of a glob pattern, or None if there is none."""
        statuses = self._statuses(pattern)
        return self._name(statuses[-1], pattern) if statuses else None

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(self / name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory. Raise `FileExistsError` if the target already exists."""
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if self.exists(new_name) or not self._files.rename(self._locate(name), target):
            raise FileExistsError(self / new_name)

    def create_temporary_folder(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        name = f"staged-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return self / name

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def _statuses(self, pattern: str):
        return self._files.globStatus(self._locate(pattern)) or []

    @staticmethod
    def _name(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
