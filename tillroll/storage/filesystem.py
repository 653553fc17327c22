"""Small-file I/O on any Hadoop-compatible file system (HDFS, object stores, local)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved the same way as in Spark's readers and writers.

    Attributes:
        location: The fully qualified path, including its scheme.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location = self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def has_entries(self) -> bool:
        """Return whether this directory exists and is non-empty."""
        return self.exists() and len(self._files.listStatus(self._path)) > 0

    def entry_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def read_json(self) -> Any:
        """Read this file and parse it as JSON."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create this file with `value` serialized as JSON."""
        self.create(json.dumps(value).encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.location)

    def new_child(self, prefix: str) -> "SharedPath":
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def new_temporary_child(self, prefix: str) -> "SharedPath":
        """Create a unique subdirectory that is deleted when the application exits."""
        child = self.new_child(prefix)
        self._files.mkdirs(child._path)
        self._files.deleteOnExit(child._path)
        return child
