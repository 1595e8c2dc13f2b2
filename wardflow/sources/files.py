"""Small-file operations on any file system that Spark can access (HDFS, object stores, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._make_path = sc._jvm.org.apache.hadoop.fs.Path
        self._root = self._make_path(location)
        self._system = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self) -> list[str]:
        """List the names in the folder, or return an empty list if it does not exist."""
        if not self._system.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._root)
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` instead of overwriting."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(name)

    def _path(self, name: str):
        return self._make_path(self._root, name)


class TemporaryFolder(Folder):
    """A folder with a generated unique name, which makes it the only kind safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._system.delete(self._root, True)
