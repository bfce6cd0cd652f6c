"""Minimal wrapper around the Hadoop FileSystem API, using Spark's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._as_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        hadoop_path = self._child(subdir)
        if not self._files.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(hadoop_path)
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fail if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, source: str, destination: str) -> None:
        """Move a file between two full paths on this file system. Fail if the destination exists."""
        destination_path = self._as_path(destination)
        self._files.mkdirs(destination_path.getParent())
        if self._files.exists(destination_path) or not self._files.rename(
            self._as_path(source), destination_path
        ):
            raise OSError(f"Could not move {source} to {destination}.")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self._child(f"work-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)
