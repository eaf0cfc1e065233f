"""Basic file operations on whichever Hadoop file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._new_path(path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def modified_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._statuses()
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if self.has(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")

    def create_temporary(self) -> Callable[[], object]:
        """Create this directory, which must not exist. It is deleted on application exit or by the returned callback."""
        if self._fs.exists(self._folder):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)
        return lambda: self._fs.delete(
            self._folder, True
        ) and self._fs.cancelDeleteOnExit(self._folder)

    def _child(self, name: str):
        return self._new_path(self._folder, name)

    def _statuses(self) -> list:
        return (
            list(self._fs.listStatus(self._folder))
            if self._fs.exists(self._folder)
            else []
        )
