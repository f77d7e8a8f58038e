"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or folder on the file system identified by its URI."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically in every process."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def children(self) -> Iterator[tuple[str, int | None]]:
        """Lazily yield ``(name, size)`` for each direct child of this folder. The size is ``None`` for subfolders."""
        if self.uri.startswith("file:"):
            # On a mounted folder, Hadoop would load the entire listing before returning the first entry.
            with os.scandir(open_in_task(self.uri)[1]) as entries:
                yield from (
                    (entry.name, entry.stat().st_size if entry.is_file() else None)
                    for entry in entries
                )
            return
        statuses = self._fs.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), (
                status.getLen() if status.isFile() else None
            )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write. It must not already exist."""
        temp_path = self._new_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri} has been written by another job")


class TemporaryFolder(Location):
    """A uniquely named folder, created on initialization. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def open_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a :class:`Location`'s ``uri`` to a PyArrow file system and path for use in a Python worker."""
    scheme, authority = urlsplit(uri)[:2]
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )
