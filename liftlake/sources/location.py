"""Basic file operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._on_same_file_system(self._path.suffix(f"/{name}"))

    @property
    def uri(self) -> str:
        """The percent-encoded URI for non-Hadoop libraries, with the ``s3a`` scheme replaced by ``s3``."""
        return re.sub(r"^s3a:", "s3:", self._path.toUri().toASCIIString())

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return self._on_same_file_system(self._path.getParent())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def last(self, pattern: str) -> Location | None:
        """Return the last glob match in this directory in name order, or None if nothing matches."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self._on_same_file_system(matches[-1].getPath()) if matches else None

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching the glob pattern, relative to this directory."""
        matches = self._fs.globStatus((self / pattern)._path)
        prefix = f"{self}/"
        return [match.getPath().toString().removeprefix(prefix) for match in matches]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def folder_until_exit(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self._new_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Write the file atomically via a rename. If it already exists, leave it unchanged and return False."""
        temp_file = self.parent / f".draft-{uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._fs.rename(temp_file._path, self._path)

    def _new_folder(self, prefix: str) -> Location:
        directory = self / f"{prefix}-{uuid4().hex}"
        directory.make_folder()
        return directory

    def _on_same_file_system(self, path: JavaObject) -> Location:
        location = copy.copy(self)
        location._path = path
        return location
