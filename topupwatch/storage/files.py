"""Utilities for small metadata files and directory listings on any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._files.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self) -> None:
        """Create this directory, which must not already exist."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(f"could not make {self.path} as a new folder")

    def move_into(self, dest_dir: Location) -> None:
        """Move this file or directory into ``dest_dir``, keeping its name."""
        if not self._files.rename(
            self._path, dest_dir._path.suffix(f"/{self._path.getName()}")
        ):
            raise OSError(f"could not move {self.path} into {dest_dir.path}")

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Create this directory, which must not already exist, and delete it on exit."""
        self.make_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def read_text(self) -> str:
        """Read the entire file as UTF-8. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self.path} was created by another writer")
