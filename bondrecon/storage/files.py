"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._parse(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return self._extended(f"/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self._extended(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def temporary_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def short_lived_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a new ``temporary_folder`` and delete it when the context exits."""
        temp_dir = self.temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def _extended(self, suffix: str) -> StoragePath:
        new_path = copy(self)
        new_path.path = self.path + suffix
        new_path._path = self._parse(new_path.path)
        return new_path
