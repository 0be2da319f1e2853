"""Directory listings, renames and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timedelta
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from coverstar.errors import SourceError


class FileEntry(NamedTuple):
    """A file in a directory listing, with its size in bytes and its modification time as a naive UTC datetime."""

    path: SharedPath
    size: int
    modified_at: datetime


class SharedPath:
    """A path on HDFS, an object store or a local disk. Used only for metadata."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        if not path:
            raise SourceError("a path is required, but none is set")
        self.spark = spark
        if isinstance(path, SharedPath):
            self._system, self._uri = path._system, path._uri
        else:
            hadoop_path = _hadoop_path(spark, str(path))
            self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            self._uri = self._system.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> SharedPath:
        return self._at(f"{self._uri.removesuffix('/')}/{name}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def encoded_name(self) -> str:
        """The URL-encoded name, as a scan reports it in `_metadata.file_name`."""
        return self._path.toUri().getRawPath().rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return self._at(self._uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def files(self) -> list[FileEntry]:
        """List the files in this directory, or this file itself, in a single file system call."""
        return [
            FileEntry(
                self._at(status.getPath().toString()),
                status.getLen(),
                datetime(1970, 1, 1)
                + timedelta(milliseconds=status.getModificationTime()),
            )
            for status in self._system.listStatus(self._path)
            if status.isFile()
        ]

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern. Fast even in large directories."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content, default=str).encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file at this path, which must not already exist."""
        temp_path = self.parent / f".{uuid.uuid4().hex}.draft"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory, failing if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        parent_dir = target.parent
        if not parent_dir.exists():
            self._system.mkdirs(parent_dir._path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @cached_property
    def _path(self) -> Any:
        return _hadoop_path(self.spark, self._uri)

    def _at(self, uri: str) -> SharedPath:
        """Return a path for `uri` on the same file system."""
        new_path = SharedPath(self.spark, self)
        new_path._uri = uri
        return new_path


class ScratchDirectory(SharedPath):
    """A uniquely named temporary directory, and the only kind of path that the library deletes.

    When used as a context manager, it is deleted recursively on exit.
    """

    def __init__(self, parent: SharedPath, label: str):
        super().__init__(parent.spark, parent / f"{label}-{uuid.uuid4().hex}")

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this directory for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._path)


def without_globs(path: str | SharedPath) -> str:
    """Escape glob characters. Spark readers treat paths as globs, and source file names may contain any character."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def _hadoop_path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
