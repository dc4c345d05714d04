"""File system operations not covered by Spark's readers and writers.

They go through the session's Hadoop file system, so they accept the same paths and use the same
credentials as ``spark.read``.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

# A local rename checks for its target and then moves, so a lock prevents races between threads.
_RENAME_LOCK = threading.Lock()
BLOCK_BYTES = 16 * 1024


class StorageUsage(NamedTuple):
    """The number and total size of the data files in a directory."""

    files: int
    size: int


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory in ``parent`` that is deleted on application exit."""
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    def remove_temporary_folder(self, directory: str) -> None:
        """Delete a directory before exit, but only if :meth:`make_temporary_folder` created it."""
        if self._fs.cancelDeleteOnExit(self._path(directory)):
            self._fs.delete(self._path(directory), True)

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths in ``directory`` that match a glob pattern."""
        return sorted(
            status.getPath().toString() for status in self._matches(directory, pattern)
        )

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        matches = self._matches(directory, pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def usage(self, directory: str) -> StorageUsage:
        summary = self._fs.getContentSummary(self._path(directory))
        marker_count = int(self.exists(f"{directory}/_SUCCESS"))
        return StorageUsage(summary.getFileCount() - marker_count, summary.getLength())

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def lines_from_end(self, path: str) -> Iterator[str]:
        """Yield a file's non-empty lines in reverse order, reading blocks lazily."""
        end, partial_line = self.size(path), b""
        while end > 0:
            start = max(0, end - BLOCK_BYTES)
            stream = self._fs.open(self._path(path))
            try:
                stream.seek(start)
                lines = (bytes(stream.readNBytes(end - start)) + partial_line).split(
                    b"\n"
                )
            finally:
                stream.close()
            end = start
            partial_line = lines.pop(0) if start else b""
            yield from (line.decode() for line in reversed(lines) if line)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if the path already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a small file. Return False, changing nothing, if it already exists."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft")
        self.write_bytes(temp_path.toString(), text.encode())
        with _RENAME_LOCK:
            created = not self.exists(path) and self._fs.rename(
                temp_path, self._path(path)
            )
        if not created:
            self._fs.delete(temp_path, False)
            if not self.exists(path):
                raise OSError(f"could not create {path}")
        return created

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def modified(self, path: str) -> int:
        """Return a file's modification time in milliseconds since the epoch."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def _matches(self, directory: str, pattern: str):
        return (
            self._fs.globStatus(self._path(f"{escape_glob(directory)}/{pattern}")) or []
        )


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that readers do not expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def plain_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the format of :meth:`FileSystem.qualified`."""
    scheme, host, path, *_ = urlsplit(uri)
    return f"{scheme}:{'//' if host else ''}{host}{unquote(path)}"
